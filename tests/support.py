"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moderato.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 1, 20, tzinfo=timezone.utc)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table. Omitted columns are null."""
    return spark.createDataFrame(_make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def record(offset: int, text: str | None = None, **columns) -> dict:
    """Build a `log_records` row containing `text`, timestamped `offset` seconds after `START`."""
    value = json.dumps({"text": text}, ensure_ascii=False).encode()
    return (
        make_record_key(offset)
        | {"record_ts": timestamp_at(offset), "record_value": value}
        | columns
    )


def make_reply(
    offset: int,
    attempt_no: int = 1,
    status: int | None = 200,
    body: str | None = "{}",
    **columns,
) -> dict:
    """Build a `classifier_replies` row for `record(offset)`."""
    call_fields = {
        "attempt_no": attempt_no,
        "sent_at": timestamp_at(offset + attempt_no),
        "duration_us": 1000,
    }
    return (
        make_record_key(offset)
        | call_fields
        | {"http_status": status, "reply_body": body}
        | columns
    )


def make_record_key(offset: int) -> dict:
    return {"topic": "s3-source", "partition_no": 0, "record_offset": offset}


def make_feed_page(poll_id: int, *bodies, **columns) -> dict:
    """Build a `feed_pages` row containing comments with the given bodies."""
    fetch_fields = {
        "poll_id": poll_id,
        "feed": "news",
        "fetched_at": timestamp_at(poll_id),
        "http_status": 200,
    }
    return (
        fetch_fields
        | {"payload": make_listing_json(*({"data": {"body": body}} for body in bodies))}
        | columns
    )


def make_listing_json(*children) -> str:
    return json.dumps({"data": {"children": children}})


def request(request_id: int, seconds: float, **columns) -> dict:
    """Build a `request_log` row, by default a fast, successful classification request with no logging delay."""
    base_fields = {
        "request_id": request_id,
        "ts": timestamp_at(seconds),
        "logged_at": timestamp_at(seconds),
        "duration_us": 1000,
    }
    return (
        base_fields
        | {
            "instance_name": "api",
            "handler": "/forward",
            "http_method": "POST",
            "status": "200",
        }
        | columns
    )


def sample(seconds: float, value: float | None, **columns) -> dict:
    """Build a `metric_samples` row, by default for the classification request counter."""
    series = {
        "metric": "http_requests_total",
        "instance_name": "api",
        "handler": "/forward",
        "http_method": "POST",
    }
    return (
        series
        | {
            "ts": timestamp_at(seconds),
            "sample_value": None if value is None else float(value),
        }
        | columns
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


@contextmanager
def run_side_by_side(
    module_request, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Run `check` concurrently with the parameters of each selected test in a module. Yield futures keyed by test name.

    Concurrency helps because queries on small tables spend most of their time in single-threaded planning.
    """
    tests = [
        test
        for test in module_request.session.items
        if test.module is module_request.module
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {test.name: pool.submit(check, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame,
    sql: str,
    data_dir: str,
    extra_columns: Sequence[tuple[str, str]] = (),
) -> None:
    """Assert that `df` matches the SQL result in column order, types and rows, apart from the given `extra_columns`."""
    expected = run_sql(sql, data_dir)
    result = df.toArrow()
    assert [
        column for column in df.dtypes if column[0] not in expected.column_names
    ] == list(extra_columns)
    actual = result.select(
        [name for name in result.column_names if name in expected.column_names]
    )
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _type_names(arrow_table: pa.Table) -> list[str]:
    return [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in arrow_table.schema.types
    ]


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    columns = [column.to_pylist() for column in arrow_table.columns]
    return sorted(zip(*columns), key=lambda row: list(map(_sort_key, row)))


def _sort_key(value) -> tuple:
    """Return a key that sorts nulls first and NaN last."""
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)
