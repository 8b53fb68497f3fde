"""HTTP calls from inside Spark tasks, shared by the classifier client and the feed fetcher."""

import json
import sys
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing
from datetime import datetime, timezone

import pyarrow as pa
import requests
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Creates a requests.Session-compatible object. Override it to add proxies or certificates, or in tests.
SessionFactory = Callable[[], requests.Session]

# Retryable transport errors.
TIMEOUT = "timeout"
NO_CONNECTION = "connection"

_CALLS_TYPE = pa.list_(
    pa.struct(
        [
            ("sent_at", pa.timestamp("us", tz="UTC")),
            ("duration_us", pa.int64()),
            ("http_status", pa.int32()),
            ("transport_error", pa.string()),
            ("reply_body", pa.string()),
        ]
    )
)


def call(session: requests.Session, method: str, url: str, **request) -> dict:
    """Send one request and return its outcome and timing. Errors are recorded in the result, not raised."""
    result = {
        "sent_at": datetime.now(timezone.utc),
        "http_status": None,
        "reply_body": None,
    }
    started_ns = time.monotonic_ns()
    try:
        response = session.request(method, url, **request)
        result.update(
            http_status=response.status_code,
            reply_body=response.content.decode("utf-8", "replace"),
        )
    except (requests.Timeout, TimeoutError):
        result["transport_error"] = TIMEOUT
    except OSError:
        result["transport_error"] = NO_CONNECTION
    except Exception as error:
        # A single row must not fail the batch, so record the exception type instead of raising.
        result["transport_error"] = type(error).__name__
    return result | {"duration_us": (time.monotonic_ns() - started_ns) // 1000}


def call_with_retry(
    send_request: Callable[[], dict], max_attempts: int, first_wait_s: float
) -> list[dict]:
    """Retry retryable failures with exponential backoff and return all attempts. Does not sleep after the last."""
    attempts = [send_request()]
    while len(attempts) < max_attempts and _is_retryable(attempts[-1]):
        time.sleep(first_wait_s * 2 ** (len(attempts) - 1))
        attempts.append(send_request())
    return attempts


def with_calls(
    df: DataFrame,
    input_col: str,
    make_calls: Callable[[requests.Session, str], list[dict]],
    open_session: SessionFactory,
    calls_per_task: int,
) -> DataFrame:
    """Replace `input_col` with a `calls` column holding the results of `make_calls`. Null inputs make no request.

    Each task runs up to `calls_per_task` concurrent requests, on thread-local sessions reused for the whole task.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thread_local = threading.local()
        with ExitStack() as sessions, ThreadPoolExecutor(calls_per_task) as pool:

            def process_value(value: str | None) -> list[dict]:
                if value is None:
                    return []
                if not hasattr(thread_local, "session"):
                    thread_local.session = sessions.enter_context(
                        closing(open_session())
                    )
                return make_calls(thread_local.session, value)

            for batch in batches:
                calls = pa.array(
                    pool.map(process_value, batch.column(input_col).to_pylist()),
                    _CALLS_TYPE,
                )
                yield batch.append_column("calls", calls).drop_columns(input_col)

    passthrough_fields = [field for field in df.schema if field.name != input_col]
    return df.mapInArrow(
        process_batches,
        StructType(
            [*passthrough_fields, StructField("calls", from_arrow_type(_CALLS_TYPE))]
        ),
    )


def _is_retryable(result: dict) -> bool:
    if result["http_status"] is None:
        return result["transport_error"] in (TIMEOUT, NO_CONNECTION)
    if 400 <= result["http_status"] <= 599:
        return True
    try:
        # int() rejects NaN and Infinity, which Python's parser accepts although they are not valid JSON.
        json.loads(result["reply_body"], parse_constant=int)
    except (ValueError, RecursionError):
        return True
    return False
