"""Test versioned tables, message logs and scratch folders."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from moderato.files import Folder
from moderato.jobs.maintenance import compact_and_expire, unexpired
from moderato.operators.messages import encode_messages, extract_text
from moderato.plans.log import decode_messages, relay_through_live_broker
from moderato.scratch import scratch_folder, scratch_scope
from moderato.sinks.batches import BatchTable
from moderato.sinks.versioned import VersionedTable
from moderato.sources.folder_log import FolderLog
from moderato.sources.message_log import KafkaLog, from_kafka, to_kafka
from tests.support import timestamp_at, record, table, values


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "key string, value int"
    ).coalesce(1)


def data_folders(path) -> set[str]:
    return {entry.name for entry in path.glob("v*")}


def test_upserts_replace_by_key_across_compactions(spark, rows, tmp_path):
    sink = VersionedTable(spark, str(tmp_path), ["key"], max_folders=2)
    expected = {}
    for value, key in enumerate(["a", None, "a", "b", None]):
        sink.upsert(rows((key, value)))
        expected[key] = value
        assert dict(values(VersionedTable(spark, str(tmp_path)).read())) == expected
        assert sink.read().count() == len(expected)
        assert len(sink.latest().folders) <= 2


def test_small_upserts_do_not_rewrite_large_table(spark, rows, tmp_path):
    sink = VersionedTable(spark, str(tmp_path), ["key"], max_folders=2)
    sink.replace(
        spark.range(20_000).select(
            col("id").cast("string").alias("key"), lit(-1).alias("value")
        )
    )
    [base_folder] = sink.latest().folders
    for value, key in enumerate(["1", "2", "1", "new"]):
        sink.upsert(rows((key, value)))
    assert sink.latest().folders[0] == base_folder
    assert values(sink.read().where("value >= 0")) == [("1", 2), ("2", 1), ("new", 3)]
    assert sink.read().count() == 20_001


def test_upsert_with_different_schema_preserves_existing_columns(spark, rows, tmp_path):
    sink = VersionedTable(spark, str(tmp_path), ["key"])
    sink.replace(rows(("a", 1)))
    sink.upsert(rows(("b", 2)).withColumnRenamed("value", "other"))
    assert values(sink.read(), "key", "value", "other") == [
        ("a", 1, None),
        ("b", None, 2),
    ]


def test_writes_are_atomic_and_readers_keep_their_snapshot(spark, rows, tmp_path):
    sink = VersionedTable(spark, str(tmp_path), ["key"])
    snapshot_df = sink.replace(rows(("a", 1)))
    with pytest.raises(PySparkException):
        sink.upsert(
            rows(("a", 2)).withColumn("value", raise_error("interrupted").cast("int"))
        )
    assert values(sink.read()) == [("a", 1)]
    sink.replace(rows(("b", 2)))
    assert (values(snapshot_df), values(sink.read())) == ([("a", 1)], [("b", 2)])


def test_replayed_batch_overwrites_first_attempt(spark, rows, tmp_path):
    sink = VersionedTable(spark, str(tmp_path), ["key"])
    sink.upsert(rows(("a", 1)), batch_id=0)
    sink.upsert(rows(("a", 2), ("only in the first try", 2)), batch_id=1)
    assert values(sink.read_if_any(before_batch=1)) == [("a", 1)]
    sink.upsert(rows(("b", 3)), batch_id=1)
    assert values(sink.read()) == [("a", 1), ("b", 3)]
    with pytest.raises(ValueError, match="another checkpoint"):
        sink.upsert(rows(("c", 4)), batch_id=0)


def test_batch_table_overwrites_replayed_batch_and_rejects_other_checkpoint(
    spark, rows, tmp_path
):
    sink = BatchTable(spark, str(tmp_path))
    for key, batch_id in [("a", 0), ("first try", 1), ("b", 1)]:
        sink.append(rows((key, 0)), batch_id)
    with pytest.raises(ValueError, match="another checkpoint"):
        sink.append(rows(("c", 0)), batch_id=0)
    assert values(sink.read(), "key", "batch_id") == [("a", 0), ("b", 1)]


def test_writer_deletes_only_its_own_versions_after_retention_period(
    spark, rows, tmp_path, monkeypatch
):
    VersionedTable(spark, str(tmp_path)).replace(rows(("earlier run", 0)))
    previous_folders = data_folders(tmp_path)
    sink = VersionedTable(spark, str(tmp_path), keep_s=100)
    for now, n_own_folders in [(0, 1), (500, 2), (501, 3), (599, 4), (601, 3)]:
        monkeypatch.setattr(
            "moderato.sinks.versioned.time",
            SimpleNamespace(monotonic=lambda now=now: now),
        )
        sink.replace(rows(("a", now)))
        assert (
            previous_folders < data_folders(tmp_path)
            and len(data_folders(tmp_path)) == 1 + n_own_folders
        )
    assert values(sink.read()) == [("a", 601)]


def test_folder_log_ignores_duplicate_delivery(spark, tmp_path):
    def make_records_df(*rows):
        return encode_messages(
            spark.createDataFrame(
                list(rows), "topic string, partition_no int, text string"
            )
        )

    log = FolderLog(spark, str(tmp_path))
    for _ in range(2):
        log.write_messages(
            make_records_df(("a", 0, "x"), ("a", 0, "x"), ("unread", 0, "y")),
            delivery="first",
        )
    log.write_messages(make_records_df(("b", None, "z")))
    messages_df = extract_text(log.read_message_log("a,b"))
    assert values(messages_df, "topic", "partition_no", "text") == [
        ("a", 0, "x"),
        ("a", 0, "x"),
        ("b", None, "z"),
    ]
    assert (tmp_path / "delivery=first" / "topic=a" / "partition_no=0").is_dir()


def test_retry_completes_partially_moved_delivery(spark, tmp_path, monkeypatch):
    def fail_after_partial_move(folder, name, new_name):
        (tmp_path / new_name).mkdir()
        (tmp_path / name / "topic=a").rename(tmp_path / new_name / "topic=a")
        raise OSError("crash made up for the test")

    records_df = table(
        spark, "log_records", [record(1, topic="a"), record(2, topic="b")]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Folder, "merge_into", fail_after_partial_move)
        FolderLog(spark, str(tmp_path)).write_messages(records_df, "first")
    log = FolderLog(spark, str(tmp_path))
    assert log.read_all().isEmpty()
    log.write_messages(records_df, "first")
    assert values(log.read_all(), "record_offset") == [(1,), (2,)]


def test_maintenance_expires_and_compacts_without_losing_concurrent_writes(
    spark, tmp_path, monkeypatch
):
    def write_delivery(log: FolderLog, name: str, *rows: dict) -> None:
        log.write_messages(table(spark, "log_records", list(rows)), name)

    def read_records() -> list[tuple]:
        records_df = FolderLog(spark, str(tmp_path)).read_all()
        return values(
            records_df, "record_offset", "record_key", "record_value", "headers"
        )

    binary_fields = {
        "record_key": b"k",
        "record_value": b"\xff",
        "headers": [{"header_key": "h", "header_value": b"v"}],
    }
    null_offset_record = record(99, record_offset=None, record_value=b"")
    topics_df = table(
        spark, "broker_topics", [{"topic": "s3-source", "retention_ms": 60_000}]
    )
    log = FolderLog(spark, str(tmp_path))
    other_writer = FolderLog(spark, str(tmp_path))
    write_delivery(
        log,
        "own",
        record(39),
        record(40, **binary_fields),
        null_offset_record,
        null_offset_record,
    )
    write_delivery(
        other_writer,
        "foreign",
        record(40, **binary_fields),
        record(1, topic="unlisted", record_value=None),
    )
    initial_records = read_records()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "write_text", lambda *_: 1 / 0)
        compact_and_expire(log, topics_df, timestamp_at(100))
    assert read_records() == initial_records

    def inject_concurrent_write(*args):
        write_delivery(other_writer, "meanwhile", record(98, record_value=b"new"))
        return unexpired(*args)

    with monkeypatch.context() as patch:
        patch.setattr("moderato.jobs.maintenance.unexpired", inject_concurrent_write)
        assert compact_and_expire(log, topics_df, timestamp_at(100)) == [
            str(tmp_path / "delivery=foreign")
        ]
    expected = [(None, None, b"", None)] * 2 + [
        (1, None, None, None),
        (40, *binary_fields.values()),
        (98, None, b"new", None),
    ]
    assert read_records() == expected
    assert {entry.name for entry in tmp_path.glob("delivery=*")} == {
        "delivery=foreign",
        "delivery=meanwhile",
    }
    compact_and_expire(log, topics_df, timestamp_at(100))
    assert (
        read_records() == expected
        and len(list(tmp_path.glob("_merged-*/topic=*/partition_no=*/*.parquet"))) == 2
    )


def test_relay_routes_every_message_by_source(spark, data_dir):
    sent_df, received_df = (
        query(spark, data_dir) for query in (decode_messages, relay_through_live_broker)
    )
    assert values(received_df, "source_name", "text") == values(
        sent_df, "source_name", "text"
    )


def test_kafka_stream_starts_at_latest_offsets_and_tolerates_data_loss(spark):
    log = KafkaLog(
        spark,
        "broker.invalid:9092",
        max_records_per_batch=500,
        options={"minPartitions": "64"},
    )
    assert log.stream_options("a, b") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "64",
    }
    assert "startingOffsets" not in log.read_options(["a"])


def test_kafka_columns_map_to_and_from_log_schema(spark):
    connector_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key: string, value: binary>>"
    )
    row = (None, b"{}", "a", 1, 9, timestamp_at(0), 0, [("h", b"v")])
    records_df = from_kafka(spark.createDataFrame([row], connector_schema))
    assert records_df.dtypes == table(spark, "log_records", []).dtypes
    assert to_kafka(records_df).first().asDict() == {
        "topic": "a",
        "partition": 1,
        "value": b"{}",
    }


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        first != second
        and first.startswith(checkpoint_dir)
        and second.startswith(checkpoint_dir)
    )


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    outer_folder = scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folder = scratch_folder(spark, "test")
        assert Folder(spark, scoped_folder).exists()
    assert (
        Folder(spark, outer_folder).exists()
        and not Folder(spark, scoped_folder).exists()
    )
