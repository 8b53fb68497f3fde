"""Queries for decoding, inspecting and maintaining the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, octet_length, pmod, sha2

from moderato.jobs.classification import quarantine
from moderato.jobs.maintenance import compact_and_expire
from moderato.operators import log_health, messages
from moderato.operators.routing import attribute_source
from moderato.operators.ticks import latest
from moderato.plans import inputs
from moderato.schemas import POSITION_COLUMNS
from moderato.scratch import scratch_folder
from moderato.sinks.batches import BatchTable
from moderato.sinks.versioned import VersionedTable
from moderato.sources.folder_log import FolderLog
from moderato.sources.message_log import KafkaLog
from moderato.sources.tables import read_table
from moderato.streaming.relay import start_receiver
from moderato.streaming.schedule import Schedule

BROKER_CONFIG_KEY = "spark.moderato.bootstrapServers"
_NUM_DELIVERIES = 3


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all retained messages in the subscribed topics with their decoded text and source."""
    decoded_df = messages.decode_messages(
        inputs.read_subscribed_records(spark, data_dir)
    )
    return attribute_source(decoded_df, inputs.routes(spark, data_dir)).select(
        *POSITION_COLUMNS,
        "record_ts",
        "source_name",
        "text",
        current_timestamp().alias("processed_at"),
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unclassifiable records with their raw payloads and return the rejection reasons."""
    quarantined_df = quarantine(
        inputs.open_log_archive(spark, data_dir),
        VersionedTable(spark, scratch_folder(spark, "quarantine")),
    )
    value_bytes = octet_length("record_value").cast("bigint").alias("value_bytes")
    return quarantined_df.select(*POSITION_COLUMNS, "record_ts", "reason", value_bytes)


def topic_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the non-empty partitions of each subscribed topic."""
    return log_health.summarize_topic_partitions(
        inputs.read_subscribed_records(spark, data_dir)
    )


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges across all topics. The consumer skips these gaps silently."""
    return log_health.find_offset_gaps(read_table(spark, data_dir, "log_records"))


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and overall distinct text counts per source from stored hourly sketches."""
    decoded_df = inputs.read_messages_with_duplicates(spark, data_dir)
    sketch_table = VersionedTable(spark, scratch_folder(spark, "text-summaries"))
    sketches_df = sketch_table.replace(
        log_health.build_hourly_text_sketches(
            decoded_df, inputs.routes(spark, data_dir)
        )
    )
    return log_health.estimate_distinct_texts(sketches_df)


def approx_frequent_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts that account for at least 0.1% of messages, to detect flooding and replay loops."""
    return log_health.find_frequent_texts(
        inputs.read_messages_with_duplicates(spark, data_dir)
    )


def compact_and_expire_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive to a `FolderLog` in batches, apply compaction and retention, and return the remaining records."""
    records_df = read_table(spark, data_dir, "log_records")
    log = FolderLog(spark, scratch_folder(spark, "log"))
    for batch_index in range(_NUM_DELIVERIES):
        log.write_messages(
            records_df.where(pmod("record_offset", lit(_NUM_DELIVERIES)) == batch_index)
        )
    compact_and_expire(
        log,
        read_table(spark, data_dir, "broker_topics"),
        latest(records_df, col("record_ts")),
    )
    return log.read_all().select(
        *POSITION_COLUMNS, "record_ts", sha2("record_value", 256).alias("value_sha256")
    )


def relay_through_live_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a broker end to end: publish the archived messages, routed by source, and return those received.

    Uses the Kafka cluster in `spark.moderato.bootstrapServers`. If unset, falls back to a `FolderLog`, which
    does not assign offsets. The receiver runs once before publishing so that it starts at the latest offsets.
    """
    work_dir = scratch_folder(spark, "relay")
    routing = inputs.load_routing(spark, data_dir)
    bootstrap_servers = spark.conf.get(BROKER_CONFIG_KEY, None)
    broker = (
        KafkaLog(spark, bootstrap_servers)
        if bootstrap_servers
        else FolderLog(spark, f"{work_dir}/log")
    )
    received_table = BatchTable(spark, f"{work_dir}/received")
    schedule = Schedule(f"{work_dir}/checkpoint", interval_s=None)
    start_receiver(broker, received_table, schedule).awaitTermination()
    texts_df = decode_messages(spark, data_dir).select("source_name", "text")
    broker.write_messages(messages.encode_messages(routing.route_messages(texts_df)))
    start_receiver(broker, received_table, schedule).awaitTermination()
    return attribute_source(received_table.read(), routing.routes).select(
        *POSITION_COLUMNS, "source_name", "text"
    )
