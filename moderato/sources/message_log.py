"""The message log between producers and the consumer: Kafka topics, an archived copy, or a `FolderLog`.

All implementations return `topic`, `partition_no`, `record_offset`, `record_ts`, `record_key`, `record_value` and
`headers` on read, and expect `topic`, `partition_no` and `record_value` on write.
"""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moderato import defaults
from moderato.operators.messages import (
    Topics,
    decode_messages,
    decode_records,
    filter_by_topics,
    parse_topics,
)
from moderato.sources.tables import read_rows, read_rows_stream


class MessageLog(Protocol):
    repeats_records: bool
    """Whether reads can return duplicates of the same position, as in an at-least-once copy of the log."""

    has_positions: bool
    """Whether records have offsets, which are needed to join them to results and responses."""

    def read_message_log(self, topics: Topics) -> DataFrame:
        """Read all retained records of the topics as a batch."""

    def read_message_stream(self, topics: Topics) -> DataFrame:
        """Read the topics as a stream."""

    def write_messages(self, records: DataFrame, delivery: str | None = None) -> None:
        """Append unkeyed records. `delivery` is an idempotency key for logs that can detect retries."""


def require_positions(log: MessageLog) -> None:
    if not log.has_positions:
        raise ValueError(
            "this job matches messages by position; use Kafka or an archived copy of it"
        )


def decode_log_messages(log: MessageLog, records: DataFrame) -> DataFrame:
    """Decode records read from `log`, avoiding the cost of deduplication unless the log can contain duplicates."""
    return decode_messages(records) if log.repeats_records else decode_records(records)


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by Kafka. Requires Spark's `spark-sql-kafka-0-10` package on the classpath.

    A stream without a checkpoint starts at the latest offsets, and expired offsets are skipped.
    Writes are at-least-once. `options`, such as `kafka.security.protocol`, are passed through to the connector.
    """

    spark: SparkSession
    bootstrap_servers: str
    max_records_per_batch: int | None = None
    options: dict[str, str] = field(default_factory=dict, repr=False)

    repeats_records = False
    has_positions = True

    def read_message_log(
        self, topics: Topics = defaults.SUBSCRIBED_TOPICS
    ) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options(topics)).load()
        )

    def read_message_stream(
        self, topics: Topics = defaults.SUBSCRIBED_TOPICS
    ) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.stream_options(topics))
            .load()
        )

    def write_messages(self, records: DataFrame, delivery: str | None = None) -> None:
        options = {"kafka.bootstrap.servers": self.bootstrap_servers} | self.options
        to_kafka(records).write.format("kafka").options(**options).save()

    def read_options(self, topics: Topics) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(parse_topics(topics)),
            "includeHeaders": "true",
            "failOnDataLoss": "false",
            # Each source writes to a single partition, so split the offset ranges to use all cores.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        } | self.options

    def stream_options(self, topics: Topics) -> dict[str, str]:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_records_per_batch)}
            if self.max_records_per_batch
            else {}
        )
        return {"startingOffsets": "latest"} | rate_limit | self.read_options(topics)


def from_kafka(df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the message log schema."""
    return df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("record_ts"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        col("headers").cast("array<struct<header_key: string, header_value: binary>>"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Map records to the Kafka sink schema. If the partition is null, Kafka chooses one."""
    return records.select(
        "topic",
        col("partition_no").alias("partition"),
        col("record_value").alias("value"),
    )


@dataclass(frozen=True)
class LogArchive:
    """A Parquet archive of `log_records` copied from a broker. It may have missing offsets and duplicate records.

    A stream reads up to `max_files` files per micro-batch and defers the rest to later batches.
    """

    spark: SparkSession
    path: str
    max_files: int | None = None

    repeats_records = True
    has_positions = True

    def read_message_log(
        self, topics: Topics = defaults.SUBSCRIBED_TOPICS
    ) -> DataFrame:
        return filter_by_topics(read_rows(self.spark, self.path, "log_records"), topics)

    def read_message_stream(
        self, topics: Topics = defaults.SUBSCRIBED_TOPICS
    ) -> DataFrame:
        return filter_by_topics(
            read_rows_stream(self.spark, self.path, "log_records", self.max_files),
            topics,
        )

    def write_messages(self, records: DataFrame, delivery: str | None = None) -> None:
        """Append records that already have offsets. Duplicates from retries are dropped by readers."""
        if "record_offset" not in records.columns:
            raise ValueError(
                "an archive holds only records that a broker has given an offset"
            )
        records.write.mode("append").parquet(self.path)
