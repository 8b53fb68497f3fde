"""Compaction and topic retention for folder-based message logs."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from moderato.functions.clock import timestamp_literal, micros_between
from moderato.schemas import POSITION_COLUMNS
from moderato.sources.folder_log import FolderLog

logger = logging.getLogger(__name__)


def compact_and_expire(
    log: FolderLog, topics: DataFrame, as_of: datetime | None = None
) -> list[str]:
    """Compact the log into a few large files sorted by offset, dropping duplicate and expired records.

    The commit is atomic, so an interrupted run changes nothing, and concurrent deliveries are preserved.
    Returns the superseded folders written by other runs, which those runs or an operator must delete.
    """
    state = log.state()
    retained = unexpired(
        log.read_state(state).drop("delivery"),
        topics,
        as_of or datetime.now(timezone.utc),
    )
    # Range partitioning spreads a skewed partition across tasks. Records without an offset are never duplicates.
    range_partitioned = retained.repartitionByRange(*POSITION_COLUMNS, "record_ts")
    deduplicated = (
        range_partitioned.withColumn(
            "row_no", when(col("record_offset").isNull(), monotonically_increasing_id())
        )
        .dropDuplicates([*POSITION_COLUMNS, "record_ts", "row_no"])
        .drop("row_no")
    )
    superseded_folders = log.replace_state(
        state, deduplicated.sortWithinPartitions(*POSITION_COLUMNS)
    )
    if superseded_folders:
        logger.warning(
            "%d superseded folders of earlier runs still take up space",
            len(superseded_folders),
        )
    return superseded_folders


def unexpired(records: DataFrame, topics: DataFrame, as_of: datetime) -> DataFrame:
    """Return records no older than their topic's `retention_ms`. A missing or negative value disables expiry."""
    retention_us = when(
        col("retention_ms") >= 0, col("retention_ms").cast("decimal(20,0)") * 1000
    )
    topic_retention = topics.select("topic", retention_us.alias("retention_us"))
    is_expired = micros_between("record_ts", timestamp_literal(as_of)) > col(
        "retention_us"
    )
    return (
        records.join(topic_retention, "topic", "left")
        .where(~coalesce(is_expired, lit(False)))
        .select(records.columns)
    )
