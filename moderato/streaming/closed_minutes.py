"""Finalized per-minute request counts, immutable once published."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from moderato.functions.clock import (
    MINUTE_S,
    timestamp_literal,
    floor_to,
    seconds_to_micros,
)
from moderato.operators.scaling import union_all
from moderato.operators.ticks import get_time_span
from moderato.scratch import cached
from moderato.sinks.batches import BatchTable
from moderato.sinks.versioned import VersionedTable
from moderato.streaming.schedule import Schedule, interval

_KEY = ("minute_start", "handler")


class ClosedMinutePublisher:
    """Publishes each one-minute window of a `request_log` stream `grace_s` after it ends.

    Input must be ordered by `logged_at`, whose maximum acts as the job's watermark. A built-in windowed aggregation
    would derive its watermark from `ts` and silently drop late records, so open windows are kept in a small state
    table instead. Late records go to `late_requests` and are never dropped, however late. Requests are deduplicated
    by ID for `memory_s` after being read; a duplicate that arrives after that is written to `late_requests` once.
    """

    def __init__(
        self, log: DataFrame, output: str, grace_s: float = 120, memory_s: float = 3600
    ):
        spark = log.sparkSession
        self.log = log
        self.grace_s = grace_s
        self.memory_s = memory_s
        self.published = BatchTable(spark, f"{output}/published")
        self.late_requests = BatchTable(spark, f"{output}/late_requests")
        self.open_minutes = VersionedTable(spark, f"{output}/open_minutes")

    def start(self, schedule: Schedule) -> StreamingQuery:
        # A processing-time watermark evicts state without ever dropping a record as late.
        requests = (
            self.log.withColumn("read_at", current_timestamp())
            .withWatermark("read_at", interval(self.memory_s))
            .dropDuplicatesWithinWatermark(["request_id"])
            .drop("read_at")
            .withColumn("minute_start", floor_to("ts", MINUTE_S))
        )
        # No-data micro-batches cannot advance the `logged_at` watermark and would only write empty files.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        return schedule.start(requests, self._handle_batch, settings=settings)

    def close_remaining(self) -> None:
        """Publish the remaining open windows. Call this after the input has ended and the job has stopped."""
        commit = self.open_minutes.latest()
        if commit is None or commit.batch_id is None:
            return
        open_windows = self.open_minutes.read(commit)
        watermark_us = _advance_clock(
            commit.note["clock_us"], open_windows, self._closing_us()
        )
        # A negative batch ID cannot collide with a real micro-batch if the stream is later resumed.
        self.published.append(open_windows, batch_id=-1 - commit.batch_id)
        self.open_minutes.replace(
            open_windows.limit(0), note={"clock_us": watermark_us}
        )

    def summary(self) -> DataFrame:
        """Return the published and late request counts per minute and handler."""
        count_dfs = [
            self.published.read(),
            self.late_requests.read().select(*_KEY, lit(1).alias("late")),
        ]
        totals = (
            coalesce(F.sum(name), lit(0)).alias(name) for name in ("on_time", "late")
        )
        return union_all(count_dfs).groupBy(*_KEY).agg(*totals)

    def _handle_batch(self, requests: DataFrame, batch_id: int) -> None:
        previous = self.open_minutes.latest(batch_id)
        watermark_us = previous.note["clock_us"] if previous else None
        is_late = (
            greatest(unix_micros("logged_at"), lit(watermark_us)) >= self._closing_us()
        )
        with cached(requests):
            watermark_us = _advance_clock(
                watermark_us, requests, unix_micros("logged_at")
            )
            on_time_dfs = [
                requests.where(~is_late).select(*_KEY, lit(1).alias("on_time"))
            ]
            state_dfs = [self.open_minutes.read(previous)] if previous else []
            counts = (
                union_all(state_dfs + on_time_dfs)
                .groupBy(*_KEY)
                .agg(F.sum("on_time").alias("on_time"))
            )
            is_closed = self._closing_us() <= lit(watermark_us)
            late_df = requests.where(is_late)
            self.late_requests.append(
                self._not_yet_set_aside(late_df, batch_id) if previous else late_df,
                batch_id,
            )
            self.published.append(counts.where(is_closed), batch_id)
            self.open_minutes.replace(
                counts.where(~is_closed), batch_id, note={"clock_us": watermark_us}
            )

    def _not_yet_set_aside(self, late_df: DataFrame, batch_id: int) -> DataFrame:
        """Drop late requests stored by earlier batches. For in-order input, the time filter prunes every file."""
        min_ts, max_ts = get_time_span(late_df, "logged_at")
        existing_df = self.late_requests.read().where(
            col("logged_at").between(
                timestamp_literal(min_ts), timestamp_literal(max_ts)
            )
        )
        return late_df.join(
            existing_df.where(col("batch_id") < batch_id), "request_id", "left_anti"
        )

    def _closing_us(self) -> Column:
        return unix_micros("minute_start") + seconds_to_micros(MINUTE_S + self.grace_s)


def _advance_clock(
    watermark_us: int | None, df: DataFrame, timestamp_us: Column
) -> int | None:
    return df.agg(greatest(F.max(timestamp_us), lit(watermark_us))).first()[0]
