"""Detection of unanswered messages by matching the message stream against the classifier's reply stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    exists,
    expr,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from moderato import defaults
from moderato.operators.messages import Topics, decode_records, dedup_by_position
from moderato.operators.scaling import union_all
from moderato.schemas import POSITION_COLUMNS, POSITION_KEY
from moderato.sources.message_log import MessageLog, require_positions
from moderato.streaming.monitors import Monitor
from moderato.streaming.schedule import Schedule, interval


class UnansweredMonitor(Monitor):
    """Lists messages that have no successful call within `deadline_s` of their record timestamp.

    If the schedule sets a watermark (`horizon_s`), this is a stream-stream outer join. A message is listed once its
    deadline expires, and its state is then evicted. Without a watermark, either stream may run arbitrarily far ahead,
    which such a join does not support. The streams are then unioned and aggregated by position, and a message is
    listed from its arrival until a successful call within the deadline is seen.
    """

    def __init__(
        self,
        log: MessageLog,
        replies: DataFrame,
        output: str,
        topics: Topics = defaults.SUBSCRIBED_TOPICS,
        deadline_s: float = 120,
    ):
        require_positions(log)
        messages = decode_records(log.read_message_stream(topics)).where(~col("blank"))
        super().__init__(
            messages.select(*POSITION_COLUMNS, "record_ts"), output, key=POSITION_KEY
        )
        succeeded = col("http_status").between(200, 299).eqNullSafe(True)
        self.calls = replies.select(
            *POSITION_COLUMNS, "attempt_no", "sent_at", succeeded.alias("succeeded")
        )
        self.deadline_s = deadline_s

    def start(self, schedule: Schedule) -> StreamingQuery:
        if schedule.horizon_s is None:
            return schedule.start(
                self._provisional_verdicts(), self.table.upsert, "update"
            )
        return schedule.start(self._final_verdicts(schedule), self.table.upsert)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .where(~col("answered"))
            .select(*POSITION_COLUMNS, "record_ts", "timely_calls")
        )

    def _final_verdicts(self, schedule: Schedule) -> DataFrame:
        messages = dedup_by_position(schedule.within_horizon(self.stream, "record_ts"))
        calls = schedule.within_horizon(self.calls, "sent_at").distinct()
        join_condition = [
            *(messages[name] == calls[name] for name in POSITION_KEY),
            self._is_timely(col("sent_at")),
        ]
        return (
            messages.join(calls, join_condition, "left")
            .select(
                *(messages[name] for name in POSITION_COLUMNS), "record_ts", "succeeded"
            )
            .groupBy(*POSITION_COLUMNS, "record_ts")
            .agg(
                count("succeeded").alias("timely_calls"),
                (count_if("succeeded") > 0).alias("answered"),
            )
            .where(~col("answered"))
        )

    def _provisional_verdicts(self) -> DataFrame:
        batch_ts = current_timestamp()
        messages = self.stream.withColumn("read_in", batch_ts)
        calls = self.calls.select(
            *POSITION_COLUMNS,
            struct("attempt_no", "sent_at", "succeeded").alias("call"),
        )
        timely_calls = F.filter("calls", lambda call: self._is_timely(call["sent_at"]))
        return (
            union_all([messages, calls])
            .groupBy(*POSITION_KEY)
            .agg(
                F.min("record_ts").alias("record_ts"),
                F.min("read_in").alias("read_in"),
                # One entry per attempt, so the retry policy bounds the set size. Duplicates are removed map-side.
                collect_set("call").alias("calls"),
            )
            .withColumn(
                "answered", exists(timely_calls, lambda call: call["succeeded"])
            )
            # A message already answered in the micro-batch it arrives in was never listed, so it needs no upsert.
            .where(
                col("record_ts").isNotNull()
                & (~col("answered") | (col("read_in") != batch_ts))
            )
            .select(
                *POSITION_COLUMNS,
                "record_ts",
                size(timely_calls).cast("bigint").alias("timely_calls"),
                "answered",
            )
        )

    def _is_timely(self, sent_at: Column) -> Column:
        record_ts = col("record_ts")
        return (sent_at >= record_ts) & (
            sent_at <= record_ts + expr(f"INTERVAL {interval(self.deadline_s)}")
        )
