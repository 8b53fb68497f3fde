"""Operational reports for the streaming senders and the consumer. Writes are idempotent per micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.types import StructType

from moderato.classifiers.service import extract_recorded_calls
from moderato.operators.calls import aggregate_calls_by_step, build_caller_panel
from moderato.operators.comments import compute_poll_health
from moderato.operators.csv_cells import build_chunk_report
from moderato.operators.ticks import get_time_span
from moderato.sinks.batches import BatchTable
from moderato.sinks.totals import add_to_totals
from moderato.sinks.versioned import VersionedTable

_CHUNK_SCHEMA = "object_key string, chunk_no long, source_name string, file_result string, messages long, total_sent long"


class ChunkReport:
    """Tracks the CSV sender's `chunks` and per-source `totals`. Dumps with no messages also get a row in `chunks`."""

    def __init__(self, spark: SparkSession, output: str):
        self.chunks = BatchTable(spark, f"{output}/chunks")
        self.totals = VersionedTable(spark, f"{output}/totals", key=["source_name"])
        self.chunks.create(StructType.fromDDL(_CHUNK_SCHEMA))

    def record(self, dump_results: DataFrame, chunk_size: int, batch_id: int) -> None:
        chunks = build_chunk_report(dump_results, chunk_size)
        prev_totals = self.totals.read_if_any(batch_id)
        if prev_totals is not None:
            running_total = col("total_sent") + coalesce("sent_before", lit(0))
            joined = chunks.join(
                prev_totals.withColumnRenamed("total_sent", "sent_before"),
                "source_name",
                "left",
            )
            chunks = joined.withColumn("total_sent", running_total).select(
                chunks.columns
            )
        stored = self.chunks.append(chunks, batch_id)
        self.totals.upsert(
            stored.groupBy("source_name").agg(F.max("total_sent").alias("total_sent")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.chunks.read().select(
            *("object_key", "chunk_no", "source_name", "file_result", "messages"),
            col("batch_id").alias("batch_no"),
            "total_sent",
        )


class PollReport:
    """Tracks the comment sender's `polls`, including failed and idle ones, and the latest state of its `feeds`."""

    def __init__(self, spark: SparkSession, output: str):
        self.polls = BatchTable(spark, f"{output}/polls")
        self.feeds = VersionedTable(spark, f"{output}/feeds", key=["feed"])

    def record(self, polls: DataFrame, new_comments: DataFrame, batch_id: int) -> None:
        prev_version = self.feeds.latest(batch_id)
        prev_total_sent = prev_version.note["total_sent"] if prev_version else 0
        health = compute_poll_health(
            polls, new_comments, self.feeds.read(prev_version) if prev_version else None
        )
        stored = self.polls.append(
            health.withColumn("total_sent", col("total_sent") + prev_total_sent),
            batch_id,
        )
        latest_state = max_by(
            struct("failed_in_row", "last_sent_at"), struct("fetched_at", "poll_id")
        )
        feed_states = (
            stored.groupBy("feed")
            .agg(latest_state.alias("state"))
            .select("feed", "state.*")
        )
        self.feeds.upsert(
            feed_states,
            batch_id,
            note={"total_sent": prev_total_sent + new_comments.count()},
        )


class CallMonitor:
    """Tracks the consumer's classifier `calls`, their totals in 15-second `steps`, and the derived `panel`."""

    def __init__(self, spark: SparkSession, output: str):
        self.calls = BatchTable(spark, f"{output}/calls")
        self.steps = VersionedTable(
            spark, f"{output}/call_steps", key=["status", "tick"]
        )
        self.panel = VersionedTable(
            spark, f"{output}/call_panel", key=["status", "tick"]
        )

    def record(self, results: DataFrame, batch_id: int) -> None:
        """Record a micro-batch's calls, recomputing only the panel ticks from the earliest new call onward."""
        steps = aggregate_calls_by_step(
            self.calls.append(extract_recorded_calls(results), batch_id)
        )
        add_to_totals(self.steps, steps, "tick", batch_id)
        first_affected_tick, _ = get_time_span(steps, "tick")
        self.panel.upsert(
            build_caller_panel(self.steps.read(), first_affected_tick), batch_id
        )
