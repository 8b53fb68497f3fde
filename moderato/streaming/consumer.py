"""Streaming consumer that reads the message log, classifies each text, and stores the results."""

import logging
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from moderato import defaults
from moderato.classifiers.base import Classifier
from moderato.operators.messages import Topics, decode_records
from moderato.operators.predictions import (
    summarize_batches,
    to_prediction_records,
    get_recent_predictions,
)
from moderato.operators.routing import attribute_source
from moderato.scratch import cached
from moderato.sinks.batches import BatchTable
from moderato.sinks.recent_json import export_recent_json
from moderato.sinks.versioned import VersionedTable
from moderato.sources.message_log import (
    MessageLog,
    decode_log_messages,
    require_positions,
)
from moderato.streaming.deliveries import dedup_deliveries
from moderato.streaming.reports import CallMonitor
from moderato.streaming.schedule import Schedule

logger = logging.getLogger(__name__)


def log_summary(summary: Row) -> None:
    logger.info(
        "batch %d: %d successful, %d failed",
        summary.batch_id,
        summary.successful,
        summary.failed,
    )


@dataclass(frozen=True)
class Consumer:
    """Maintains two tables under `output`: `results`, with every message, and `recent`, with the latest predictions.

    Set `recent_rows` to 0 to disable `recent`. If `export_folder` is set, `recent` is also exported there as JSON.
    `on_batch` is called with the `summarize_batches` row of each non-empty micro-batch after its results are stored.
    `run_no` is stored with each result to identify the deployment. If the classifier outputs a `calls` column, the
    `monitor` records and reports those calls.
    """

    spark: SparkSession
    log: MessageLog
    classifier: Classifier
    routes: DataFrame
    output: str
    topics: Topics = defaults.SUBSCRIBED_TOPICS
    recent_rows: int = defaults.RECENT_ROWS
    export_folder: str | None = None
    on_batch: Callable[[Row], None] = log_summary
    run_no: int | None = None

    @cached_property
    def results(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.output}/results")

    @cached_property
    def recent(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output}/recent")

    @cached_property
    def monitor(self) -> CallMonitor:
        return CallMonitor(self.spark, self.output)

    def predictions(self) -> DataFrame:
        return to_prediction_records(self.results.read())

    def start(self, schedule: Schedule) -> StreamingQuery:
        if not self.classifier.reads_text:
            require_positions(self.log)
        records = schedule.within_horizon(
            self.log.read_message_stream(self.topics), "record_ts"
        )
        # Setting `horizon_s` evicts state per message, and an existing checkpoint must keep its state schema.
        if (
            self.log.repeats_records
            and schedule.horizon_s is None
            and not schedule.has_state_per_row(self.spark)
        ):
            return schedule.start(
                dedup_deliveries(decode_records(records)), self._handle_batch
            )
        return schedule.start(
            decode_log_messages(self.log, records), self._handle_batch
        )

    def _handle_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Classify and store a micro-batch. Other outputs use the stored results, so classification runs only once."""
        with nullcontext() if self.classifier.reads_once else cached(messages):
            classified = attribute_source(
                self.classifier.classify_part(messages), self.routes
            )
            results = self.results.append(
                classified.withColumn("run_no", lit(self.run_no).cast("int")), batch_id
            )
        if "calls" in results.columns:
            self.monitor.record(results, batch_id)
        if self.recent_rows:
            self._merge_recent(to_prediction_records(results), batch_id)
        if summary := summarize_batches(results).first():
            self.on_batch(summary)

    def _merge_recent(self, predictions: DataFrame, batch_id: int) -> None:
        previous = self.recent.read_if_any(batch_id)
        candidates = (
            predictions
            if previous is None
            else predictions.unionByName(previous.drop("place"))
        )
        snapshot = self.recent.replace(
            get_recent_predictions(candidates, self.recent_rows), batch_id
        )
        if self.export_folder:
            export_recent_json(snapshot, self.export_folder, self.recent_rows)
