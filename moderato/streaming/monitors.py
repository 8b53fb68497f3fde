"""Streaming jobs that each maintain one output table incrementally. Late data updates the affected rows."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from moderato import defaults
from moderato.classifiers.base import LocalClassifier
from moderato.functions.clock import MINUTE_S, timestamp_literal, ceil_to
from moderato.functions.numeric import is_finite
from moderato.operators import dashboard, series
from moderato.operators.history import get_latest_verdicts
from moderato.operators.messages import Topics
from moderato.operators.predictions import (
    aggregate_toxicity_by_window,
    with_toxic_share,
)
from moderato.operators.request_panels import Panel
from moderato.operators.routing import attribute_source
from moderato.schemas import SERIES_COLUMNS
from moderato.scratch import cached
from moderato.sinks.batches import BatchTable
from moderato.sinks.totals import add_to_totals
from moderato.sinks.versioned import VersionedTable
from moderato.sources.message_log import MessageLog, decode_log_messages
from moderato.streaming.schedule import Schedule


class Monitor(ABC):
    """A job that upserts into the table at `output` after each micro-batch of `stream`."""

    def __init__(self, stream: DataFrame, output: str, key: Sequence[str]):
        self.stream = stream
        self.table = VersionedTable(stream.sparkSession, output, key)

    @abstractmethod
    def start(self, schedule: Schedule) -> StreamingQuery:
        """Start the job, or resume it from the schedule's checkpoint."""

    def read(self) -> DataFrame:
        return self.table.read()


class PanelMonitor(Monitor):
    """Maintains a request panel from a stream of `request_log` lines.

    A sliding window would copy each request into up to 240 windows. Instead, the batch operator aggregates
    each micro-batch, and the resulting totals are added to the stored totals of the affected ticks.
    """

    def __init__(self, log: DataFrame, output: str, panel: Panel):
        super().__init__(log, output, key=[*panel.by, "tick"])
        self.panel = panel

    def start(self, schedule: Schedule) -> StreamingQuery:
        def update_totals(requests: DataFrame, batch_id: int) -> None:
            add_to_totals(
                self.table,
                self.panel.totals(requests),
                "tick",
                batch_id,
                finish=self.panel.finish,
            )

        return schedule.start(
            self.panel.requests(schedule.within_horizon(self.stream, "ts")),
            update_totals,
        )


class ToxicityMonitor(Monitor):
    """Maintains each source's toxic share per five-minute window, using a classifier that runs inside Spark."""

    def __init__(
        self,
        log: MessageLog,
        output: str,
        classifier: LocalClassifier,
        routes: DataFrame,
        topics: Topics = defaults.SUBSCRIBED_TOPICS,
    ):
        super().__init__(
            log.read_message_stream(topics), output, key=["source_name", "window_start"]
        )
        self.log = log
        self.classifier = classifier
        self.routes = routes

    def start(self, schedule: Schedule) -> StreamingQuery:
        def update_totals(messages: DataFrame, batch_id: int) -> None:
            with cached(messages):
                windows = aggregate_toxicity_by_window(
                    attribute_source(
                        self.classifier.classify_part(messages), self.routes
                    )
                )
                add_to_totals(
                    self.table,
                    windows,
                    "window_start",
                    batch_id,
                    finish=with_toxic_share,
                )

        return schedule.start(
            decode_log_messages(
                self.log, schedule.within_horizon(self.stream, "record_ts")
            ),
            update_totals,
        )


class VerdictMonitor(Monitor):
    """Maintains the latest verdict per text and model from a stream of `request_history` rows in any order."""

    def __init__(self, history: DataFrame, output: str):
        super().__init__(history, output, key=["text_raw", "model_name"])

    def start(self, schedule: Schedule) -> StreamingQuery:
        return schedule.start(
            get_latest_verdicts(self.stream), self.table.upsert, "update"
        )


class CounterMonitor(Monitor):
    """Maintains the per-minute increase of every series from a time-ordered stream of metric samples.

    The last value of each series is stored in a separate table and prepended to each micro-batch so that the batch
    operator can compute deltas. Samples older than that value, whether out of order or late duplicates, do not
    affect the increase and are written to the `late_samples` table.
    """

    def __init__(self, samples: DataFrame, output: str):
        super().__init__(
            samples, f"{output}/growth", key=[*SERIES_COLUMNS, "minute_end"]
        )
        self.last_values = VersionedTable(samples.sparkSession, f"{output}/last_values")
        self.late_samples = BatchTable(samples.sparkSession, f"{output}/late_samples")

    def start(self, schedule: Schedule) -> StreamingQuery:
        self.late_samples.create(self.stream.schema)
        return schedule.start(
            self.stream.where(is_finite("sample_value")), self._handle_batch
        )

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._after_last_values(batch, batch_id)) as samples:
            increases = (
                series.compute_counter_deltas(samples)
                .groupBy(*SERIES_COLUMNS, ceil_to("ts", MINUTE_S).alias("minute_end"))
                .agg(
                    F.sum("delta").alias("increase"),
                    count_if("is_reset").alias("resets"),
                )
            )
            add_to_totals(self.table, increases, "minute_end", batch_id)
            self.last_values.replace(
                series.get_latest_finite_samples(samples), batch_id
            )

    def _after_last_values(self, batch: DataFrame, batch_id: int) -> DataFrame:
        last_values = self.last_values.read_if_any(batch_id)
        if last_values is None:
            return batch
        same_series = [
            batch[name].eqNullSafe(last_values[name]) for name in SERIES_COLUMNS
        ]
        late_samples = batch.join(
            last_values, [*same_series, batch["ts"] < last_values["ts"]], "left_semi"
        )
        self.late_samples.append(late_samples.distinct(), batch_id)
        return last_values.unionByName(
            batch.join(
                last_values,
                [*same_series, batch["ts"] <= last_values["ts"]],
                "left_anti",
            )
        )


class DashboardMonitor(Monitor):
    """Maintains a snapshot of all metric panels from a stream of metric samples in any order.

    `working_set` holds the samples in the lookback window, plus each series' last value before it. A late sample can
    affect nothing else, so a refresh reads no older data and still matches a full recomputation.
    """

    def __init__(
        self,
        samples: DataFrame,
        output: str,
        range_s: float = defaults.DASHBOARD_RANGE_S,
    ):
        super().__init__(samples, output, key=[])
        self.working_set = VersionedTable(
            samples.sparkSession, f"{output}/working_set", keep_s=0
        )
        self.range_s = range_s

    def start(self, schedule: Schedule) -> StreamingQuery:
        return schedule.start(self.stream, self._handle_batch)

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        samples = batch.where(
            dashboard.is_dashboard_series() & is_finite("sample_value")
        )
        as_of = series.get_latest_tick(batch)
        prev_version = self.working_set.latest(batch_id)
        if prev_version and prev_version.note["as_of"]:
            samples = samples.unionByName(self.working_set.read(prev_version))
            as_of = max(
                filter(
                    None, [as_of, datetime.fromisoformat(prev_version.note["as_of"])]
                )
            )
        cutoff = dashboard.horizon(as_of, self.range_s)
        working_set = (
            samples.where(col("ts") > timestamp_literal(cutoff))
            .distinct()
            .unionByName(dashboard.baseline(samples, cutoff))
        )
        metadata = {"as_of": as_of and as_of.isoformat()}
        working_set = self.working_set.replace(working_set, batch_id, metadata)
        self.table.replace(
            dashboard.build_dashboard_panels(working_set, as_of, self.range_s),
            batch_id,
            metadata,
        )
