"""Jobs that maintain the metric tables."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_seconds, unix_seconds

from moderato import defaults
from moderato.functions.clock import HOUR_S, timestamp_literal, floor_to
from moderato.operators import dashboard, request_panels, series
from moderato.operators.request_panels import REQUEST_LABELS, Histogram
from moderato.scratch import materialize
from moderato.sinks.totals import add_to_totals
from moderato.sinks.versioned import VersionedTable

logger = logging.getLogger(__name__)


def roll_up_samples(
    request_log: DataFrame,
    table: VersionedTable,
    step_s: float = defaults.STEP_S,
    histogram: Histogram = Histogram(),
) -> DataFrame:
    """Overwrite the table with cumulative metric samples built from the request log."""
    return table.replace(request_panels.metric_samples(request_log, step_s, histogram))


class Dashboard:
    """A persisted `snapshot` of all metric panels over the last `range_s` seconds.

    A delta can depend on an arbitrarily old sample, so a `baseline` table stores each series' last value before
    the lookback cutoff. The next refresh then scans only the samples after that cutoff.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        range_s: float = defaults.DASHBOARD_RANGE_S,
    ):
        self.snapshot = VersionedTable(spark, path)
        self.baseline = VersionedTable(spark, f"{path}/baseline")
        self.range_s = range_s

    def refresh(
        self, samples: DataFrame, as_of: datetime | None = None, rescan: bool = False
    ) -> DataFrame:
        """Overwrite the snapshot. `as_of` defaults to the tick of the latest sample.

        `rescan` rebuilds the baseline, which is required after adding samples older than its cutoff.
        """
        input_samples = samples if rescan else self.since_baseline(samples, as_of)
        as_of = as_of or series.get_latest_tick(input_samples)
        cutoff = dashboard.horizon(as_of, self.range_s)
        commit_metadata = {"horizon": cutoff and cutoff.isoformat()}
        self.baseline.replace(
            dashboard.baseline(input_samples, cutoff), note=commit_metadata
        )
        return self.snapshot.replace(
            dashboard.build_dashboard_panels(
                self.since_baseline(samples), as_of, self.range_s
            )
        )

    def since_baseline(
        self, samples: DataFrame, as_of: datetime | None = None
    ) -> DataFrame:
        """Union the baseline with later samples, or return all samples if it is missing or too recent for `as_of`."""
        commit = self.baseline.latest()
        cutoff = (
            commit
            and commit.note["horizon"]
            and datetime.fromisoformat(commit.note["horizon"])
        )
        if not cutoff or (as_of and dashboard.horizon(as_of, self.range_s) < cutoff):
            return samples
        return samples.where(col("ts") > timestamp_literal(cutoff)).unionByName(
            self.baseline.read(commit)
        )


class MinuteRollup:
    """A persisted per-minute rollup of the request log, maintained by merging each hourly load exactly once.

    The list of merged loads is committed atomically with the rows, so a crash cannot leave them inconsistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, key=["minute_start", *REQUEST_LABELS])

    def merged_loads(self) -> list[list[int]]:
        """Return the merged loads as [start, end) spans of `logged_at`, in epoch seconds."""
        commit = self.table.latest()
        return commit.note["merged_loads"] if commit else []

    def merge(
        self, request_log: DataFrame, complete_until: datetime | None = None
    ) -> None:
        """Merge the pending loads in `request_log` in chronological order, with one commit per load.

        Merged loads are never reprocessed, so loads ending after `complete_until` (default: now) are deferred
        to a later run. The log is scanned once for all pending loads.
        """
        merged_spans = self.merged_loads()
        complete_rows = request_log.where(
            col("logged_at")
            < floor_to(
                timestamp_literal(complete_until or datetime.now(timezone.utc)), HOUR_S
            )
        )
        pending = materialize(
            request_panels.build_minute_rollup(
                _exclude_spans(complete_rows, merged_spans)
            ),
            "loads",
        )
        load_starts = sorted(
            pending.agg(collect_set(unix_seconds("last_load"))).first()[0]
        )
        if not load_starts and not merged_spans:
            self.table.replace(pending, note={"merged_loads": []})
        for start in load_starts:
            merged_spans = _merge_spans([*merged_spans, [start, start + HOUR_S]])
            load = pending.where(col("last_load") == timestamp_seconds(lit(start)))
            add_to_totals(
                self.table,
                load,
                "minute_start",
                combine={"last_load": F.max},
                note={"merged_loads": merged_spans},
            )
        logger.info("merged %d loads", len(load_starts))


def _exclude_spans(request_log: DataFrame, spans: list[list[int]]) -> DataFrame:
    """Filter out rows logged within the spans. Predicate pushdown lets the scan skip the files of old loads."""
    for span in spans:
        start, end = (timestamp_seconds(lit(epoch_s)) for epoch_s in span)
        request_log = request_log.where(
            (col("logged_at") < start) | (col("logged_at") >= end)
        )
    return request_log


def _merge_spans(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] == start:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
