"""Dashboard metric panels, computed exactly from the service's access log (`request_log`).

The value at a tick covers the requests in [tick - range, tick). Requests are pre-aggregated per step, so the
downstream cost depends on the time span and label cardinality rather than on request volume.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    transform,
    when,
)

from moderato import defaults
from moderato.functions.clock import (
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    timestamp_literal,
    floor_to,
    add_seconds,
    next_step_boundary,
)
from moderato.functions.labels import latency_band
from moderato.functions.numeric import PERCENTILES, quantile_in_bucket
from moderato.operators.ticks import consecutive_run_key, compute_trailing_sums

REQUEST_LABELS = ("handler", "http_method", "status")


def filter_classifier_requests(
    log: DataFrame, handler: str = defaults.CLASSIFIER_HANDLER
) -> DataFrame:
    return log.where(col("handler") == handler)


def dedup_requests(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `request_id` and `columns`, and deduplicate. Duplicates are identical, so a hash aggregate suffices."""
    return log.select("request_id", *columns).distinct()


@dataclass(frozen=True)
class Histogram:
    """Latency buckets defined by ascending finite upper bounds in seconds, plus an implicit +Inf bucket."""

    finite_bounds: Sequence[float] = defaults.LATENCY_BOUNDS_S

    def __post_init__(self):
        if not all(lower < upper for lower, upper in pairwise([0, *self.bounds])):
            raise ValueError("bucket bounds must be positive, finite and ascending")

    @property
    def bounds(self) -> list[float]:
        return [*map(float, self.finite_bounds), math.inf]

    @property
    def columns(self) -> list[str]:
        """Column names of the cumulative counts. The last one counts every request with a valid duration."""
        return [f"up_to_bound_{index}" for index in range(len(self.bounds))]

    def aggregates(self) -> list[Column]:
        """Return aggregates for the cumulative counts and `total_us`, ignoring null and negative durations."""
        duration_us = _valid_duration()
        counts = (
            count_if(duration_us / MICROS_PER_SECOND <= bound) for bound in self.bounds
        )
        total_us = coalesce(F.sum(duration_us), lit(0)).alias("total_us")
        return [
            *(count.alias(name) for count, name in zip(counts, self.columns)),
            total_us,
        ]

    def buckets(self) -> Column:
        """Return an array of buckets: bounds `lower` and `le`, and their cumulative counts `below` and `through`."""
        counts = [lit(0), *self.columns]
        arrays = (
            lit([0.0, *self.bounds[:-1]]),
            lit(self.bounds),
            array(counts[:-1]),
            array(counts[1:]),
        )
        return arrays_zip(*arrays).cast(
            "array<struct<lower: double, le: double, below: bigint, through: bigint>>"
        )


@dataclass(frozen=True)
class Panel(ABC):
    """Base panel, split into additive totals and derived metrics so that a stream can update it incrementally."""

    range_s: float
    step_s: float = defaults.STEP_S
    by: tuple[str, ...] = ("http_method", "status")

    def compute(self, log: DataFrame) -> DataFrame:
        return self.finish(self.totals(self.requests(log)))

    def requests(self, log: DataFrame) -> DataFrame:
        """Return the filtered, deduplicated log records with the columns that `totals` needs."""
        return dedup_requests(self.lines(log), self.inputs)

    def lines(self, log: DataFrame) -> DataFrame:
        return filter_classifier_requests(log)

    @property
    def inputs(self) -> list[str]:
        return [*self.by, "ts"]

    def totals(self, requests: DataFrame) -> DataFrame:
        """Aggregate to one row per label set and tick. Totals are additive across disjoint sets of requests."""
        steps = requests.groupBy(
            *self.by, next_step_boundary("ts", self.step_s).alias("tick")
        ).agg(*self.aggregates())
        return compute_trailing_sums(steps, self.by, self.range_s, self.step_s)

    def aggregates(self) -> list[Column]:
        return [F.count("*").alias("requests")]

    @abstractmethod
    def finish(self, totals: DataFrame) -> DataFrame:
        """Add the derived metric columns. `totals` must contain every row for each tick it includes."""


@dataclass(frozen=True)
class RatePanel(Panel):
    """Requests per second."""

    range_s: float = defaults.RATE_RANGE_S

    def finish(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn("per_second", col("requests") / self.range_s)


@dataclass(frozen=True)
class StatusPanel(Panel):
    """Each label set's share of the requests."""

    range_s: float = defaults.STATUS_RANGE_S

    def finish(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "share",
            col("requests") / F.sum("requests").over(Window.partitionBy("tick")),
        )

    def at_tick(self, log: DataFrame, as_of: datetime | None) -> DataFrame:
        """Compute the panel at `as_of`, scanning only the log records in its trailing window."""
        in_range = (
            col("ts") >= add_seconds(timestamp_literal(as_of), -self.range_s)
        ) & (col("ts") < timestamp_literal(as_of))
        totals = (
            self.requests(log.where(in_range)).groupBy(*self.by).agg(*self.aggregates())
        )
        return self.finish(totals.withColumn("tick", timestamp_literal(as_of)))


@dataclass(frozen=True)
class LatencyPanel(Panel):
    """Mean latency and its band, quantiles interpolated from the histogram, and per-bucket counts."""

    range_s: float = defaults.LATENCY_RANGE_S
    histogram: Histogram = Histogram()

    def lines(self, log: DataFrame) -> DataFrame:
        return filter_classifier_requests(log).where(col("duration_us") >= 0)

    @property
    def inputs(self) -> list[str]:
        return [*super().inputs, "duration_us"]

    def aggregates(self) -> list[Column]:
        return [*super().aggregates(), *self.histogram.aggregates()]

    def finish(self, totals: DataFrame) -> DataFrame:
        def quantile(percent: int) -> Column:
            return array_max(
                transform(
                    "buckets", lambda b: quantile_in_bucket(percent, col("requests"), b)
                )
            )

        mean_s = col("total_us") / (col("requests") * MICROS_PER_SECOND)
        quantiles = {f"p{percent}_s": quantile(percent) for percent in PERCENTILES}
        bucket_counts = array_join(
            transform("buckets", lambda b: (b["through"] - b["below"]).cast("string")),
            ",",
        )
        return (
            totals.withColumn("buckets", self.histogram.buckets())
            .withColumns(
                {
                    "mean_s": mean_s,
                    "band": latency_band(mean_s),
                    **quantiles,
                    "bucket_counts": bucket_counts,
                }
            )
            .drop("buckets")
        )

    def heatmap(self, totals: DataFrame) -> DataFrame:
        """Return one row per non-empty bucket `le`, with its non-cumulative count and rate."""
        return (
            totals.select(*self.by, "tick", inline(self.histogram.buckets()))
            .select(
                *self.by,
                "tick",
                "le",
                (col("through") - col("below")).alias("requests"),
            )
            .where(col("requests") > 0)
            .withColumn("per_second", col("requests") / self.range_s)
        )

    def episodes(self, panel: DataFrame) -> DataFrame:
        """Sessionize the consecutive ticks at which a label set's mean latency was outside the green band."""
        return (
            panel.where(col("band") != "green")
            .groupBy(*self.by, consecutive_run_key("tick", self.step_s))
            .agg(
                F.min("tick").alias("first_tick"),
                F.max("tick").alias("last_tick"),
                F.count("*").alias("ticks"),
                count_if(col("band") == "red").alias("red_ticks"),
                F.max("mean_s").alias("peak_mean_s"),
            )
            .drop("session_window")
        )


def count_predictions_by_status(log: DataFrame) -> DataFrame:
    """Count classification requests by status, including retries and errors to match the service's counter."""
    post_requests = filter_classifier_requests(log).where(
        col("http_method") == defaults.CLASSIFIER_METHOD
    )
    return (
        dedup_requests(post_requests, ["status", "ts"])
        .groupBy("status")
        .agg(F.count("*").alias("total"), F.max("ts").alias("last_ts"))
    )


def estimate_latency_percentiles(log: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate percentiles of raw durations by instance and hour. Relative rank error is at most 1 / `accuracy`."""
    timed_requests = filter_classifier_requests(log).where(col("duration_us") >= 0)
    estimates = percentile_approx(
        "duration_us", [percent / 100 for percent in PERCENTILES], accuracy
    )
    return (
        dedup_requests(timed_requests, ["instance_name", "ts", "duration_us"])
        .groupBy("instance_name", floor_to("ts", HOUR_S).alias("hour_start"))
        .agg(
            F.count("*").alias("requests"),
            *(
                estimates[index].alias(f"p{percent}_us")
                for index, percent in enumerate(PERCENTILES)
            ),
            F.max("duration_us").alias("max_us"),
        )
    )


def metric_samples(
    log: DataFrame,
    step_s: float = defaults.STEP_S,
    histogram: Histogram = Histogram(),
    by: Sequence[str] = REQUEST_LABELS,
) -> DataFrame:
    """Simulate scraped cumulative counters: an initial zero, then one sample after each step with requests.

    The running sums are computed over one row per step, regardless of a label set's request volume.
    """
    counter_columns = ["requests", "total_us", *histogram.columns]
    running_window = (
        Window.partitionBy(*by)
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # A label set's first step also emits the initial zero samples, one tick earlier.
    zero_flags = when(
        row_number().over(running_window) == 1, lit([True, False])
    ).otherwise(lit([False]))
    running_totals = (
        dedup_requests(log, [*by, "ts", "duration_us"])
        .groupBy(*by, next_step_boundary("ts", step_s).alias("tick"))
        .agg(F.count("*").alias("requests"), *histogram.aggregates())
        .withColumns(
            {name: F.sum(name).over(running_window) for name in counter_columns}
            | {"zero_or_not": zero_flags}
        )
        .withColumn("is_zero", explode("zero_or_not"))
        .withColumn(
            "tick",
            when(col("is_zero"), add_seconds("tick", -step_s)).otherwise(col("tick")),
        )
    )

    def build_sample(metric: str, value: Column, le: float | None = None) -> Column:
        return struct(
            lit(metric).alias("metric"),
            lit(le).cast("double").alias("le"),
            when(col("is_zero"), 0.0)
            .otherwise(value.cast("double"))
            .alias("sample_value"),
        )

    buckets = zip(histogram.columns, histogram.bounds)
    samples = array(
        build_sample(defaults.REQUESTS_METRIC, col("requests")),
        build_sample(defaults.DURATION_COUNT_METRIC, col(histogram.columns[-1])),
        build_sample(defaults.DURATION_SUM_METRIC, col("total_us") / MICROS_PER_SECOND),
        *(
            build_sample(defaults.DURATION_BUCKET_METRIC, col(name), le)
            for name, le in buckets
        ),
    )
    return running_totals.select(*by, "tick", inline(samples)).select(
        "metric", *by, "le", "tick", "sample_value"
    )


def build_minute_rollup(log: DataFrame) -> DataFrame:
    """Aggregate request counts and durations by minute and label set for each hourly load (`last_load`)."""
    load_hour = floor_to("logged_at", HOUR_S).alias("last_load")
    return (
        dedup_requests(log, [*REQUEST_LABELS, "ts", "logged_at", "duration_us"])
        .groupBy(
            floor_to("ts", MINUTE_S).alias("minute_start"), *REQUEST_LABELS, load_hour
        )
        .agg(
            F.count("*").alias("requests"),
            F.count(_valid_duration()).alias("timed"),
            coalesce(F.sum(_valid_duration()), lit(0)).alias("total_us"),
            lit(1).cast("bigint").alias("loads"),
        )
    )


def _valid_duration() -> Column:
    return when(col("duration_us") >= 0, col("duration_us"))
