"""Dashboard metric panels, computed from scraped counters (`metric_samples`).

A sample's delta is its increase since the series' previous finite sample, with no lookback limit. A decrease is a
counter reset (the instance restarted), in which case the delta is the sample's full value. The increase at a tick
sums the deltas of the samples in (tick - range, tick], without extrapolation.
"""

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    isnan,
    lag,
    last,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from moderato import defaults
from moderato.functions.clock import (
    HOUR_S,
    timestamp_literal,
    ceil_to,
    floor_to,
    in_trailing_window,
    seconds_to_micros,
    micros_between,
    add_seconds,
)
from moderato.functions.labels import latency_band
from moderato.functions.numeric import (
    PERCENTILES,
    finite_or_null,
    is_finite,
    quantile_in_bucket,
)
from moderato.operators.scaling import union_all, with_previous
from moderato.operators.ticks import latest, compute_trailing_sums
from moderato.schemas import SERIES_COLUMNS
from moderato.scratch import materialize

# Labels that identify a series within one metric and handler.
LABELS = ("instance_name", "http_method", "status")

# Series are sorted in time blocks of this length, so that a long or dense series is spread across many tasks.
_BLOCK_S = 900


def is_request_counter() -> Column:
    return _is_classifier_metric(defaults.REQUESTS_METRIC) & col("le").isNull()


def is_duration_total() -> Column:
    return (
        _is_classifier_metric(
            defaults.DURATION_SUM_METRIC, defaults.DURATION_COUNT_METRIC
        )
        & col("le").isNull()
    )


def is_duration_bucket() -> Column:
    return (
        _is_classifier_metric(defaults.DURATION_BUCKET_METRIC)
        & (col("le") > 0)
        & ~isnan("le")
    )


def get_latest_tick(
    samples: DataFrame, step_s: float = defaults.STEP_S
) -> datetime | None:
    """Return the first tick at or after the latest sample, which is the default as-of time."""
    return latest(samples, ceil_to("ts", step_s))


def select_series(
    samples: DataFrame,
    metric: str,
    labels: Mapping[str, str | float | None] | None = None,
    as_of: datetime | None = None,
    range_s: float = defaults.DASHBOARD_RANGE_S,
) -> DataFrame:
    """Return a metric's distinct samples that match `labels` in the trailing window. Non-finite values become null."""
    condition = (col("metric") == metric) & in_trailing_window(
        col("ts"), range_s, as_of or get_latest_tick(samples)
    )
    for name, value in (labels or {}).items():
        condition &= col(name).isNull() if value is None else col(name) == value
    return (
        samples.where(condition)
        .withColumn("sample_value", finite_or_null(col("sample_value")))
        .distinct()
    )


def get_latest_finite_samples(samples: DataFrame) -> DataFrame:
    """Return the latest finite sample of each series."""
    return (
        samples.where(is_finite("sample_value"))
        .groupBy(*SERIES_COLUMNS)
        .agg(
            F.max("ts").alias("ts"), max_by("sample_value", "ts").alias("sample_value")
        )
    )


def compute_counter_deltas(
    samples: DataFrame, after: datetime | None = None
) -> DataFrame:
    """Compute `delta` and `is_reset` for every finite sample that has a previous one.

    If `after` is set, only later samples are returned. Earlier ones are reduced map-side to one per series.
    """
    finite_samples = samples.where(is_finite("sample_value")).select(
        *SERIES_COLUMNS, "ts", "sample_value"
    )
    block = floor_to("ts", _BLOCK_S)
    block_filter = None
    if after is not None:
        block_filter = col("ts") > timestamp_literal(after)
        block = when(block_filter, block).otherwise(
            add_seconds(timestamp_literal(after), -_BLOCK_S)
        )
    value = col("sample_value")
    prev_value = col("previous.sample_value")
    delta = when(value < prev_value, value).otherwise(value - prev_value)
    return (
        with_previous(finite_samples, SERIES_COLUMNS, "ts", block, block_filter)
        .where(prev_value.isNotNull())
        .select(
            *SERIES_COLUMNS,
            "ts",
            delta.alias("delta"),
            (value < prev_value).alias("is_reset"),
        )
    )


def compute_counter_increase(
    deltas: DataFrame,
    range_s: float,
    by: tuple[str, ...] = SERIES_COLUMNS,
    step_s: float = defaults.STEP_S,
) -> DataFrame:
    """Compute the total `increase` and its `per_second` rate at each tick, grouped by the `by` columns."""
    steps = deltas.select(
        *by, ceil_to("ts", step_s).alias("tick"), col("delta").alias("increase")
    )
    return compute_trailing_sums(steps, by, range_s, step_s).withColumn(
        "per_second", col("increase") / range_s
    )


def compute_series_ratio(
    deltas: DataFrame,
    numerator: str,
    denominator: str,
    range_s: float,
    step_s: float = defaults.STEP_S,
) -> DataFrame:
    """Compute the `ratio` of two metrics' increases, matched on labels and tick. Unmatched increases are dropped.

    Both metrics are pivoted into columns of a single aggregation to avoid a join.
    """
    metrics = {"numerator": numerator, "denominator": denominator}
    operands = (
        when(col("metric") == metric, col("delta")).alias(name)
        for name, metric in metrics.items()
    )
    steps = deltas.select(*LABELS, ceil_to("ts", step_s).alias("tick"), *operands)
    return (
        compute_trailing_sums(steps, LABELS, range_s, step_s)
        .where(col("numerator").isNotNull() & col("denominator").isNotNull())
        .withColumn("ratio", try_divide("numerator", "denominator"))
    )


def compute_mean_latency(
    deltas: DataFrame, range_s: float = defaults.LATENCY_RANGE_S
) -> DataFrame:
    """Compute the mean latency in seconds and its band from the deltas of the duration sum and count."""
    return compute_series_ratio(
        deltas, defaults.DURATION_SUM_METRIC, defaults.DURATION_COUNT_METRIC, range_s
    ).select(
        *LABELS,
        "tick",
        col("denominator").alias("requests"),
        col("ratio").alias("mean_s"),
        latency_band(col("ratio")).alias("band"),
    )


def bucket_counts(
    deltas: DataFrame, range_s: float = defaults.LATENCY_RANGE_S
) -> DataFrame:
    """Compute each bucket's `lower` bound and its cumulative counts `below` and `through` at each tick.

    Buckets miss scrapes independently, so their increases may not be monotonic in `le`. A running maximum fixes that.
    """
    bucket_window = Window.partitionBy(*LABELS, "tick").orderBy("le")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    count_below = F.max("increase").over(preceding_window)
    return compute_counter_increase(deltas, range_s, (*LABELS, "le")).select(
        *LABELS,
        "tick",
        "le",
        coalesce(F.max("le").over(preceding_window), lit(0.0)).alias("lower"),
        coalesce(count_below, lit(0.0)).alias("below"),
        greatest(count_below, "increase").alias("through"),
    )


def compute_latency_heatmap(
    buckets: DataFrame, range_s: float = defaults.LATENCY_RANGE_S
) -> DataFrame:
    """Compute each bucket's non-cumulative rate from `bucket_counts` output over the same range."""
    return buckets.select(
        *LABELS,
        "tick",
        "le",
        ((col("through") - col("below")) / range_s).alias("per_second"),
    )


def compute_latency_quantiles(buckets: DataFrame) -> DataFrame:
    """Compute quantiles from `bucket_counts` output with arbitrary bucket bounds.

    Quantiles are null unless there are requests, at least one finite bucket and a +Inf bucket.
    """
    total = F.max(when(col("le") == math.inf, col("through"))).over(
        Window.partitionBy(*LABELS, "tick")
    )
    requests = col("requests")
    bucket = struct("lower", "le", "below", "through")
    is_defined = (F.max(requests) > 0) & (F.min("le") < math.inf)
    return (
        buckets.withColumn("requests", total)
        .groupBy(*LABELS, "tick")
        .agg(
            F.max("requests").alias("requests"),
            *(
                when(is_defined, F.max(quantile_in_bucket(p, requests, bucket))).alias(
                    f"p{p}_s"
                )
                for p in PERCENTILES
            ),
        )
    )


def compute_hourly_status_breakdown(deltas: DataFrame) -> DataFrame:
    """Aggregate requests by status and method across all instances, for the hour ending at each `hour_end`."""
    hourly = deltas.groupBy(
        ceil_to("ts", HOUR_S).alias("hour_end"), "status", "http_method"
    ).agg(
        count_distinct("instance_name").alias("instances"),
        F.sum("delta").alias("requests"),
    )
    return hourly.withColumn(
        "share",
        try_divide("requests", F.sum("requests").over(Window.partitionBy("hour_end"))),
    )


def compute_scrape_health(
    samples: DataFrame, step_s: float = defaults.STEP_S
) -> DataFrame:
    """Summarize scrapes, missed scrapes, restarts and null or non-finite samples for each instance."""
    summary = materialize(summarize_scrapes(samples), "scrapes")
    decreased = col("edge.value") < lag("edge.value").over(
        Window.partitionBy("edge.series").orderBy("ts")
    )
    boundary_rows = summary.where(col("edge").isNotNull())
    boundary_resets = boundary_rows.select(
        "instance_name", "ts", coalesce("is_reset", decreased).alias("is_reset")
    )
    scrapes = (
        union_all([summary.drop("edge"), boundary_resets])
        .groupBy("instance_name", "ts")
        .agg(
            F.max("is_reset").alias("is_reset"),
            F.sum("bad_samples").alias("bad_samples"),
        )
    )
    # Only one row per scrape remains, so an instance's window partition grows only with the time span.
    gap_us = micros_between(
        lag("ts").over(Window.partitionBy("instance_name").orderBy("ts")), "ts"
    )
    missed_scrapes = greatest(
        floor(col("gap_us") / seconds_to_micros(step_s) + 0.5) - 1, lit(0)
    )
    return (
        scrapes.withColumn("gap_us", gap_us)
        .groupBy("instance_name")
        .agg(
            count("*").alias("scrapes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum(missed_scrapes).alias("missed_scrapes"),
            F.max("gap_us").alias("longest_gap_us"),
            count_if("is_reset").alias("restarts"),
            F.sum("bad_samples").alias("bad_samples"),
        )
    )


def summarize_scrapes(samples: DataFrame) -> DataFrame:
    """Count each scrape's `bad_samples` and flag counter resets within a block (`is_reset`), in a single scan.

    A series' first and last finite values in each block are kept as `edge` rows to detect resets across blocks.
    """
    value = col("value")
    block_window = Window.partitionBy(
        *SERIES_COLUMNS, floor_to("ts", _BLOCK_S)
    ).orderBy("ts")
    prev_value = last(value, ignorenulls=True).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_last = col("ts") == F.max(when(value.isNotNull(), col("ts"))).over(
        full_block_window
    )
    edge = when(
        value.isNotNull() & (prev_value.isNull() | is_last),
        struct(struct(*SERIES_COLUMNS).alias("series"), value),
    )
    return (
        samples.select(
            *SERIES_COLUMNS, "ts", finite_or_null(col("sample_value")).alias("value")
        )
        .distinct()
        .select(
            "instance_name",
            "ts",
            value,
            edge.alias("edge"),
            (value < prev_value).alias("is_reset"),
        )
        .groupBy("instance_name", "ts", "edge")
        .agg(
            F.max("is_reset").alias("is_reset"),
            count_if(value.isNull()).alias("bad_samples"),
        )
    )


def _is_classifier_metric(*metrics: str) -> Column:
    return col("metric").isin(*metrics) & (
        col("handler") == defaults.CLASSIFIER_HANDLER
    )
