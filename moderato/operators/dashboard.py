"""Point-in-time snapshot of all metric panels on the monitoring dashboard, as a long-format table."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, max_by

from moderato import defaults
from moderato.functions.clock import (
    timestamp_literal,
    ceil_to,
    floor_to,
    in_trailing_window,
    to_utc,
    add_seconds,
)
from moderato.functions.labels import latency_band
from moderato.functions.numeric import PERCENTILES
from moderato.operators import series
from moderato.operators.scaling import union_all
from moderato.operators.series import LABELS
from moderato.scratch import materialize


def horizon(as_of: datetime | None, range_s: float) -> datetime | None:
    """Return the timestamp at or before which the panels need samples only as a baseline for later deltas."""
    return as_of and to_utc(as_of) - timedelta(
        seconds=range_s + defaults.STATUS_RANGE_S
    )


def is_dashboard_series() -> Column:
    """Return whether a sample belongs to a series used by any panel."""
    return (
        series.is_request_counter()
        | series.is_duration_total()
        | series.is_duration_bucket()
    )


def baseline(samples: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the latest finite sample of each dashboard series up to `cutoff`. The panels need nothing older."""
    return series.get_latest_finite_samples(
        samples.where(is_dashboard_series() & (col("ts") <= timestamp_literal(cutoff)))
    )


def build_dashboard_panels(
    samples: DataFrame,
    as_of: datetime | None = None,
    range_s: float = defaults.DASHBOARD_RANGE_S,
) -> DataFrame:
    """Build the panels over (as_of - range_s, as_of], per instance, method and status.

    `rate`, `p50`, `p95`, `p99` and `heatmap` have a row for each tick; `mean`, `status` and `total` show their
    latest value. Deltas are computed once for all panels, and only within the lookback window.
    """
    as_of = as_of or series.get_latest_tick(samples)
    in_range = in_trailing_window(col("tick"), range_s, as_of)
    is_counter = series.is_request_counter()
    is_total = series.is_duration_total()
    is_bucket = series.is_duration_bucket()
    panel_samples = samples.where(
        is_dashboard_series() & (col("ts") <= timestamp_literal(as_of))
    )
    deltas = materialize(
        series.compute_counter_deltas(panel_samples, after=horizon(as_of, range_s)),
        "deltas",
    )

    def filter_deltas(series_filter: Column, panel_range_s: float) -> DataFrame:
        return deltas.where(
            series_filter
            & in_trailing_window(col("ts"), range_s + panel_range_s, as_of)
        )

    rate = series.compute_counter_increase(
        filter_deltas(is_counter, defaults.RATE_RANGE_S), defaults.RATE_RANGE_S, LABELS
    )
    histogram = series.bucket_counts(
        filter_deltas(is_bucket, defaults.LATENCY_RANGE_S)
    ).where(in_range)
    mean = series.compute_mean_latency(
        filter_deltas(is_total, defaults.LATENCY_RANGE_S)
    ).where(in_range)
    is_post_counter = is_counter & (col("http_method") == defaults.CLASSIFIER_METHOD)
    total = series.get_latest_finite_samples(
        samples.where(is_post_counter & in_trailing_window(col("ts"), range_s, as_of))
    )
    panels = [
        _to_panel_rows("rate", rate.where(in_range), "per_second"),
        _unpivot_quantile_panels(series.compute_latency_quantiles(histogram)),
        _to_panel_rows(
            "heatmap", series.compute_latency_heatmap(histogram), "per_second", "le"
        ),
        _to_panel_rows("mean", _get_latest_mean(mean), "mean_s", "band"),
        _to_panel_rows(
            "status",
            _get_latest_hourly_increase(deltas.where(is_counter), as_of).where(
                in_range
            ),
            "increase",
        ),
        _to_panel_rows("total", total.withColumnRenamed("ts", "tick"), "sample_value"),
    ]
    return union_all(panels).select(
        "panel", *LABELS, "le", col("tick").alias("shown_at"), "panel_value", "band"
    )


def _to_panel_rows(
    panel: str, df: DataFrame, value_col: str, *extra_cols: str
) -> DataFrame:
    return df.select(
        lit(panel).alias("panel"),
        *LABELS,
        "tick",
        col(value_col).alias("panel_value"),
        *extra_cols,
    )


def _unpivot_quantile_panels(quantiles: DataFrame) -> DataFrame:
    value_cols = [
        col(f"p{percentile}_s").alias(f"p{percentile}") for percentile in PERCENTILES
    ]
    return quantiles.unpivot(
        [*LABELS, "tick"], value_cols, "panel", "panel_value"
    ).dropna(subset="panel_value")


def _get_latest_mean(means: DataFrame) -> DataFrame:
    return (
        means.where(col("mean_s").isNotNull())
        .groupBy(*LABELS)
        .agg(F.max("tick").alias("tick"), max_by("mean_s", "tick").alias("mean_s"))
        .withColumn("band", latency_band(col("mean_s")))
    )


def _get_latest_hourly_increase(deltas: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return each counter's increase at its latest tick with data, without computing earlier ticks."""
    lookback_s = defaults.STATUS_RANGE_S - defaults.STEP_S
    steps = deltas.groupBy(*LABELS, ceil_to("ts", defaults.STEP_S).alias("step")).agg(
        F.sum("delta").alias("delta")
    )
    last_step = F.max("step").over(Window.partitionBy(*LABELS))
    return (
        steps.withColumn(
            "tick",
            least(
                add_seconds(last_step, lookback_s),
                floor_to(timestamp_literal(as_of), defaults.STEP_S),
            ),
        )
        .where(col("tick").between(col("step"), add_seconds("step", lookback_s)))
        .groupBy(*LABELS, "tick")
        .agg(F.sum("delta").alias("increase"))
    )
