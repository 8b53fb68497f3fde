"""Numeric expressions for metrics and quality reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

PERCENTILES = (50, 95, 99)


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for infinities and NaN (which Spark sorts above them), null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def quantile_in_bucket(percentile: int, total: Column, bucket: Column) -> Column:
    """Interpolate a quantile within a histogram bucket, or return null if it falls in another bucket.

    The `bucket` struct holds the bounds `lower` and `le` and their cumulative counts `below` and `through`.
    Ranks are scaled by 100 for comparison, because 0.95 * total is not exact in floating point. The +Inf
    bucket cannot be interpolated, so its lower bound is returned.
    """
    lower, upper, lower_count, upper_count = (
        bucket[name] for name in ("lower", "le", "below", "through")
    )
    rank = total * percentile
    interpolated = lower + (upper - lower) * try_divide(
        rank - lower_count * 100, (upper_count - lower_count) * 100
    )
    contains_rank = (lower_count * 100 < rank) & (rank <= upper_count * 100)
    return when(contains_rank, when(upper == math.inf, lower).otherwise(interpolated))


def confusion_counts(predicted: Column, actual: Column) -> list[Column]:
    """Build the confusion matrix aggregates tp, fp, fn and tn. Actual labels other than 0 or 1 are ignored."""
    return [
        count_if(predicted & (actual == 1)).alias("tp"),
        count_if(predicted & (actual == 0)).alias("fp"),
        count_if(~predicted & (actual == 1)).alias("fn"),
        count_if(~predicted & (actual == 0)).alias("tn"),
    ]


def precision_and_recall() -> dict[str, Column]:
    """Compute precision and recall for the toxic class from the `confusion_counts` columns; null if undefined."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "toxic_precision": try_divide(tp, tp + fp),
        "toxic_recall": try_divide(tp, tp + fn),
    }
