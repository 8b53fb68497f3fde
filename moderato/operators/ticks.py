"""Trailing-window sums evaluated at ticks, which are epoch-aligned multiples of a step interval."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    session_window,
    timestamp_micros,
    unix_micros,
)

from moderato.functions.clock import micros_to_datetime, seconds_to_micros


def compute_trailing_sums(
    steps: DataFrame, keys: Sequence[str], range_s: float, step_s: float
) -> DataFrame:
    """Sum each value column by `keys` over the trailing window ending at each tick. Empty windows produce no row.

    Each row of `steps` represents the step that ends at its `tick`. A sliding window over raw rows would replicate
    each of them range / step times; here only the per-step totals are replicated.
    """
    step_us = seconds_to_micros(step_s)
    range_us = seconds_to_micros(range_s)
    if step_us <= 0 or range_us <= 0 or range_us % step_us:
        raise ValueError(
            f"the range ({range_s} s) must be a positive multiple of the step ({step_s} s)"
        )
    value_columns = [name for name in steps.columns if name not in (*keys, "tick")]
    return (
        steps.withColumn(
            "ahead_us", explode(sequence(lit(0), lit(range_us - step_us), lit(step_us)))
        )
        .groupBy(
            *keys, timestamp_micros(unix_micros("tick") + col("ahead_us")).alias("tick")
        )
        .agg(*(F.sum(name).alias(name) for name in value_columns))
    )


def consecutive_run_key(tick: str, step_s: float) -> Column:
    """Return a session window that groups rows at consecutive ticks into runs."""
    return session_window(tick, f"{seconds_to_micros(step_s) + 1} microseconds")


def latest(df: DataFrame, ts: Column) -> datetime | None:
    """Return the maximum value of a timestamp expression, or None if `df` is empty."""
    return micros_to_datetime(df.agg(unix_micros(F.max(ts))).first()[0])


def get_time_span(df: DataFrame, ts: str) -> tuple[datetime | None, datetime | None]:
    """Return the minimum and maximum values of a timestamp column."""
    min_us, max_us = df.agg(unix_micros(F.min(ts)), unix_micros(F.max(ts))).first()
    return micros_to_datetime(min_us), micros_to_datetime(max_us)
