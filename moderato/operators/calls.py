"""Client-side metrics for the classifier service, derived from `classifier_replies`."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    make_dt_interval,
    nullif,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from moderato import defaults
from moderato.functions.clock import (
    MINUTE_S,
    timestamp_literal,
    floor_to,
    add_seconds,
    next_step_boundary,
)
from moderato.operators.request_panels import LatencyPanel
from moderato.operators.ticks import consecutive_run_key
from moderato.schemas import POSITION_COLUMNS

_CALL_KEY = (*POSITION_COLUMNS, "attempt_no")
_LATENCY_PANEL = LatencyPanel()


def detect_outages(replies: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return maximal runs of minutes that each have at least `min_failures` failures and a failure rate of 50% or more.

    A call fails if it gets no response or a status of 500 or above. `records_hit` counts the distinct affected records.
    """
    failed = col("http_status").isNull() | (col("http_status") >= 500)
    calls = replies.select(
        *_CALL_KEY,
        floor_to("sent_at", MINUTE_S).alias("minute"),
        failed.alias("failed"),
    )
    outages = (
        calls.distinct()
        .groupBy("minute")
        .agg(count("*").alias("calls"), count_if("failed").alias("failures"))
        .where(
            (col("failures") >= min_failures) & (2 * col("failures") >= col("calls"))
        )
        .groupBy(consecutive_run_key("minute", MINUTE_S))
        .agg(
            F.min("minute").alias("started_at"),
            add_seconds(F.max("minute"), MINUTE_S).alias("ended_at"),
            F.sum("calls").alias("calls"),
            F.sum("failures").alias("failures"),
        )
        .drop("session_window")
    )
    # Explode each outage into minutes to turn the range join into an equi-join.
    minutes = sequence(
        "started_at", add_seconds("ended_at", -MINUTE_S), make_dt_interval(mins=lit(1))
    )
    return (
        calls.where("failed")
        .join(outages.withColumn("minute", explode(minutes)), "minute")
        .groupBy(*outages.columns)
        .agg(count_distinct(*POSITION_COLUMNS).alias("records_hit"))
    )


def calls_to_request_log(replies: DataFrame) -> DataFrame:
    """Convert calls to the access log schema used by the request panels. `status` falls back to the transport error."""
    return replies.select(
        struct(*_CALL_KEY).alias("request_id"),
        col("sent_at").alias("ts"),
        lit(defaults.CLASSIFIER_HANDLER).alias("handler"),
        lit(defaults.CLASSIFIER_METHOD).alias("http_method"),
        coalesce(col("http_status").cast("string"), "transport_error").alias("status"),
        "duration_us",
    )


def aggregate_calls_by_step(calls: DataFrame) -> DataFrame:
    """Aggregate already deduplicated `calls` into additive totals per status and step. `tick` is the step's end."""
    status = coalesce(col("http_status").cast("string"), lit("no_answer")).alias(
        "status"
    )
    grouped = calls.groupBy(
        status, next_step_boundary("sent_at", defaults.STEP_S).alias("tick")
    )
    return grouped.agg(
        count("*").alias("calls"), *_LATENCY_PANEL.histogram.aggregates()
    )


def build_caller_panel(steps: DataFrame, since: datetime | None) -> DataFrame:
    """Compute status, total, rate and latency metrics from `aggregate_calls_by_step` for ticks at or after `since`."""

    def trailing_sum(name: str, range_s: float) -> Column:
        return F.sum(when(col("ahead_s") < range_s, col(name)).otherwise(0))

    buckets = _LATENCY_PANEL.histogram.columns
    offsets_s = sequence(
        lit(0), lit(defaults.STATUS_RANGE_S - defaults.STEP_S), lit(defaults.STEP_S)
    )
    totals = (
        steps.withColumn(
            "total_calls",
            F.sum("calls").over(Window.partitionBy("status").orderBy("tick")),
        )
        .where(
            col("tick")
            > add_seconds(timestamp_literal(since), -defaults.STATUS_RANGE_S)
        )
        .withColumn("ahead_s", explode(offsets_s))
        .groupBy(
            "status",
            timestamp_seconds(unix_seconds("tick") + col("ahead_s")).alias("tick"),
        )
        .agg(
            F.sum("calls").alias("hour_calls"),
            F.max("total_calls").alias("total_calls"),
            (
                trailing_sum("calls", defaults.RATE_RANGE_S) / defaults.RATE_RANGE_S
            ).alias("per_second"),
            *(
                trailing_sum(name, _LATENCY_PANEL.range_s).alias(name)
                for name in (*buckets, "total_us")
            ),
        )
        .where(col("tick") >= timestamp_literal(since))
    )
    share = col("hour_calls") / F.sum("hour_calls").over(Window.partitionBy("tick"))
    latencies = _LATENCY_PANEL.finish(
        totals.withColumn("requests", nullif(col(buckets[-1]), lit(0)))
    )
    return latencies.select(
        *(
            "status",
            "tick",
            "hour_calls",
            share.alias("share"),
            "total_calls",
            "per_second",
        ),
        *("mean_s", "band", "p50_s", "p95_s", "p99_s"),
    )
