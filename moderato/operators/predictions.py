"""Views and reports over classified messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    posexplode_outer,
    size,
    try_divide,
    unix_micros,
)

from moderato import defaults
from moderato.functions import labels
from moderato.functions.clock import HOUR_S, floor_to, seconds_to_micros, micros_between
from moderato.functions.text import preview
from moderato.operators.messages import extract_text, lookup_by_position
from moderato.operators.routing import attribute_source
from moderato.operators.scaling import (
    compute_exact_percentiles,
    top_n_overall,
    top_n_per_group,
)
from moderato.schemas import POSITION_COLUMNS
from moderato.scratch import materialize


def with_time_batches(
    results: DataFrame, interval_s: float = defaults.TRIGGER_INTERVAL_S
) -> DataFrame:
    """Add the `batch_id` that a consumer with no lag would assign, counting intervals from the Unix epoch."""
    batch_start = unix_micros(floor_to("record_ts", interval_s))
    return results.withColumn(
        "batch_id", F.round(batch_start / seconds_to_micros(interval_s)).cast("bigint")
    )


def to_prediction_records(results: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the successful results, with the text truncated for display."""
    return results.where(labels.succeeded()).select(
        *keep,
        *POSITION_COLUMNS,
        "source_name",
        preview("text").alias("text"),
        "prediction",
        "prediction_label",
        "processing_time_ms",
        "classified_at",
        "batch_id",
    )


def get_recent_predictions(
    predictions: DataFrame, limit: int = defaults.RECENT_ROWS
) -> DataFrame:
    """Return the latest predictions across sources, with their 1-based rank in `place`. Log position breaks ties."""
    return top_n_overall(
        predictions,
        [desc(name) for name in ("classified_at", *POSITION_COLUMNS)],
        limit,
    )


def get_recent_predictions_from_log(
    results: DataFrame,
    records: DataFrame,
    routes: DataFrame,
    limit: int = defaults.RECENT_ROWS,
) -> DataFrame:
    """Apply `get_recent_predictions` to results without text, then look up only those rows' texts in `records`."""
    latest = get_recent_predictions(results.where(labels.succeeded()), limit)
    latest_records = lookup_by_position(
        records.select(*POSITION_COLUMNS, "record_value"), latest
    )
    return to_prediction_records(
        attribute_source(extract_text(latest_records), routes), keep=["place"]
    )


def build_predictions_view(
    recent_predictions: DataFrame, where: Column | str | None = None
) -> DataFrame:
    """Build the dashboard table. `where` filters on any output column after the limit, so `place` may have gaps."""
    view = recent_predictions.select(
        "place",
        "classified_at",
        "source_name",
        "partition_no",
        "text",
        labels.format_label(col("prediction_label")).alias("shown_label"),
        labels.format_ms(col("processing_time_ms")).alias("shown_ms"),
        "batch_id",
    )
    return view if where is None else view.where(where)


def summarize_batches(results: DataFrame) -> DataFrame:
    """Count the messages, successes and failures in each non-empty batch. Blank texts count as failed."""
    return results.groupBy("batch_id").agg(
        count("*").alias("messages"),
        count_if(labels.succeeded()).alias("successful"),
        count_if(~labels.succeeded()).alias("failed"),
        count_if(col("outcome") == labels.BLANK).alias("blank"),
    )


def aggregate_retry_cost_by_hour(results: DataFrame) -> DataFrame:
    """Aggregate classifier calls, time spent and messages recovered by retries, by source and hour."""
    outcome = col("outcome")
    attempts = col("attempts")
    # Retries use exponential backoff: 1, 2, 4, ... seconds between attempts.
    total_backoff_s = F.pow(lit(2), attempts - 1).cast("bigint") - 1
    return (
        results.where(~col("blank"))
        .groupBy("source_name", floor_to("record_ts", HOUR_S).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            F.sum(attempts).alias("calls"),
            count_if(labels.succeeded() & (attempts > 1)).alias("recovered"),
            count_if(outcome == labels.RETRIES_EXHAUSTED).alias("exhausted"),
            count_if(outcome == labels.ERROR).alias("errors"),
            F.sum(total_backoff_s).alias("wait_s"),
            F.sum("call_us").alias("call_us"),
        )
    )


def compute_classification_lag(results: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute the lag from record timestamp to classification by partition and hour, with exact percentiles.

    `past_retention` counts the messages whose lag exceeds their topic's retention period.
    """
    group_cols = ["topic", "partition_no", "hour_start"]
    lags = materialize(
        results.where(labels.succeeded()).select(
            "topic",
            "partition_no",
            floor_to("record_ts", HOUR_S).alias("hour_start"),
            micros_between("record_ts", "classified_at").alias("lag_us"),
        ),
        "lags",
    )
    retention_us = col("retention_ms").cast("decimal(20,0)") * 1000
    totals = (
        lags.join(topics.select("topic", "retention_ms"), "topic", "left")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("messages"),
            F.max("lag_us").alias("max_us"),
            count_if(col("lag_us") > retention_us).alias("past_retention"),
        )
    )
    percentiles = compute_exact_percentiles(
        lags, group_cols, "lag_us", {"p50_us": 50, "p95_us": 95}
    )
    return totals.join(percentiles, group_cols).select(
        *group_cols, "messages", "p50_us", "p95_us", "max_us", "past_retention"
    )


def get_top_terms(messages: DataFrame, limit: int = 20) -> DataFrame:
    """Return the terms in `hit_terms` that flag the most messages for each source.

    The input may contain duplicate messages. Only hits are shuffled, and the aggregation deduplicates them.
    """
    hits = messages.select(
        "source_name",
        *POSITION_COLUMNS,
        posexplode_outer("hit_terms").alias("hit_no", "term"),
    )
    counts = (
        hits.where(col("term").isNotNull())
        .groupBy("source_name", *POSITION_COLUMNS, "term")
        .agg(size(collect_set("hit_no")).alias("hits"))
        .groupBy("source_name", "term")
        .agg(count("*").alias("messages"), F.sum("hits").alias("hits"))
    )
    ranked = top_n_per_group(
        counts, ["source_name"], [desc("messages"), asc("term")], limit
    )
    return ranked.select("source_name", "place", "term", "messages", "hits")


def compare_with_wordlist(results: DataFrame) -> DataFrame:
    """Cross-tabulate the service's results with the word list's `verdict`, counting distinct texts by `digest`."""
    counts = results.groupBy(
        "source_name",
        coalesce("prediction_label", lit("failed")).alias("service_result"),
        col("verdict").alias("wordlist_verdict"),
    ).agg(count("*").alias("messages"), count_distinct("digest").alias("texts"))
    source_total = F.sum("messages").over(Window.partitionBy("source_name"))
    return counts.withColumn("source_share", col("messages") / source_total)


def aggregate_toxicity_by_window(results: DataFrame, window_s: int = 300) -> DataFrame:
    """Count total, blank and toxic messages per source in tumbling windows over `record_ts`."""
    return results.groupBy(
        "source_name", floor_to("record_ts", window_s).alias("window_start")
    ).agg(
        count("*").alias("messages"),
        count_if("blank").alias("blank"),
        count_if(col("prediction_label") == labels.TOXIC).alias("toxic"),
    )


def with_toxic_share(windows: DataFrame) -> DataFrame:
    """Add `toxic_share`, the fraction of non-blank messages that are toxic."""
    return windows.withColumn(
        "toxic_share", try_divide("toxic", col("messages") - col("blank"))
    )
