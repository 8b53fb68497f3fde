"""Batch and streaming metric panels computed from the service's access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moderato import defaults
from moderato.functions.clock import next_step_boundary
from moderato.jobs.metrics import MinuteRollup, roll_up_samples
from moderato.operators import request_panels
from moderato.operators.calls import calls_to_request_log
from moderato.operators.request_panels import (
    LatencyPanel,
    Panel,
    RatePanel,
    StatusPanel,
)
from moderato.operators.ticks import latest
from moderato.scratch import scratch_folder
from moderato.sinks.versioned import VersionedTable
from moderato.sources.tables import read_table
from moderato.streaming.closed_minutes import ClosedMinutePublisher
from moderato.streaming.monitors import PanelMonitor
from moderato.streaming.replay import Replay

_COUNT_COLUMNS = ("http_method", "status", "tick", "requests")
_MEAN_COLUMNS = ("mean_s", "band")
_QUANTILE_COLUMNS = ("p50_s", "p95_s", "p99_s")


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classifier requests per second over a one-minute window that slides every 15 seconds."""
    return RatePanel().compute(_read_request_log(spark, data_dir))


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency over the trailing five minutes, with its green, yellow or red band."""
    return (
        LatencyPanel()
        .compute(_read_request_log(spark, data_dir))
        .select(*_COUNT_COLUMNS, *_MEAN_COLUMNS)
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p95 and p99 latency over the trailing five minutes, interpolated from histogram buckets."""
    return (
        LatencyPanel()
        .compute(_read_request_log(spark, data_dir))
        .select(*_COUNT_COLUMNS, *_QUANTILE_COLUMNS)
    )


def latency_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request rate per latency bucket over the trailing five minutes."""
    panel = LatencyPanel()
    return panel.heatmap(
        panel.totals(panel.requests(_read_request_log(spark, data_dir)))
    )


def latency_band_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which mean latency was outside the green band."""
    return LatencyPanel().episodes(mean_latency(spark, data_dir))


def caller_latency_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client-side latency panels from the consumer's calls, including timeouts the service never logs."""
    calls_df = calls_to_request_log(read_table(spark, data_dir, "classifier_replies"))
    return (
        LatencyPanel()
        .compute(calls_df)
        .select(*_COUNT_COLUMNS, *_MEAN_COLUMNS, *_QUANTILE_COLUMNS, "bucket_counts")
    )


def total_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classification requests by status for the dashboard."""
    return request_panels.count_predictions_by_status(
        _read_request_log(spark, data_dir)
    )


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classifier request counts and shares by status and HTTP method for the last hour."""
    request_log_df = _read_request_log(spark, data_dir)
    panel = StatusPanel().at_tick(
        request_log_df,
        as_of=latest(request_log_df, next_step_boundary("ts", defaults.STEP_S)),
    )
    return panel.select(
        "status", "http_method", col("tick").alias("as_of"), "requests", "share"
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles per instance, more precisely than the buckets allow, to find slow instances."""
    return request_panels.estimate_latency_percentiles(
        _read_request_log(spark, data_dir)
    )


def rollup_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up and store the log as the cumulative counter and histogram samples a metrics scraper would collect."""
    return roll_up_samples(
        _read_request_log(spark, data_dir),
        VersionedTable(spark, scratch_folder(spark, "samples")),
    )


def merge_late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-minute rollup from hourly loads, merging late-arriving records into their event-time minute."""
    rollup = MinuteRollup(spark, scratch_folder(spark, "minute-rollup"))
    rollup.merge(_read_request_log(spark, data_dir))
    return rollup.table.read().select(
        *rollup.table.key, "requests", "timed", "total_us", "loads", "last_load"
    )


def stream_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the stored request rate panel."""
    return _run_panel_stream(spark, data_dir, RatePanel())


def stream_latency_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the stored mean latency, band, quantiles and heatmap."""
    return _run_panel_stream(spark, data_dir, LatencyPanel()).select(
        *_COUNT_COLUMNS, *_MEAN_COLUMNS, *_QUANTILE_COLUMNS, "bucket_counts"
    )


def stream_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the stored status breakdown for the trailing hour at each tick."""
    return _run_panel_stream(spark, data_dir, StatusPanel()).select(
        "tick", "status", "http_method", "requests", "share"
    )


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the final published count and late record count per minute and handler."""
    replay = Replay(_read_request_log(spark, data_dir), in_order_of="logged_at")
    publisher = ClosedMinutePublisher(replay.stream(), replay.output)
    replay.run_to_end(publisher.start)
    publisher.close_remaining()
    return publisher.summary()


def _run_panel_stream(spark: SparkSession, data_dir: str, panel: Panel) -> DataFrame:
    replay = Replay(_read_request_log(spark, data_dir))
    monitor = PanelMonitor(replay.stream(), replay.output, panel)
    replay.run_to_end(monitor.start)
    return monitor.read()


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")
