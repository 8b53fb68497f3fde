"""Metric panel queries over the counters scraped from the service instances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from moderato import defaults
from moderato.functions.clock import in_trailing_window
from moderato.jobs.metrics import Dashboard
from moderato.operators import series
from moderato.scratch import scratch_folder
from moderato.sources.tables import read_table
from moderato.streaming.monitors import CounterMonitor, DashboardMonitor
from moderato.streaming.replay import Replay


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last hour of raw samples for the classification request counter."""
    labels = {
        "handler": defaults.CLASSIFIER_HANDLER,
        "http_method": defaults.CLASSIFIER_METHOD,
        "le": None,
    }
    selected = series.select_series(
        _read_samples(spark, data_dir), defaults.REQUESTS_METRIC, labels
    )
    return selected.select("instance_name", "status", "ts", "sample_value")


def last_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest finite sample of each series that has one in the last hour."""
    samples = _read_samples(spark, data_dir)
    in_last_hour = in_trailing_window(
        col("ts"), defaults.DASHBOARD_RANGE_S, series.get_latest_tick(samples)
    )
    return series.get_latest_finite_samples(samples.where(in_last_hour))


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request counter's increase and rate over the trailing minute, accounting for counter resets."""
    deltas = _read_deltas(spark, data_dir, series.is_request_counter())
    return series.compute_counter_increase(deltas, defaults.RATE_RANGE_S, series.LABELS)


def series_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute mean latency per instance: the increase in duration sum divided by the increase in count."""
    return series.compute_mean_latency(
        _read_deltas(spark, data_dir, series.is_duration_total())
    )


def sampled_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute p50, p95 and p99 latency from the histogram buckets that each instance publishes."""
    return series.compute_latency_quantiles(
        series.bucket_counts(_read_deltas(spark, data_dir, series.is_duration_bucket()))
    )


def sampled_latency_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-cumulative five-minute rate of each latency bucket, by instance."""
    return series.compute_latency_heatmap(
        series.bucket_counts(_read_deltas(spark, data_dir, series.is_duration_bucket()))
    )


def sampled_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly requests by status and method across all instances, which restart independently."""
    return series.compute_hourly_status_breakdown(
        _read_deltas(spark, data_dir, series.is_request_counter())
    )


def scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed scrapes, restarts and invalid samples to show how reliable each instance's panels are."""
    return series.compute_scrape_health(_read_samples(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of all metric panels for the last hour."""
    return Dashboard(spark, scratch_folder(spark, "dashboard")).refresh(
        _read_samples(spark, data_dir)
    )


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream unordered samples through the dashboard monitor and return its final snapshot."""
    replay = Replay(_read_samples(spark, data_dir))
    monitor = DashboardMonitor(replay.stream(), replay.output)
    replay.run_to_end(monitor.start)
    return monitor.read()


def stream_counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the samples in event-time order and return the stored per-minute increase of each series."""
    replay = Replay(_read_samples(spark, data_dir), in_order_of="ts")
    monitor = CounterMonitor(replay.stream(), replay.output)
    replay.run_to_end(monitor.start)
    return monitor.read()


def _read_deltas(spark: SparkSession, data_dir: str, wanted: Column) -> DataFrame:
    return series.compute_counter_deltas(_read_samples(spark, data_dir).where(wanted))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
