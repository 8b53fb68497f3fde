"""Commands that maintain the monitoring tables."""

from argparse import ArgumentParser, Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moderato import defaults
from moderato.cli import options
from moderato.jobs import metrics
from moderato.operators.request_panels import (
    Histogram,
    LatencyPanel,
    RatePanel,
    StatusPanel,
)
from moderato.plans import inputs
from moderato.sinks.versioned import VersionedTable
from moderato.sources.tables import read_table, table_path, read_rows_stream
from moderato.streaming import monitors
from moderato.streaming.bounded_dedup import ApproximateDedup, ExpiringDedup
from moderato.streaming.closed_minutes import ClosedMinutePublisher
from moderato.streaming.unanswered import UnansweredMonitor

_PANELS = {"rate": RatePanel, "latency": LatencyPanel, "status": StatusPanel}


def add_commands(subparsers) -> None:
    table_options = (options.data, options.output)
    parser = options.add_command(subparsers, refresh_dashboard, *table_options, _range)
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="ISO time, UTC by default; the newest if unset",
    )
    parser.add_argument(
        "--rescan",
        action="store_true",
        help="read old samples again, after some have been added",
    )
    parser = options.add_command(subparsers, roll_up_samples, *table_options)
    parser.add_argument(
        "--step", type=float, default=defaults.STEP_S, help="seconds between samples"
    )
    parser.add_argument(
        "--bounds",
        type=float,
        nargs="+",
        default=defaults.LATENCY_BOUNDS_S,
        help="in seconds",
    )
    parser = options.add_command(subparsers, merge_loads, *table_options)
    parser.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="how far the log is complete; now if unset",
    )

    stream_options = (*table_options, options.schedule, options.pace)
    options.add_command(subparsers, watch_dashboard, *stream_options, _range)
    parser = options.add_command(
        subparsers, watch_panel, *stream_options, options.horizon
    )
    parser.add_argument("panel", choices=_PANELS)
    for handler in (watch_toxicity, watch_unanswered):
        options.add_command(
            subparsers, handler, *stream_options, options.horizon, options.log_to_read
        )
    for handler in (watch_counters, watch_verdicts, close_minutes):
        options.add_command(subparsers, handler, *stream_options)
    dedup_group = options.add_command(
        subparsers, dedup_comments, *stream_options
    ).add_mutually_exclusive_group(required=True)
    dedup_group.add_argument(
        "--expiry", type=float, help="forget a text after this many quiet seconds"
    )
    dedup_group.add_argument(
        "--expected-texts",
        type=int,
        help="remember texts in a Bloom filter that starts this large",
    )


def refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Replace the snapshot of all metric panels, computed from the scraped samples."""
    samples = read_table(spark, args.data, "metric_samples")
    metrics.Dashboard(spark, args.output, args.range).refresh(
        samples, args.as_of, args.rescan
    )


def roll_up_samples(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the request log into cumulative counter and histogram samples."""
    request_log = read_table(spark, args.data, "request_log")
    metrics.roll_up_samples(
        request_log,
        VersionedTable(spark, args.output),
        args.step,
        Histogram(args.bounds),
    )


def merge_loads(spark: SparkSession, args: Namespace) -> None:
    """Merge the request log's new hourly loads into the per-minute rollup, deferring the current, incomplete hour."""
    request_log = read_table(spark, args.data, "request_log")
    metrics.MinuteRollup(spark, args.output).merge(request_log, args.until)


def watch_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Continuously update the snapshot of all metric panels as scraped samples arrive."""
    _run_streaming_job(
        monitors.DashboardMonitor(
            _read_table_stream(spark, args, "metric_samples"), args.output, args.range
        ),
        args,
    )


def watch_panel(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a request panel as request log records arrive."""
    _run_streaming_job(
        monitors.PanelMonitor(
            _read_table_stream(spark, args, "request_log"),
            args.output,
            _PANELS[args.panel](),
        ),
        args,
    )


def watch_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Continuously update each source's toxicity rate using the word list classifier."""
    wordlist = inputs.load_wordlist(spark, args.data)
    routes = inputs.routes(spark, args.data)
    _run_streaming_job(
        monitors.ToxicityMonitor(
            options.build_message_log(spark, args),
            args.output,
            wordlist,
            routes,
            args.topics,
        ),
        args,
    )


def watch_unanswered(spark: SparkSession, args: Namespace) -> None:
    """Continuously track messages that received no successful response within two minutes."""
    replies = _read_table_stream(spark, args, "classifier_replies")
    _run_streaming_job(
        UnansweredMonitor(
            options.build_message_log(spark, args), replies, args.output, args.topics
        ),
        args,
    )


def watch_counters(spark: SparkSession, args: Namespace) -> None:
    """Continuously update the per-minute increase of every scraped series."""
    _run_streaming_job(
        monitors.CounterMonitor(
            _read_table_stream(spark, args, "metric_samples"), args.output
        ),
        args,
    )


def watch_verdicts(spark: SparkSession, args: Namespace) -> None:
    """Continuously update the lookup table of verdicts by model and text."""
    _run_streaming_job(
        monitors.VerdictMonitor(
            _read_table_stream(spark, args, "request_history"), args.output
        ),
        args,
    )


def close_minutes(spark: SparkSession, args: Namespace) -> None:
    """Continuously publish final per-minute request counts, storing late records separately."""
    _run_streaming_job(
        ClosedMinutePublisher(
            _read_table_stream(spark, args, "request_log"), args.output
        ),
        args,
    )


def dedup_comments(spark: SparkSession, args: Namespace) -> None:
    """Continuously append new comments to a table, deduplicating by text with bounded state."""
    pages = _read_table_stream(spark, args, "feed_pages")
    if args.expiry is not None:
        _run_streaming_job(ExpiringDedup(pages, args.output, args.expiry), args)
    else:
        _run_streaming_job(
            ApproximateDedup(pages, args.output, args.expected_texts), args
        )


def _range(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--range", type=float, default=defaults.DASHBOARD_RANGE_S, help="seconds shown"
    )


def _read_table_stream(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return read_rows_stream(spark, table_path(args.data, name), name, args.max_files)


def _run_streaming_job(job, args: Namespace) -> None:
    job.start(options.build_schedule(args)).awaitTermination()
