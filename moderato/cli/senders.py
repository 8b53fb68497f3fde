"""CLI commands that ingest texts into the message log."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from moderato import defaults
from moderato.cli import options
from moderato.jobs import senders
from moderato.jobs.classification import results_table
from moderato.jobs.offline_flow import run_offline_flow
from moderato.plans import inputs
from moderato.sources.csv_folder import CsvFolder
from moderato.sources.feeds import HttpFeedFetcher
from moderato.sources.tables import read_rows, read_rows_stream
from moderato.streaming.reports import ChunkReport, PollReport
from moderato.streaming.senders import (
    start_comment_sender,
    start_csv_sender,
    start_feed_poller,
)


def add_commands(subparsers) -> None:
    sender_opts = (options.data, options.log_to_write)
    stream_opts = (options.schedule, options.pace, _add_report_option)
    options.add_command(subparsers, send_csv, *sender_opts, _dumps, _chunks, _delivery)
    parser = options.add_command(
        subparsers, watch_csv, *sender_opts, _dumps, _chunks, *stream_opts
    )
    parser.set_defaults(max_files=defaults.CSV_FILES_PER_BATCH)
    options.add_command(
        subparsers, send_comments, *sender_opts, _pages, _feeds, _delivery
    )
    options.add_command(
        subparsers, watch_comments, *sender_opts, _pages, _feeds, *stream_opts
    )
    options.add_command(
        subparsers,
        offline_flow,
        *sender_opts,
        _dumps,
        _pages,
        _delivery,
        options.topics,
        options.classifier,
        options.output
    )
    parser = options.add_command(subparsers, poll_feeds, _pages, options.schedule)
    parser.add_argument(
        "--feeds", type=options.names, required=True, help="comma-separated feed names"
    )
    parser.add_argument(
        "--url-template",
        required=True,
        help="address with {feed} and, optionally, {page_size}",
    )
    parser.add_argument(
        "--page-size",
        type=int,
        default=defaults.FEED_PAGE_SIZE,
        help="comments per page",
    )
    parser.add_argument(
        "--timeout",
        type=float,
        default=defaults.FEED_TIMEOUT_S,
        help="seconds per fetch",
    )
    parser.add_argument(
        "--user-agent", default="moderato", help="how the poller names itself"
    )
    parser.set_defaults(interval=defaults.FEED_POLL_INTERVAL_S)


def send_csv(spark: SparkSession, args: Namespace) -> None:
    """Send the text cells of all CSV dumps to the log."""
    routing = inputs.load_routing(spark, args.data)
    log = options.build_message_log(spark, args)
    senders.send_csv_dumps(
        _build_csv_folder(spark, args), routing, log, args.chunk_size, args.delivery
    )


def watch_csv(spark: SparkSession, args: Namespace) -> None:
    """Stream the text cells of new CSV dumps to the log."""
    routing = inputs.load_routing(spark, args.data)
    log = options.build_message_log(spark, args)
    csv_folder = _build_csv_folder(spark, args)
    report = args.report and ChunkReport(spark, args.report)
    job = start_csv_sender(
        csv_folder,
        routing,
        log,
        options.build_schedule(args),
        args.chunk_size,
        args.max_files,
        report,
    )
    job.awaitTermination()


def poll_feeds(spark: SparkSession, args: Namespace) -> None:
    """Poll the latest page of each comment feed and land the raw responses."""
    fetcher = HttpFeedFetcher(
        args.url_template, args.page_size, args.timeout, args.user_agent
    )
    start_feed_poller(
        spark, fetcher, args.feeds, args.pages, options.build_schedule(args)
    ).awaitTermination()


def send_comments(spark: SparkSession, args: Namespace) -> None:
    """Send each distinct comment on the landed pages to the log."""
    pages = read_rows(spark, args.pages, "feed_pages")
    routing = inputs.load_routing(spark, args.data)
    senders.send_comments(
        pages,
        routing,
        options.build_message_log(spark, args),
        args.feeds,
        args.source,
        args.delivery,
    )


def watch_comments(spark: SparkSession, args: Namespace) -> None:
    """Stream comments from newly landed pages to the log, deduplicated by text."""
    pages = read_rows_stream(spark, args.pages, "feed_pages", args.max_files)
    routing = inputs.load_routing(spark, args.data)
    log = options.build_message_log(spark, args)
    schedule = options.build_schedule(args)
    report = args.report and PollReport(spark, args.report)
    start_comment_sender(
        pages, routing, log, schedule, args.feeds, args.source, report
    ).awaitTermination()


def offline_flow(spark: SparkSession, args: Namespace) -> None:
    """Send dumps and comments to one log, then read it and store a result for each message."""
    run_offline_flow(
        _build_csv_folder(spark, args).read_csv_texts(),
        read_rows(spark, args.pages, "feed_pages"),
        inputs.load_routing(spark, args.data),
        options.build_message_log(spark, args),
        options.build_classifier(spark, args),
        results_table(spark, args.output),
        args.topics,
        args.delivery,
    )


def _dumps(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dumps", required=True, help="CSV file, folder or object-store prefix"
    )
    parser.add_argument(
        "--column", default=defaults.CSV_TEXT_COLUMN, help="column that holds the texts"
    )
    parser.add_argument(
        "--source",
        default=defaults.CSV_SOURCE,
        help="source whose route the dumps take",
    )
    parser.add_argument(
        "--skip-hidden",
        action="store_true",
        help="only warn of names that begin with _ or a dot",
    )


def _build_csv_folder(spark: SparkSession, args: Namespace) -> CsvFolder:
    return CsvFolder(
        spark, args.dumps, args.column, args.source, skip_hidden=args.skip_hidden
    )


def _chunks(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--chunk-size",
        type=int,
        default=defaults.CSV_CHUNK_SIZE,
        help="cells per chunk",
    )


def _pages(parser: ArgumentParser) -> None:
    parser.add_argument("--pages", required=True, help="folder of landed feed pages")


def _feeds(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feeds", type=options.names, help="comma-separated feed names; all if unset"
    )
    parser.add_argument(
        "--source",
        default=defaults.COMMENT_SOURCE,
        help="source whose route the comments take",
    )


def _add_report_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--report", help="folder in which to store what each chunk or poll sent"
    )


def _delivery(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--delivery",
        help="name of this run; a log folder ignores a name that it already has",
    )
