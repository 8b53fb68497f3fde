"""Producer jobs that publish CSV dumps and comment feeds to the message log."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from moderato import defaults
from moderato.operators.comments import (
    dedup_texts,
    parse_polls_and_comments,
    split_polls_and_comments,
)
from moderato.operators.csv_cells import assign_chunks, dump_results, filter_cell_rows
from moderato.operators.messages import encode_messages
from moderato.operators.routing import Routing
from moderato.scratch import cached, materialize
from moderato.sources.csv_folder import CsvFolder
from moderato.sources.feeds import FeedFetcher, filter_by_feeds
from moderato.sources.message_log import MessageLog

logger = logging.getLogger(__name__)

# Provenance columns that each sender writes with its records, if the log supports extra columns.
CSV_ORIGIN_SCHEMA = "object_key string, seq bigint, chunk_no bigint"
COMMENT_ORIGIN_SCHEMA = (
    "feed string, poll_id bigint, fetched_at timestamp, child_no int"
)

_MAX_WARNINGS = 20


def build_csv_records(
    cells: DataFrame, routing: Routing, chunk_size: int = defaults.CSV_CHUNK_SIZE
) -> DataFrame:
    """Encode CSV cells as records, routing each by the source of its dump."""
    return encode_messages(routing.route_messages(assign_chunks(cells, chunk_size)))


def build_comment_records(
    comments: DataFrame, routing: Routing, source_name: str = defaults.COMMENT_SOURCE
) -> DataFrame:
    """Encode comments as records, all using the route for `source_name`."""
    route = routing.route_of(source_name)
    if route.fell_back:
        _warn_of_fallback(source_name, routing)
    return encode_messages(comments).withColumns(
        {
            "source_name": lit(source_name),
            "topic": lit(route.topic),
            "partition_no": lit(route.partition_no).cast("int"),
            "fell_back": lit(route.fell_back),
        }
    )


def send_csv_dumps(
    dumps: CsvFolder,
    routing: Routing,
    log: MessageLog,
    chunk_size: int = defaults.CSV_CHUNK_SIZE,
    delivery: str | None = None,
) -> Row:
    """Send every non-empty text cell in the dumps, including duplicates, and return the `summarize_dumps` row."""
    dumps.check_names()
    return summarize_dumps(
        send_parsed_dumps(dumps.parse(), routing, log, chunk_size, delivery)
    )


def send_parsed_dumps(
    parsed: DataFrame,
    routing: Routing,
    log: MessageLog,
    chunk_size: int,
    delivery: str | None,
) -> DataFrame:
    """Send the cells and return the materialized `dump_results`. Caching avoids parsing the files twice."""
    with cached(parsed):
        results = materialize(dump_results(parsed), "dumps")
        report_fallbacks(results.select("source_name").distinct(), routing)
        log.write_messages(
            build_csv_records(filter_cell_rows(parsed), routing, chunk_size), delivery
        )
    return results


def summarize_dumps(results: DataFrame) -> Row:
    """Log and return the counts of messages `sent`, `files`, and files with a `no_column` or `no_cells` result."""
    outcome_counts = (
        count_if(col("file_result") == name).alias(name)
        for name in ("no_column", "no_cells")
    )
    sent_count = coalesce(F.sum("cells"), lit(0)).alias("sent")
    summary = results.agg(
        sent_count, count("*").alias("files"), *outcome_counts
    ).first()
    logger.log(
        logging.WARNING if summary.no_column else logging.INFO,
        "CSV dumps: %s",
        summary.asDict(),
    )
    return summary


def send_comments(
    pages: DataFrame,
    routing: Routing,
    log: MessageLog,
    feeds: list[str] | None = None,
    source_name: str = defaults.COMMENT_SOURCE,
    delivery: str | None = None,
) -> Row:
    """Send the first occurrence of each comment and return the `summarize_polls` row. Invalid pages are skipped."""
    deduped = materialize(
        dedup_texts(
            parse_polls_and_comments(filter_by_feeds(pages, feeds)).drop("shown")
        ),
        "first-arrivals",
    )
    _, comments = split_polls_and_comments(deduped)
    log.write_messages(
        build_comment_records(comments.drop("digest"), routing, source_name), delivery
    )
    return summarize_polls(deduped)


def summarize_polls(deduped: DataFrame) -> Row:
    """Log and return the counts of comments `sent`, `polls`, and failures by type.

    Expects the deduplicated output of `parse_polls_and_comments`.
    """
    is_poll = col("text").isNull()
    failure_types = ("no_answer", "http_error", "bad_json")
    failure_counts = (
        count_if(is_poll & (col("fetch_result") == name)).alias(name)
        for name in failure_types
    )
    summary = deduped.agg(
        count("text").alias("sent"), count_if(is_poll).alias("polls"), *failure_counts
    ).first()
    level = (
        logging.WARNING
        if any(summary[name] for name in failure_types)
        else logging.INFO
    )
    logger.log(level, "comment feeds: %s", summary.asDict())
    return summary


def land_pages(fetcher: FeedFetcher, polls: DataFrame, folder: str) -> None:
    """Append each poll's raw response to a landing folder for replay, since a live page cannot be fetched twice."""
    fetcher.fetch(polls).write.mode("append").parquet(folder)


def report_fallbacks(sources: DataFrame, routing: Routing) -> None:
    """Log warnings for sources that have no route to a known topic."""
    unrouted = routing.route_messages(sources).where("fell_back")
    sources_to_log = unrouted.orderBy("source_name").take(_MAX_WARNINGS)
    for source in sources_to_log:
        _warn_of_fallback(source.source_name, routing)
    if len(sources_to_log) == _MAX_WARNINGS:
        logger.warning(
            "%d sources in all have no route to a known topic", unrouted.count()
        )


def _warn_of_fallback(source_name: str, routing: Routing) -> None:
    logger.warning(
        "source %r has no route to a known topic; using %r",
        source_name,
        routing.fallback_topic,
    )
