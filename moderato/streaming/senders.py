"""Streaming versions of the sender jobs."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from moderato import defaults
from moderato.jobs.senders import (
    build_comment_records,
    summarize_dumps,
    land_pages,
    summarize_polls,
    send_parsed_dumps,
)
from moderato.operators.comments import (
    parse_polls_and_comments,
    split_polls_and_comments,
)
from moderato.operators.routing import Routing
from moderato.operators.scaling import dedup_within_batches
from moderato.scratch import cached
from moderato.sources.csv_folder import CsvFolder
from moderato.sources.feeds import FeedFetcher, filter_by_feeds
from moderato.sources.message_log import MessageLog
from moderato.streaming.reports import ChunkReport, PollReport
from moderato.streaming.schedule import Schedule

BatchCallback = Callable[[Row], None]


def start_csv_sender(
    dumps: CsvFolder,
    routing: Routing,
    log: MessageLog,
    schedule: Schedule,
    chunk_size: int = defaults.CSV_CHUNK_SIZE,
    max_files: int = defaults.CSV_FILES_PER_BATCH,
    report: ChunkReport | None = None,
    on_batch: BatchCallback | None = None,
) -> StreamingQuery:
    """Send the texts of each new dump once, processing at most `max_files` dumps per micro-batch.

    Each micro-batch is recorded in `report`, and its `summarize_dumps` result is logged and passed to `on_batch`.
    """
    if max_files < 1:
        raise ValueError("a micro-batch must take at least one file")
    dumps.check_names()

    def send_batch(new_files: DataFrame, batch_id: int) -> None:
        paths = [file.path for file in new_files.collect()]
        if not paths:
            return
        dumps.check_names()
        parsed = replace(dumps, spark=new_files.sparkSession).parse(paths)
        results = send_parsed_dumps(
            parsed, routing, log, chunk_size, schedule.delivery(dumps.spark, batch_id)
        )
        if report:
            report.record(results, chunk_size, batch_id)
        summary = summarize_dumps(results)
        if on_batch:
            on_batch(summary)

    return schedule.start(dumps.watch(max_files), send_batch)


def stream_dedup(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream by `digest`, keeping the first occurrence. State never expires."""
    return dedup_within_batches(stream, "digest").dropDuplicates(["digest"])


def start_comment_sender(
    pages: DataFrame,
    routing: Routing,
    log: MessageLog,
    schedule: Schedule,
    feeds: list[str] | None = None,
    source_name: str = defaults.COMMENT_SOURCE,
    report: PollReport | None = None,
    on_batch: BatchCallback | None = None,
) -> StreamingQuery:
    """Send each distinct comment from a stream of landed pages once. Invalid pages yield no comments.

    Each micro-batch is recorded in `report`, and its `summarize_polls` result is logged and passed to `on_batch`.
    """

    def send_batch(deduped: DataFrame, batch_id: int) -> None:
        with cached(deduped):
            polls, comments = split_polls_and_comments(deduped)
            records = build_comment_records(
                comments.drop("digest"), routing, source_name
            )
            log.write_messages(records, schedule.delivery(pages.sparkSession, batch_id))
            if report:
                report.record(polls, comments, batch_id)
            summary = summarize_polls(deduped)
        if on_batch:
            on_batch(summary)

    return schedule.start(
        stream_dedup(parse_polls_and_comments(filter_by_feeds(pages, feeds))),
        send_batch,
    )


def start_feed_poller(
    spark: SparkSession,
    fetcher: FeedFetcher,
    feeds: list[str],
    folder: str,
    schedule: Schedule,
) -> StreamingQuery:
    """On every trigger, fetch the latest page of each feed and write it to `folder`."""
    n_partitions = min(len(feeds), spark.sparkContext.defaultParallelism)
    rate_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=len(feeds), numPartitions=n_partitions
    )
    polls = rate_stream.select(
        lit(feeds)[pmod("value", lit(len(feeds)))].alias("feed"),
        (floor(col("value") / len(feeds)) + 1).alias("poll_no"),
    )
    return schedule.start(polls, lambda batch, _: land_pages(fetcher, batch, folder))
