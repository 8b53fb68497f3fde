"""Queries over the output of the CSV and comment senders."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit, octet_length, size

from moderato.functions import labels
from moderato.jobs import senders
from moderato.jobs.classification import results_table
from moderato.jobs.offline_flow import merge_sources, run_offline_flow
from moderato.operators import comments, csv_cells, edits, threads
from moderato.operators.messages import extract_text
from moderato.operators.scaling import repartition_to_cores
from moderato.plans import inputs
from moderato.scratch import scratch_folder
from moderato.sources.csv_folder import CsvFolder, restore_objects
from moderato.sources.feeds import RecordedFeedFetcher
from moderato.sources.folder_log import FolderLog
from moderato.sources.tables import read_table
from moderato.streaming.bounded_dedup import ApproximateDedup, ExpiringDedup
from moderato.streaming.replay import Replay, crash
from moderato.streaming.reports import ChunkReport, PollReport
from moderato.streaming.senders import start_comment_sender, start_csv_sender


def ingest_csv_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV dumps as files, send their text cells to a log, and read the log back."""
    work_dir = scratch_folder(spark, "csv-ingest")
    archive = read_table(spark, data_dir, "csv_objects")
    csv_folder = CsvFolder(spark, f"{work_dir}/dumps", restored=True)
    log = FolderLog(spark, f"{work_dir}/log", senders.CSV_ORIGIN_SCHEMA)
    restore_objects(archive, csv_folder.path)
    senders.send_csv_dumps(csv_folder, inputs.load_routing(spark, data_dir), log)
    return extract_text(log.read_all()).select(
        "object_key", "seq", "chunk_no", "topic", "partition_no", "text"
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV dumps from a watched folder across restarts and count the records sent per file and text."""
    archive = read_table(spark, data_dir, "csv_objects")
    routing = inputs.load_routing(spark, data_dir)
    replay = Replay(archive, write=restore_objects)
    csv_folder = CsvFolder(spark, replay.inbox, restored=True)
    log = FolderLog(spark, replay.output, senders.CSV_ORIGIN_SCHEMA)
    replay.run_to_end(
        lambda schedule: start_csv_sender(csv_folder, routing, log, schedule)
    )
    sent_messages = extract_text(log.read_all())
    return sent_messages.groupBy("object_key", "text", "topic", "partition_no").agg(
        count("*").alias("copies")
    )


def stream_csv_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the CSV backlog, a fifth of the files per micro-batch, with one injected crash, and return the report."""
    archive = read_table(spark, data_dir, "csv_objects")
    routing = inputs.load_routing(spark, data_dir)
    replay = Replay(archive, slices=1, write=restore_objects)
    csv_folder = CsvFolder(spark, replay.inbox, restored=True)
    log = FolderLog(spark, f"{replay.output}/log")
    report = ChunkReport(spark, replay.output)
    max_files = max(math.ceil(archive.count() / 5), 1)
    start_sender = partial(
        start_csv_sender, csv_folder, routing, log, max_files=max_files, report=report
    )
    replay.crash_in_next(partial(start_sender, on_batch=crash))
    replay.run_to_end(start_sender)
    return report.read()


def csv_chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in each chunk of each CSV dump, with a running total per source."""
    return csv_cells.count_messages_by_chunk(_read_cells(spark, data_dir))


def land_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll each recorded feed until it is exhausted, land the responses, and summarize each poll."""
    fetcher = RecordedFeedFetcher(read_table(spark, data_dir, "feed_pages"))
    landing_dir = scratch_folder(spark, "landed-pages")
    senders.land_pages(fetcher, fetcher.polls(), landing_dir)
    return comments.parse_pages(spark.read.parquet(landing_dir)).select(
        "feed",
        "poll_no",
        "poll_id",
        "fetched_at",
        "fetch_result",
        size("listing").alias("children"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
    )


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's comments that are eligible for classification, with surrounding whitespace trimmed."""
    cleaned = comments.clean_comments(_read_pages(spark, data_dir))
    return cleaned.select(
        "poll_id", "child_no", "feed", "fetched_at", "text"
    ).distinct()


def ingest_comment_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the first occurrence of each distinct comment text to a log and read the log back."""
    log = FolderLog(
        spark, scratch_folder(spark, "comment-log"), senders.COMMENT_ORIGIN_SCHEMA
    )
    senders.send_comments(
        _read_pages(spark, data_dir), inputs.load_routing(spark, data_dir), log
    )
    sent_messages = extract_text(log.read_all())
    return sent_messages.select(
        "text", "feed", "poll_id", "fetched_at", "child_no", "topic", "partition_no"
    )


def stream_comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages through the comment sender across restarts, writing each text to the log exactly once."""
    replay = Replay(_read_pages(spark, data_dir))
    routing = inputs.load_routing(spark, data_dir)
    log = FolderLog(spark, replay.output, senders.COMMENT_ORIGIN_SCHEMA)
    replay.run_to_end(
        lambda schedule: start_comment_sender(replay.stream(), routing, log, schedule)
    )
    return extract_text(log.read_all()).select(
        "text", "topic", "partition_no", "feed", "poll_id"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming comment sender's per-poll report, which distinguishes failing feeds from idle ones."""
    replay = Replay(_read_pages(spark, data_dir), in_order_of="fetched_at")
    routing = inputs.load_routing(spark, data_dir)
    log = FolderLog(spark, f"{replay.output}/log")
    report = PollReport(spark, replay.output)
    replay.run_to_end(
        partial(start_comment_sender, replay.stream(), routing, log, report=report)
    )
    return report.polls.read().drop("batch_id")


def stream_dedup_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts sent, with send times, when a text's deduplication state expires after ten idle minutes."""
    replay = Replay(_read_pages(spark, data_dir), in_order_of="fetched_at")
    job = ExpiringDedup(replay.stream(), replay.output)
    replay.run_to_end(job.start)
    return job.sent.read().select("text", "sent_at")


def approx_comment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts sent when deduplicating with a Bloom filter that grows as texts arrive."""
    replay = Replay(_read_pages(spark, data_dir))
    job = ApproximateDedup(replay.stream(), replay.output)
    replay.run_to_end(job.start)
    return job.sent.read().select("text", "feed", "poll_id")


def feed_poll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new comments in each poll, with a running total of comments sent."""
    return comments.count_new_comments_by_poll(_read_pages(spark, data_dir))


def feed_ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed polls, idle polls and the comments remaining after each ingestion step, by feed."""
    return comments.compute_ingest_funnel(_read_pages(spark, data_dir))


def feed_poll_overflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls before which comments may have been missed, a sign to poll more often or increase the page size."""
    return comments.detect_poll_overflows(_read_pages(spark, data_dir))


def edited_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect comment edits between polls, flagging whether the new text is sent and the word list verdict changes."""
    revisits = repartition_to_cores(read_table(spark, data_dir, "feed_revisits"))
    return edits.detect_comment_edits(
        [_read_pages(spark, data_dir), revisits], inputs.load_wordlist(spark, data_dir)
    )


def comment_thread_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute toxicity statistics for each reply thread using the word list."""
    return threads.compute_thread_toxicity(
        threads.get_distinct_comments(
            _read_pages(spark, data_dir), inputs.load_wordlist(spark, data_dir)
        )
    )


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts sent by both senders, which incur the classification cost twice."""
    return csv_cells.find_texts_shared_with_comments(
        _read_cells(spark, data_dir),
        comments.clean_comments(_read_pages(spark, data_dir)),
    )


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count both senders' messages by source and destination, flagging fallbacks for sources with no valid route."""
    records = merge_sources(
        _read_cells(spark, data_dir),
        _read_pages(spark, data_dir),
        inputs.load_routing(spark, data_dir),
    )
    return records.groupBy("source_name", "topic", "partition_no", "fell_back").agg(
        count("*").alias("messages")
    )


def sources_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the senders and consumer offline with the word list, and count the results by partition and text."""
    work_dir = scratch_folder(spark, "offline-flow")
    results = run_offline_flow(
        _read_cells(spark, data_dir),
        _read_pages(spark, data_dir),
        inputs.load_routing(spark, data_dir),
        FolderLog(spark, f"{work_dir}/log"),
        inputs.load_wordlist(spark, data_dir),
        results_table(spark, f"{work_dir}/results"),
    )
    verdict = coalesce("prediction_label", lit(labels.BLANK)).alias("verdict")
    counts = results.groupBy("topic", "partition_no", "text", verdict).agg(
        count("*").alias("copies")
    )
    return counts.select("topic", "partition_no", "text", "copies", "verdict")


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_cells.extract_cells(
        repartition_to_cores(read_table(spark, data_dir, "csv_objects"))
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, data_dir, "feed_pages"))
