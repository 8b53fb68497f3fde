"""End-to-end batch pipeline: both senders write to one log, and a consumer reads and classifies its messages."""

from pyspark.sql import DataFrame

from moderato import defaults
from moderato.classifiers.base import Classifier
from moderato.jobs.classification import backfill
from moderato.jobs.senders import build_comment_records, build_csv_records
from moderato.operators.comments import clean_comments, dedup_texts
from moderato.operators.messages import Topics
from moderato.operators.routing import Routing
from moderato.operators.scaling import union_all
from moderato.sinks.versioned import VersionedTable
from moderato.sources.message_log import MessageLog


def merge_sources(
    csv_texts: DataFrame, pages: DataFrame, routing: Routing
) -> DataFrame:
    """Union the CSV and comment records. Only comments are deduplicated, and only against other comments."""
    return union_all(
        [
            build_csv_records(csv_texts, routing),
            build_comment_records(dedup_texts(clean_comments(pages)), routing),
        ]
    )


def run_offline_flow(
    csv_texts: DataFrame,
    pages: DataFrame,
    routing: Routing,
    log: MessageLog,
    classifier: Classifier,
    results: VersionedTable,
    topics: Topics = defaults.SUBSCRIBED_TOPICS,
    delivery: str | None = None,
) -> DataFrame:
    """Send, consume and classify messages, and return the stored results. Only records in `topics` are consumed."""
    log.write_messages(merge_sources(csv_texts, pages, routing), delivery)
    return backfill(log, classifier, results, topics, keep_text=True)
