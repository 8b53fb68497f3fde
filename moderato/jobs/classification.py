"""Batch classification jobs over the message log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from moderato import defaults
from moderato.classifiers.base import Classifier
from moderato.functions import labels
from moderato.operators import text_cache
from moderato.operators.messages import (
    Topics,
    decode_records,
    dedup_by_position,
    get_rejected_records,
)
from moderato.operators.scaling import repartition_to_cores
from moderato.schemas import POSITION_KEY
from moderato.scratch import materialize
from moderato.sinks.versioned import VersionedTable
from moderato.sources.message_log import (
    MessageLog,
    decode_log_messages,
    require_positions,
)

logger = logging.getLogger(__name__)


def results_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the results table (one row per message), written by `backfill` and updated by `redrive`."""
    return VersionedTable(spark, path, key=POSITION_KEY)


def response_cache_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the response cache table (one row per text), read and updated by `classify_with_cache`."""
    return VersionedTable(spark, path, key=["digest"])


def classify_messages(
    log: MessageLog, classifier: Classifier, topics: Topics = defaults.SUBSCRIBED_TOPICS
) -> DataFrame:
    """Return one classification result per retained message in the given topics."""
    if not classifier.reads_text:
        require_positions(log)
    messages = decode_records(repartition_to_cores(log.read_message_log(topics)))
    return (
        classifier.classify_once(messages)
        if log.repeats_records
        else classifier.classify(messages)
    )


def backfill(
    log: MessageLog,
    classifier: Classifier,
    results: VersionedTable,
    topics: Topics = defaults.SUBSCRIBED_TOPICS,
    keep_text: bool = False,
) -> DataFrame:
    """Classify every retained message and overwrite the table with the results, including failures."""
    classified = classify_messages(log, classifier, topics).withColumn(
        "redriven", lit(False)
    )
    return results.replace(classified if keep_text else classified.drop("text"))


def redrive(
    log: MessageLog,
    classifier: Classifier,
    results: VersionedTable,
    topics: Topics = defaults.SUBSCRIBED_TOPICS,
) -> DataFrame:
    """Reprocess each failed message once, upsert the results and return the updated table.

    Upserted rows are marked `redriven` and are not retried, so reruns are idempotent. If the classifier
    needs the text, it is read from the log, and rows whose messages have expired are left unchanged.
    """
    require_positions(log)
    existing = results.read()
    failed = existing.where(
        col("outcome").isin(labels.RETRIES_EXHAUSTED, labels.ERROR) & ~col("redriven")
    )
    if classifier.reads_text or "text" in existing.columns:
        messages = decode_log_messages(
            log, log.read_message_log(topics).join(failed, POSITION_KEY, "left_semi")
        )
    else:
        messages = failed.select(*POSITION_KEY, "record_ts", "blank")
    previous_totals = failed.select(
        *POSITION_KEY, struct("attempts", "call_us").alias("first_turn")
    )
    combined_totals = {
        name: col(name) + col("first_turn")[name] for name in ("attempts", "call_us")
    }
    results.upsert(
        classifier.classify_part(materialize(messages, "failed"))
        .join(previous_totals, POSITION_KEY)
        .withColumns(combined_totals | {"redriven": lit(True)})
        .drop("first_turn")
    )
    return results.read()


def quarantine(
    log: MessageLog, table: VersionedTable, topics: Topics = defaults.SUBSCRIBED_TOPICS
) -> DataFrame:
    """Overwrite the table with the unclassifiable records, including their raw bytes and rejection reason."""
    rejected = get_rejected_records(log.read_message_log(topics))
    return table.replace(
        dedup_by_position(rejected) if log.repeats_records else rejected
    )


def classify_with_cache(
    log: MessageLog,
    classifier: Classifier,
    cache: VersionedTable,
    topics: Topics = defaults.SUBSCRIBED_TOPICS,
    surplus: VersionedTable | None = None,
) -> DataFrame:
    """Classify non-blank messages, reusing each text's first successful response from this or an earlier run.

    Messages sent to the classifier even though an earlier one already had a response are redundant.
    Their count is logged, and they are written to `surplus` if it is given.
    """
    require_positions(log)
    messages = text_cache.key_by_text_digest(
        decode_records(repartition_to_cores(log.read_message_log(topics)))
    )
    messages = materialize(
        dedup_by_position(messages) if log.repeats_records else messages, "messages"
    )
    run = text_cache.classify_each_text_once(messages, classifier, cache.read_if_any())
    cache.upsert(run.new_entries)
    if surplus:
        surplus.replace(run.surplus)
    n_messages, n_calls = run.surplus.agg(count("*"), F.sum("attempts")).first()
    if n_messages:
        logger.warning(
            "%d calls were spent on %d messages that then took a cached answer",
            n_calls,
            n_messages,
        )
    return run.results
