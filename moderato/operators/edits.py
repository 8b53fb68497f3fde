"""Detect comments whose text changed between polls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, size, struct

from moderato.classifiers.wordlist import WordList
from moderato.functions.clock import floor_to
from moderato.functions.labels import toxicity_label
from moderato.functions.text import digest
from moderato.operators.comments import cleaned_text, flatten_listing
from moderato.operators.scaling import (
    HotKeys,
    prevent_inlining,
    union_all,
    with_previous,
    with_running_total,
)
from moderato.scratch import materialize

# Observations are sorted in time buckets of this size, so that a hot comment is spread across many tasks.
_BLOCK_S = 300


def detect_comment_edits(
    page_tables: Sequence[DataFrame], wordlist: WordList
) -> DataFrame:
    """Return one row per observation of a named comment whose cleaned text differs from the previous observation.

    Observations are ordered by time, poll, table and position on the page. An edit is `sent_again` if its text has not
    appeared in any comment before. Pages are parsed once, and observations are compared by digest.
    """
    observations = materialize(
        union_all(
            [_extract_observations(pages, n) for n, pages in enumerate(page_tables)]
        ),
        "sightings",
    )
    named_observations = observations.where(col("comment_name").isNotNull()).drop(
        "text"
    )
    edits = with_previous(
        named_observations,
        ["comment_name"],
        "arrival",
        floor_to("arrival.fetched_at", _BLOCK_S),
    )
    edits = edits.where(col("digest") != col("previous.digest"))
    edits = with_running_total(
        edits, "edit_no", lit(1), order=["arrival"], keys=["comment_name"]
    )

    first_seen = observations.groupBy("digest").agg(
        F.min("arrival").alias("first_arrival"), first("text").alias("text")
    )
    verdict = toxicity_label(size("hit_terms") > 0).alias("verdict")
    texts = wordlist.with_hits(first_seen).select(
        "digest", struct("text", "first_arrival", verdict).alias("version")
    )
    texts = materialize(texts, "texts")
    hot_keys = HotKeys.of(edits, "digest", spread_by=["arrival"])
    with_new_text = hot_keys.join(edits, texts.toDF("digest", "new")).withColumn(
        "digest", col("previous.digest")
    )
    return hot_keys.join(with_new_text, texts.toDF("digest", "old")).select(
        "comment_name",
        col("edit_no").cast("int"),
        *("feed", "arrival.poll_id", "arrival.fetched_at"),
        col("old.text").alias("old_text"),
        col("new.text").alias("new_text"),
        (col("new.first_arrival") == col("arrival")).alias("sent_again"),
        col("old.verdict").alias("old_verdict"),
        col("new.verdict").alias("new_verdict"),
        (col("old.verdict") != col("new.verdict")).alias("verdict_changed"),
    )


def _extract_observations(pages: DataFrame, table_no: int) -> DataFrame:
    arrival = struct(
        "fetched_at", "poll_id", lit(table_no).alias("table_no"), "child_no"
    ).alias("arrival")
    text = prevent_inlining(cleaned_text(col("body"))).alias("text")
    observations = flatten_listing(pages, ("name", "body")).select(
        col("name").alias("comment_name"), "feed", arrival, text
    )
    return observations.where(col("text").isNotNull()).withColumn(
        "digest", digest("text")
    )
