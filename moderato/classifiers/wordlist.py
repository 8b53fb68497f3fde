"""Classification by a list of abusive words, an offline alternative to the service."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    size,
    when,
)

from moderato.classifiers.base import LocalClassifier
from moderato.functions import labels
from moderato.functions.text import WORD_PATTERN, digest, tokenize
from moderato.operators.scaling import HotKeys

# Small sample English word list for trying the scorer on documents.
ENGLISH_INSULTS = (
    "trash",
    "clown",
    "scum",
    "idiot",
    "worthless",
    "moron",
    "pathetic",
    "loser",
    "stupid",
    "disgusting",
)


@dataclass(frozen=True)
class WordList(LocalClassifier):
    """Classifies a text as toxic if any of its words equals a `term`, ignoring case.

    Up to `max_inline_terms` distinct terms are inlined in the query plan as a hash set, avoiding a shuffle. A longer
    list is joined to the words of each distinct text, with the same result. Streams are scored per micro-batch.
    """

    terms: DataFrame
    max_inline_terms: int = 10_000

    @classmethod
    def of(cls, spark: SparkSession, terms: Iterable[str]) -> "WordList":
        return cls(
            spark.range(1, numPartitions=1).select(
                explode(lit(list(terms))).alias("term")
            )
        )

    def classify(self, messages: DataFrame) -> DataFrame:
        return self.label(self.with_hits(messages), size("hit_terms") > 0).drop(
            "words", "hit_terms"
        )

    def score(self, messages: DataFrame) -> DataFrame:
        """Add the `tokens` and `hits` counts and a `verdict` of blank, toxic or non_toxic."""
        verdict = when(col("blank"), labels.BLANK).otherwise(
            labels.toxicity_label(col("hits") > 0)
        )
        return (
            self.with_hits(messages)
            .select(
                *messages.columns,
                size("words").alias("tokens"),
                size("hit_terms").alias("hits"),
            )
            .withColumn("verdict", verdict)
        )

    def with_hits(self, df: DataFrame) -> DataFrame:
        """Add `words`, the tokenized `text`, and `hit_terms`, the word list matches (one per occurrence)."""
        if self._inline_terms is None:
            return self._join_hits(df).withColumn("words", tokenize("text"))
        # A single SQL string avoids one JVM call per term. Terms contain only letters, so no escaping is needed.
        terms_sql = "', '".join(self._inline_terms)
        hit_terms = expr(f"filter(words, word -> word IN ('{terms_sql}'))")
        return df.withColumn("words", tokenize("text")).withColumn(
            "hit_terms", hit_terms
        )

    @cached_property
    def _inline_terms(self) -> list[str] | None:
        """The sorted usable terms, or None if there are more than `max_inline_terms`."""
        rows = self._usable_terms().take(self.max_inline_terms + 1)
        return (
            sorted(row.term for row in rows)
            if len(rows) <= self.max_inline_terms
            else None
        )

    def _usable_terms(self) -> DataFrame:
        """Return the distinct lowercased terms that are valid single tokens."""
        return (
            self.terms.select(lower("term").alias("term"))
            .where(col("term").rlike(rf"\A{WORD_PATTERN}\z"))
            .distinct()
        )

    def _join_hits(self, df: DataFrame) -> DataFrame:
        texts = df.select("text").distinct()
        words = texts.select(
            digest("text").alias("text_digest"), explode(tokenize("text")).alias("term")
        )
        hits = (
            HotKeys.of(words, "term", spread_by=["text_digest"])
            .join(words, self._usable_terms(), "left_semi")
            .groupBy("text_digest")
            .agg(collect_list("term").alias("hit_terms"))
        )
        with_digest = df.withColumn("text_digest", digest("text"))
        return (
            HotKeys.of(with_digest, "text_digest", spread_by=df.columns)
            .join(with_digest, hits, "left")
            .withColumn("hit_terms", coalesce("hit_terms", array()))
            .drop("text_digest")
        )
