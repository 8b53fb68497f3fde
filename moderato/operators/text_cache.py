"""Classifying each text once, however often it is replayed or flooded.

Messages here are non-blank and carry the `digest` of their text. A cache entry is a `digest` and its `text`, with the
`prediction`, `prediction_label` and `classified_at` of the text's first successful message.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, lit, struct

from moderato.classifiers.base import Classifier
from moderato.functions import labels
from moderato.functions.text import digest
from moderato.operators.scaling import (
    HotKeys,
    top_n_per_group,
    union_all,
    with_running_total,
)
from moderato.schemas import POSITION_COLUMNS
from moderato.scratch import materialize

_ARRIVAL_ORDER = ("record_ts", *POSITION_COLUMNS)
_RESULT_COLUMNS = ("outcome", "attempts", "prediction_label")


class CachedRun(NamedTuple):
    """One result per message, the new cache entries, and the discarded results of messages that were sent in vain."""

    results: DataFrame
    new_entries: DataFrame
    surplus: DataFrame


def key_by_text_digest(messages: DataFrame) -> DataFrame:
    """The non-blank messages with their `digest`."""
    return messages.where(~col("blank")).withColumn("digest", digest("text"))


def classify_each_text_once(
    messages: DataFrame, classifier: Classifier, cache: DataFrame | None = None
) -> CachedRun:
    """A text's messages keep their own results up to its first success, and reuse that answer afterwards.

    Asking strictly one by one would take a job per failure. So each unanswered text sends its messages in waves of 1,
    2, 4 and so on. Those that follow the success in its wave are the surplus, which never outnumbers the failures.
    `messages` is read several times.
    """
    hot = HotKeys.of(messages, "digest", spread_by=POSITION_COLUMNS)
    new = (
        messages
        if cache is None
        else hot.join(messages, cache.select("digest"), "left_anti")
    )
    earliest = top_n_per_group(new, ["digest"], list(map(asc, _ARRIVAL_ORDER)), 1).drop(
        "place"
    )
    first = materialize(classifier.classify(earliest), "answers")
    failed_first = first.where(~labels.succeeded()).select(
        "digest", _arrival_key().alias("failed")
    )
    waiting = (
        hot.join(new, failed_first).where(_arrival_key() > col("failed")).drop("failed")
    )

    later = union_all(
        [
            first.limit(0),
            *_classify_remaining_rounds(
                materialize(waiting, "waiting"), classifier, hot
            ),
        ]
    )
    later = hot.join(later, _get_first_successes(later), "left")
    is_surplus = coalesce(_arrival_key() > col("answered"), lit(False))
    own = first.unionByName(later.where(~is_surplus).drop("answered"))

    answers = own.where(labels.succeeded())
    lookup = [
        answers.select("digest", "prediction_label", _arrival_key().alias("answered"))
    ]
    if cache is not None:
        lookup.append(cache.select("digest", "prediction_label"))
    reused = (
        hot.join(messages, union_all(lookup))
        .where(col("answered").isNull() | (_arrival_key() > col("answered")))
        .withColumns(
            {"outcome": lit(labels.OK), "attempts": lit(0), "from_cache": lit(True)}
        )
    )
    results = [own.withColumn("from_cache", lit(False)), reused]
    return CachedRun(
        union_all(
            [
                part.select(*POSITION_COLUMNS, *_RESULT_COLUMNS, "from_cache")
                for part in results
            ]
        ),
        answers.select(
            "digest", "text", "prediction", "prediction_label", "classified_at"
        ),
        later.where(is_surplus).select(*POSITION_COLUMNS, *_RESULT_COLUMNS),
    )


def _classify_remaining_rounds(
    waiting: DataFrame, classifier: Classifier, hot: HotKeys
) -> list[DataFrame]:
    """The stored results of each wave after the first, until every text has an answer or no message left."""
    queued = with_running_total(waiting, "turn", lit(1), _ARRIVAL_ORDER, ["digest"])
    waves = []
    for wave_no in count(2):
        queued = materialize(queued, "queue")
        if queued.isEmpty():
            return waves
        is_due = col("turn") <= 2**wave_no - 2
        waves.append(
            materialize(
                classifier.classify_part(queued.where(is_due).drop("turn")), "answers"
            )
        )
        queued = hot.join(
            queued.where(~is_due), _get_first_successes(waves[-1]), "left_anti"
        )


def _get_first_successes(results: DataFrame) -> DataFrame:
    return (
        results.where(labels.succeeded())
        .groupBy("digest")
        .agg(F.min(_arrival_key()).alias("answered"))
    )


def _arrival_key() -> Column:
    return struct(*_ARRIVAL_ORDER)
