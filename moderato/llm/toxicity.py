"""Toxicity classification with a string-kernel SVM trained on labelled sentences.

A single insult makes a sentence toxic, so a sentence's margin is the maximum over its words, as in the
multiple-instance SVM of Andrews et al. (2002). Documents are scored on their maximum sentence margin and insult
density. Moderators label whole documents, so `label_sentences` first infers sentence-level labels.
"""

import math
import random
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    percentile,
    regexp_replace,
    rpad,
    split,
    sqrt,
)

from moderato.llm.batches import (
    WordCache,
    DictionaryEncodedWords,
    make_batch_udf,
    hash_rows,
    record,
    splitmix64,
    split_short_words,
)
from moderato.llm.frames import (
    select_valid_documents,
    sample_balanced_by_label,
    sigmoid,
)
from moderato.llm.linear import Calibration
from moderato.llm.ragged import Ragged
from moderato.llm.split_insults import SplitInsults
from moderato.llm.string_kernel import KernelMachine, SubsequenceKernel
from moderato.scratch import materialize, scratch_scope

_SENTENCE_END = r"[.!?]\s+|\n"
_SPACE_BETWEEN_SINGLE_LETTERS = r" (?=\p{L}(?!\p{L}))(?<=(?<!\p{L})\p{L} )"

# Margin of a clearly clean word, and the default for texts with no words. Lower margins add no signal and are clipped.
_CLEAN_SCORE = -1.0

# A cue is a stem whose odds of occurring in a toxic text are closer to this multiple of the baseline than to baseline.
_MIN_CUE_LIFT = 100
_STEM_LENGTHS = range(3, 9)
_MAX_CUES = 5000

# With tens of thousands of stems, some reach this log-likelihood ratio by chance.
_STRONG_CUE_THRESHOLD = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier. If training lacked either class, `machine` is None and scores are constant."""

    machine: KernelMachine | None
    splits: SplitInsults | None = None
    calibration: Calibration = Calibration((1.0, 0.0))

    def with_evidence(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with `margin` (maximum over sentences) and `density` (square root of the toxic word share)."""
        margins = (
            self.machine.margins
            if self.machine
            else lambda words: np.full(len(words), _CLEAN_SCORE)
        )
        scored = texts.withColumn(
            "worst", _highest_scoring_word(col("text"), margins, self.splits)
        )
        features = {
            "margin": col("worst.score"),
            "density": sqrt("worst.positive_share"),
        }
        return scored.withColumns(features).drop("text", "worst")


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000
) -> ToxicityModel:
    """Train on a sample of at most `max_documents` documents, balanced between `labels.toxic` values 0 and 1.

    Null and other labels are ignored. Scores are calibrated to the original class distribution.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int").alias("label")
    )
    with scratch_scope():
        sample = sample_balanced_by_label(
            select_valid_documents(docs), valid_labels, max_documents
        )
        sample = materialize(
            sample.repartition(docs.sparkSession.sparkContext.defaultParallelism),
            "sample",
        )
        svm = fit_sentence_classifier(label_sentences(sample))
        model = ToxicityModel(svm, _split_toxic_landmarks(svm, sample) if svm else None)
        scored = model.with_evidence(sample).toArrow().sort_by("doc_id")
    if not len(scored):
        return model
    *features, targets, weights = (
        scored[name].to_numpy() for name in ("margin", "density", "label", "weight")
    )
    return replace(model, calibration=Calibration.fit(features, targets, weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the toxicity probability `score`, and `predicted` (1 if `score >= 0.5`, else 0).

    Scores depend only on the text, which is never truncated. Null or empty texts get the lowest possible score. Rows
    are not deduplicated, and no shuffle is needed.
    """
    score = sigmoid(model.calibration.log_odds(col("margin"), col("density")))
    scored = model.with_evidence(select_valid_documents(docs)).select(
        "doc_id", score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def label_sentences(labelled: DataFrame) -> DataFrame:
    """Split labelled documents (`doc_id`, `text`, `label`) into labelled sentences (`text`, `label`).

    All sentences in a clean document are clean. In a toxic document, a sentence is toxic if its top cue score is at
    least a third of the document's maximum; the rest are dropped. Cues that could be due to chance are used only when
    labels are so scarce that a quarter of the toxic documents would otherwise have no cue.
    """
    sentences = labelled.select(
        "doc_id", "label", explode(split("text", _SENTENCE_END)).alias("text")
    )
    cue = _highest_scoring_word(col("text"), _fit_cue_scorer(labelled))["score"]
    candidates = materialize(
        sentences.where("label = 1").withColumn("cue", cue).where("cue > 0"), "suspects"
    )
    max_cues = candidates.groupBy("doc_id").agg(F.max("cue").alias("strongest"))
    cutoff = min(
        max_cues.agg(percentile("strongest", 0.25)).first()[0] or 0.0,
        _STRONG_CUE_THRESHOLD,
    )
    toxic = candidates.join(max_cues, "doc_id").where(
        col("cue") >= greatest(col("strongest") / 3, lit(cutoff))
    )
    return toxic.select("text", "label").union(
        sentences.where("label = 0").select("text", "label")
    )


def fit_sentence_classifier(
    sentences: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    n_landmarks: int = 600,
    words_per_round: int = 1500,
    rounds: int = 3,
    cost: float = 10.0,
) -> KernelMachine | None:
    """Train an SVM on sentences with `text` and a `label` of 0 or 1. Return None if either class has no words.

    Sentences are never collected to the driver. Each round finds the top-scoring word per sentence (initially by cue
    score) and collects up to `words_per_round` per class: the most frequent toxic and the highest-scoring clean words.
    The SVM is then fitted on those toxic words, synthetic misspellings of them, and all clean words collected so far.
    """
    sentences = materialize(sentences.select("text", "label").dropna(), "sentences")
    svm = None
    scorer = _fit_cue_scorer(sentences)
    clean = {}
    for _ in range(rounds):
        words = sentences.select(
            "label", _highest_scoring_word(col("text"), scorer).alias("worst")
        )
        counts = (
            count_if(col("label") == label).alias(name)
            for label, name in ((1, "toxic"), (0, "clean"))
        )
        words = (
            words.select("label", "worst.*")
            .dropna()
            .groupBy("word")
            .agg(F.max("score").alias("score"), *counts)
        )
        words = materialize(words, "words")
        toxic = _collect_top_words(
            words.where("toxic > clean"), "toxic", ["toxic"], words_per_round
        )
        clean = (
            _collect_top_words(
                words.where("toxic <= clean"),
                "clean",
                ["score", "clean"],
                words_per_round,
            )
            | clean
        )
        if not toxic or not clean:
            break
        svm = _fit_word_classifier(kernel, toxic, clean, n_landmarks, cost)
        scorer = svm.margins
    return svm


def _collect_top_words(
    words: DataFrame, count_col: str, order_by: list[str], limit: int
) -> dict[str, int]:
    return dict(
        words.orderBy(*map(desc, order_by), "word")
        .limit(limit)
        .select("word", count_col)
        .collect()
    )


def _fit_word_classifier(
    kernel: SubsequenceKernel,
    toxic: dict[str, int],
    clean: dict[str, int],
    n_landmarks: int,
    cost: float,
) -> KernelMachine:
    """Fit an SVM from per-word sentence counts, using the first words of each class as landmarks."""
    rng = random.Random(0)
    alphabet = sorted(set("".join(clean)))
    examples = [(word, 1, math.sqrt(count)) for word, count in toxic.items()]
    examples += [
        (word, -1, math.sqrt(count))
        for word, count in clean.items()
        if word not in toxic
    ]
    for word in rng.choices(
        list(toxic), toxic.values(), k=min(sum(toxic.values()), len(clean))
    ):
        position = rng.randrange(len(word)) + 1
        misspelt = (
            word[:position]
            + rng.choice([word[position - 1], rng.choice(alphabet)])
            + word[position:]
        )
        if misspelt not in clean:
            examples.append((misspelt, 1, 0.5))
    words, labels, weights = zip(*examples)
    landmarks = list(toxic)[: n_landmarks // 2]
    landmarks += list(clean)[: n_landmarks - len(landmarks)]
    return KernelMachine.fit(
        kernel,
        pa.array(words),
        np.array(labels),
        cost * np.array(weights),
        pa.array(landmarks),
    )


def _split_toxic_landmarks(svm: KernelMachine, labelled: DataFrame) -> SplitInsults:
    """Fit `SplitInsults` on the most common insults: the landmarks that the SVM classifies as toxic."""
    insults = svm.landmarks.filter(svm.margins(svm.landmarks) > 0)
    return SplitInsults.fit(
        insults.to_pylist(), _extract_word_contexts(labelled.where("label = 0"))
    )


def _normalize_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts into lowercase words, removing the symbols and digits used to obfuscate them."""
    words = split_short_words(texts)
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"\PL+", ""
    ).dictionary_encode()
    indices = words.spread(cleaned.indices.to_numpy())
    return DictionaryEncodedWords(
        indices.where(
            (pc.binary_length(cleaned.dictionary).to_numpy() > 0)[indices.values]
        ),
        cleaned.dictionary,
    )


def _highest_scoring_word(
    text: Column,
    scorer: Callable[[pa.Array], np.ndarray],
    splits: SplitInsults | None = None,
) -> Column:
    """Return a struct of the top-scoring `word`, its `score`, and the `positive_share` of word scores.

    Ties go to the first word. Space-separated single letters are joined into one word.
    """
    scorer = WordCache(scorer)

    def find_top_words(texts: pa.Array) -> pa.Array:
        words = (
            splits.mend(_normalize_words(texts)) if splits else _normalize_words(texts)
        )
        scores = words.spread(np.maximum(scorer(words.distinct), _CLEAN_SCORE))
        max_scores = scores.reduce(np.maximum, _CLEAN_SCORE)
        top_ids = words.numbers.where(
            scores.values == np.repeat(max_scores, scores.lengths)
        )
        first_ids = pa.array(
            np.append(top_ids.values, 0)[top_ids.offsets[:-1]],
            mask=top_ids.lengths == 0,
        )
        positive_share = scores.where(scores.values > 0).lengths / np.maximum(
            scores.lengths, 1
        )
        return record(
            word=words.distinct.take(first_ids),
            score=max_scores,
            positive_share=positive_share,
        )

    collapsed_text = regexp_replace(text, _SPACE_BETWEEN_SINGLE_LETTERS, "")
    return make_batch_udf(
        find_top_words, "word string, score double, positive_share double"
    )(collapsed_text)


def _fit_cue_scorer(labelled: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that scores each word by the highest log-likelihood ratio among its stems.

    Word occurrences are deduplicated per text and per pair of neighbouring words, so that neither a text's topic nor
    duplicate texts produce spurious cues.
    """
    contexts = _extract_word_contexts(labelled).distinct()
    words = contexts.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    words = materialize(words, "words")
    n_toxic, n_clean = (
        (total or 0) + 1 for total in words.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    clean_log_ratio = math.log(
        (n_toxic + n_clean) / (_MIN_CUE_LIFT * n_toxic + n_clean)
    )
    strength = (
        F.sum("toxic") * (math.log(_MIN_CUE_LIFT) + clean_log_ratio)
        + F.sum("clean") * clean_log_ratio
    )

    stems = array_distinct(
        array(*(rpad("word", length, " ") for length in _STEM_LENGTHS))
    )
    cues = (
        words.withColumn("stem", explode(stems))
        .groupBy("stem")
        .agg(strength.alias("strength"))
    )
    cues = (
        cues.where("strength > 0")
        .orderBy(desc("strength"), "stem")
        .limit(_MAX_CUES)
        .toArrow()
    )
    cue_stems = cues["stem"].combine_chunks()
    strengths = np.append(cues["strength"].to_numpy(), 0.0)

    def score_words(words: pa.Array) -> np.ndarray:
        stems = (
            pc.utf8_slice_codeunits(pc.utf8_rpad(words, length), 0, length)
            for length in _STEM_LENGTHS
        )
        return np.max(
            [
                strengths[pc.index_in(stem, cue_stems).fill_null(-1).to_numpy()]
                for stem in stems
            ],
            axis=0,
        )

    return score_words


def _extract_word_contexts(labelled: DataFrame) -> DataFrame:
    """Return one (`label`, `word`, `context`) row per distinct word in each text."""
    contexts_udf = make_batch_udf(
        _hash_first_contexts, "array<struct<word: string, context: long>>"
    )
    return labelled.select("label", contexts_udf("text").alias("uses")).select(
        "label", inline("uses")
    )


def _hash_first_contexts(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words, with a hash of the two words adjacent to each first occurrence."""
    words = _normalize_words(texts)
    hashes = words.spread(hash_rows(Ragged.of_binary(words.distinct)))
    prev_hashes = np.roll(hashes.values, 1) * (hashes.positions() > 0)
    next_hashes = np.roll(hashes.values, -1) * (hashes.remaining() > 1)
    first_indices = np.sort(
        np.unique(hashes.row_numbers() << 32 | words.numbers.values, return_index=True)[
            1
        ]
    )
    contexts = (splitmix64(prev_hashes) + next_hashes)[first_indices].view(np.int64)
    occurrences = record(
        word=words.distinct.take(words.numbers.values[first_indices]), context=contexts
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_indices, hashes.offsets).astype(np.int32), occurrences
    )
