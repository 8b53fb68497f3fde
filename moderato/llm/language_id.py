"""Language identification with a linear softmax over averaged hashed-subword embeddings (Joulin et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    greatest,
    lit,
    regexp_replace,
    sequence,
    substring,
    transform,
)

from moderato.llm import batches
from moderato.llm.frames import (
    select_valid_documents,
    sample_balanced_by_label,
    deterministic_uniform,
    sanitize_text,
)
from moderato.llm.linear import softmax
from moderato.llm.ragged import Ragged
from moderato.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_BUCKET_BITS = 18
_MAX_SUBWORD_CHARS = 4
_LETTER_PATTERN = r"\p{L}"

# Length range of training passages in characters, so that the model also learns to classify short texts.
_SHORTEST_PASSAGE, _LONGEST_PASSAGE = 12, 400
_MAX_PASSAGES_PER_DOCUMENT = 20
_CALIBRATION_FRACTION = 0.2
_MIN_CALIBRATION_DOCUMENTS = 10

# Confidence stops increasing with text length beyond this many subwords (about 40 words).
_SUBWORD_COUNT_CAP = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `embeddings` has a column per subword bucket; `output` maps their mean to logits.

    Mean pooling discards the subword count, so logits are scaled by `sharpness` and, for short texts, by the relative
    subword count raised to the power `growth`. Predictions scoring below `min_score` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return `lang_pred`, its probability `score` and a `rejected` flag for each text."""
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        lang_indices = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            probabilities = self.chances(*self.evidence(texts))[has_letter]
            lang_indices[has_letter], score[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return batches.record(
            lang_pred=predictions,
            score=score,
            rejected=~has_letter | (score < self.min_score),
        )

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's raw logits and subword count. Embeddings are summed once per distinct word."""
        words = batches.split_short_words(texts)
        subwords = _hash_subwords(words.distinct)
        n_subwords = words.spread(subwords.lengths).reduce(np.add)
        word_sums = (
            subwords.with_values(row[subwords.values]).reduce(np.add)
            for row in self.embeddings
        )
        text_sums = np.stack(
            [words.spread(row).reduce(np.add) for row in word_sums], axis=1
        )
        return (
            text_sums / np.maximum(n_subwords, 1)[:, None]
        ) @ self.output, n_subwords

    def chances(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        scale = (
            self.sharpness
            * np.minimum(n_subwords / _SUBWORD_COUNT_CAP, 1) ** self.growth
        )
        return softmax(logits * scale[:, None])


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 5000,
    max_passages: int = 20_000,
    embedding_dim: int = 16,
    epochs: int = 3,
    min_margin: float = 1 / 3,
    seed: int = 0,
) -> LanguageModel:
    """Train on the `text` and non-null `lang` of at most `max_documents` documents, balanced across languages.

    Up to `max_passages` training passages are sampled at random offsets from 80% of the documents. The full texts of
    the rest are used for calibration. The rejection threshold lies the fraction `min_margin` of the way from chance
    level to 1. With too few calibration documents, no text containing a letter is rejected. With no training
    documents, the model has no languages.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    with scratch_scope():
        sample = sample_balanced_by_label(
            select_valid_documents(docs), labels, max_documents
        ).where(col("text").rlike(_LETTER_PATTERN))
        sample = _mark_calibration_holdout(materialize(sample, "sample"))
        passages = _collect_passages(sample.where(~col("held_back")), max_passages)
        languages, targets = np.unique(
            passages["label"].to_pylist(), return_inverse=True
        )
        if not len(languages):
            return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0)))
        texts = passages["text"].combine_chunks()
        rng = np.random.default_rng(seed)
        weights = _train_sgd(texts, targets, len(languages), embedding_dim, epochs, rng)
        baseline = 1 / len(languages)
        model = LanguageModel(
            tuple(languages.tolist()),
            *weights,
            min_score=baseline + min_margin * (1 - baseline),
        )
        return _calibrate(model, sample.where("held_back"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred`, its calibrated `score` and a low-score `rejected` flag.

    The full text is the only model input. A null text or one without letters is rejected as `und` with score 0. Ties
    are broken alphabetically by language. Duplicate rows each get a prediction. No shuffle is required.
    """
    return (
        select_valid_documents(docs)
        .select("doc_id", _predict_language(col("text"), model).alias("found"))
        .select("doc_id", "found.*")
    )


def filter_identified_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows of `docs` that `identify_languages` does not reject, unchanged."""
    return docs.where(col("doc_id").isNotNull()).where(
        ~_predict_language(sanitize_text(), model)["rejected"]
    )


def _predict_language(text: Column, model: LanguageModel) -> Column:
    return batches.make_batch_udf(
        model.predict, "lang_pred string, score double, rejected boolean"
    )(text)


def _hash_subwords(words: pa.Array) -> Ragged:
    """Return hash buckets for each lowercased word and its character n-grams (n <= 4), including word boundaries."""
    code_points = batches.to_code_points(batches.pad_with_spaces(pc.utf8_lower(words)))
    hashes = np.zeros((len(code_points.values), _MAX_SUBWORD_CHARS + 1), np.uint32)
    ngram_hash = np.zeros(len(code_points.values), np.uint32)
    for offset in range(_MAX_SUBWORD_CHARS):
        ngram_hash = (
            (ngram_hash ^ ngram_hash >> 15) + np.roll(code_points.values, -offset)
        ) * np.uint32(0x9E3779B1)
        hashes[:, offset] = ngram_hash
    hashes[code_points.offsets[:-1], -1] = batches.hash_rows(code_points).astype(
        np.uint32
    )
    is_valid = code_points.remaining()[:, None] > np.arange(_MAX_SUBWORD_CHARS + 1)
    is_valid[:, 0] = code_points.values != ord(" ")
    is_valid[:, -1] = code_points.positions() == 0
    buckets = (hashes[is_valid] >> (32 - _BUCKET_BITS)).astype(np.intp)
    return Ragged.of_lengths(
        buckets, code_points.with_values(is_valid.sum(axis=1)).reduce(np.add)
    )


def _mark_calibration_holdout(sample: DataFrame) -> DataFrame:
    """Flag the calibration holdout. Each language's lowest-id document always stays in the training set."""
    first_ids = broadcast(
        sample.groupBy("label").agg(F.min("doc_id").alias("first_id"))
    )
    is_sampled = (
        deterministic_uniform("doc_id", lit("calibration")) < _CALIBRATION_FRACTION
    )
    return sample.join(first_ids, "label").withColumn(
        "held_back", is_sampled & (col("doc_id") != col("first_id"))
    )


def _collect_passages(sample: DataFrame, max_passages: int) -> pa.Table:
    n_per_doc = max(
        1, min(max_passages // max(sample.count(), 1), _MAX_PASSAGES_PER_DOCUMENT)
    )

    def sample_passage(index: Column) -> Column:
        length = _SHORTEST_PASSAGE * F.pow(
            _LONGEST_PASSAGE / _SHORTEST_PASSAGE, deterministic_uniform("doc_id", index)
        )
        start = greatest(col("n_chars") - length, lit(0)) * deterministic_uniform(
            "doc_id", -index
        )
        return substring("text", start.cast("int") + 1, length.cast("int"))

    passages = sample.withColumn("n_chars", F.length("text")).select(
        "label",
        explode(
            array_distinct(transform(sequence(lit(1), lit(n_per_doc)), sample_passage))
        ).alias("text"),
    )
    # The first and last words are probably truncated, so drop them if there are other words in between.
    whole_words = regexp_replace("text", r"(?s)^\S*\s+(\S.*\s)\S*$", "$1")
    table = (
        passages.withColumn("text", whole_words)
        .where(col("text").rlike(_LETTER_PATTERN))
        .toArrow()
    )
    return table.sort_by([(name, "ascending") for name in table.column_names])


def _train_sgd(
    texts: pa.Array,
    labels: np.ndarray,
    n_languages: int,
    embedding_dim: int,
    epochs: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Run stochastic gradient descent on one passage at a time, decaying the learning rate linearly to zero.

    Embeddings are zero-initialised, so subwords unseen in training do not bias a text towards any language.
    """
    words = batches.split_short_words(texts)
    subwords = _hash_subwords(words.distinct)
    examples = []
    for row in range(len(texts)):
        buckets, counts = np.unique(
            subwords.take(words.numbers[row]).values, return_counts=True
        )
        examples.append(
            (buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32))
        )

    embeddings = np.zeros((1 << _BUCKET_BITS, embedding_dim), np.float32)
    output = rng.normal(size=(embedding_dim, n_languages)).astype(np.float32)
    indices = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for learning_rate, index in zip(
        np.linspace(0.5, 0, len(indices), endpoint=False).tolist(), indices
    ):
        buckets, frequencies = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = softmax(mean @ output)
        error[labels[index]] -= 1
        embeddings[buckets] = vectors - frequencies[:, None] * (
            learning_rate * (output @ error)
        )
        output -= learning_rate * mean[:, None] * error

    # The output layer's rank is at most the number of languages, so project the embeddings onto its column space.
    basis, reduced_output = np.linalg.qr(output)
    return np.ascontiguousarray((embeddings @ basis).T), reduced_output


def _calibrate(model: LanguageModel, holdout: DataFrame) -> LanguageModel:
    """Grid-search the logit scaling that minimises cross-entropy on the holdout set."""

    def compute_evidence(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.column_stack(model.evidence(texts)).tolist(), pa.list_(pa.float64())
        )

    evidence_col = batches.make_batch_udf(compute_evidence, "array<double>")(
        "text"
    ).alias("evidence")
    scored = holdout.select("doc_id", "label", evidence_col).toArrow().sort_by("doc_id")
    if len(scored) < _MIN_CALIBRATION_DOCUMENTS:
        return replace(model, min_score=0.0)
    evidence = np.array(scored["evidence"].to_pylist())
    logits = evidence[:, :-1]
    n_subwords = evidence[:, -1]
    one_hot = np.array(scored["label"].to_pylist())[:, None] == np.array(
        model.languages
    )
    # Label smoothing assumes one wrong label in the whole sample, keeping the scale finite at perfect accuracy.
    smoothing = _CALIBRATION_FRACTION / len(scored)
    targets = one_hot * (1 - smoothing) + smoothing / len(model.languages)
    candidates = (
        replace(model, sharpness=sharpness, growth=growth)
        for sharpness in np.geomspace(1 / 64, 64, 49).tolist()
        for growth in (0.0, 0.25, 0.5, 0.75, 1.0)
    )
    return min(
        candidates,
        key=lambda scaled: -np.sum(
            targets * np.log(scaled.chances(logits, n_subwords) + 1e-300)
        ),
    )
