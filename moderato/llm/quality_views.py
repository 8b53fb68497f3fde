"""Two sparse feature views of a document: its content, and its metadata (origin and formatting).

Vectors are stored as packed binary entries, so the text is read only once no matter how often a model is applied.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit

from moderato.llm.batches import (
    DictionaryEncodedWords,
    make_batch_udf,
    to_code_points,
    hash_rows,
    record,
    split_words,
)
from moderato.llm.frames import select_valid_documents
from moderato.llm.linear import log_loss, minimise
from moderato.llm.ragged import Ragged

VIEWS = ("content", "metadata")

_ENTRY_DTYPE = np.dtype([("slot", "<u2"), ("value", "<f2")])
_N_SLOTS = 1 << 16
_REPEATED_WORD_SLOT = 0
_BYTE_CLASSES = (string.punctuation, string.ascii_uppercase, string.digits, "\n")


def extract_features(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return `doc_id` and the `content` and `metadata` vectors. The latter encodes `metadata_cols` as categoricals."""

    def vectorize(texts: pa.Array, *categories: pa.Array) -> pa.Array:
        words = split_words(texts)
        return record(
            content=_content_features(words),
            metadata=_metadata_features(texts, words.numbers.lengths, categories),
        )

    categories = array(
        *(concat_ws("=", lit(name), col(name).cast("string")) for name in metadata_cols)
    )
    category_cols = (col("categories")[i] for i in range(len(metadata_cols)))
    views = make_batch_udf(vectorize, "content binary, metadata binary")(
        "text", *category_cols
    )
    features = select_valid_documents(docs, categories.alias("categories")).select(
        "doc_id", views.alias("views")
    )
    return features.select("doc_id", "views.*")


class ViewModel(NamedTuple):
    """Logistic regression model for one feature view. The last element of `weights` is the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: pa.ChunkedArray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        l2: float,
    ) -> "ViewModel":
        entries = Ragged.of_binary(vectors, _ENTRY_DTYPE)
        active_slots, indices = np.unique(entries.values["slot"], return_inverse=True)
        values = entries.values["value"].astype(np.float32)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = (
                entries.with_values(
                    weights.astype(np.float32)[indices] * values
                ).reduce(np.add)
                + weights[-1]
            )
            loss, logit_grads = log_loss(logits, labels, sample_weights)
            weight_grads = np.bincount(
                indices,
                np.repeat(logit_grads, entries.lengths) * values,
                len(active_slots),
            )
            return (
                loss + l2 * (weights @ weights) / 2,
                np.append(weight_grads, logit_grads.sum()) + l2 * weights,
            )

        weights = np.zeros(_N_SLOTS + 1)
        weights[np.append(active_slots, _N_SLOTS)] = minimise(
            objective, np.zeros(len(active_slots) + 1), 1e-4
        )
        return cls(weights)

    def logits(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        entries = Ragged.of_binary(vectors, _ENTRY_DTYPE)
        products = self.weights[entries.values["slot"]] * entries.values["value"]
        return entries.with_values(products).reduce(np.add) + self.weights[-1]

    def logit(self, features_col: str) -> Column:
        return make_batch_udf(lambda vectors: pa.array(self.logits(vectors)), "double")(
            features_col
        )


def _content_features(words: DictionaryEncodedWords) -> pa.Array:
    """Encode square-root relative frequencies of words and word shapes. Consecutive repeats use a dedicated slot."""
    slots = _slots(to_code_points(pc.utf8_lower(words.distinct)))[words.numbers.values]
    slots[(slots == np.roll(slots, 1)) & (words.numbers.positions() > 0)] = (
        _REPEATED_WORD_SLOT
    )
    word_and_shape_slots = np.stack(
        [slots, _slots(_word_shapes(words.distinct))[words.numbers.values]], axis=1
    )
    distinct, counts = Ragged(
        word_and_shape_slots.ravel(), 2 * words.numbers.offsets
    ).tally()
    return _encode_sparse_vectors(
        distinct, np.sqrt(counts / words.numbers.lengths[distinct.row_numbers()])
    )


def _word_shapes(words: pa.Array) -> Ragged:
    """Collapse each run of uppercase letters, other letters, digits or identical symbols: `Hello!!` becomes `Aa!`."""
    characters = to_code_points(words)
    as_text = characters.values.view("<U1")
    masks = [
        np.char.isupper(as_text),
        np.char.isalpha(as_text),
        np.char.isdigit(as_text),
    ]
    classes = np.select(
        masks, [ord("A"), ord("a"), ord("0")], characters.values.astype(np.int64)
    )
    return characters.with_values(classes).where(
        (classes != np.roll(classes, 1)) | (characters.positions() == 0)
    )


def _metadata_features(
    texts: pa.Array, n_words: np.ndarray, categories: Sequence[pa.Array]
) -> pa.Array:
    """Encode the categories along with size, bytes per word, compression ratio and byte class frequencies."""
    data = Ragged.of_binary(texts)
    n_bytes = data.lengths + 1.0
    raw = data.values.tobytes()
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_sizes = np.array(
        [len(compressor.compress(data[row])) for row in range(len(data))]
    )
    size = np.log(n_bytes / 2000) / 2
    stats = [
        size,
        size**2,
        np.log(n_bytes / (n_words + 1) / 6),
        np.log(2 * compressed_sizes / (n_bytes + 16)),
    ]
    for byte_class in _BYTE_CLASSES:
        in_class = np.frombuffer(
            raw.translate(bytes(chr(byte) in byte_class for byte in range(256))), bool
        )
        stats.append(3 * np.sqrt(data.where(in_class).lengths / n_bytes))
    slots = [np.full(len(data), slot) for slot in range(len(stats))] + [
        _slots(to_code_points(c)) for c in categories
    ]
    values = stats + [np.full(len(data), 0.25)] * len(categories)
    rows = Ragged.of_lengths(
        np.stack(slots, axis=1).ravel(), np.full(len(data), len(slots))
    )
    return _encode_sparse_vectors(rows, np.stack(values, axis=1).ravel())


def _slots(strings: Ragged) -> np.ndarray:
    return (hash_rows(strings) % np.uint64(_N_SLOTS)).astype(np.int32)


def _encode_sparse_vectors(slots: Ragged, values: np.ndarray) -> pa.Array:
    entries = np.empty(len(values), _ENTRY_DTYPE)
    entries["slot"], entries["value"] = slots.values, values
    return slots.with_values(entries).to_binary()
