"""Executor-side helpers for slicing text batches to a bounded size and splitting them into words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from moderato.llm.ragged import Ragged

# Intermediate arrays use a few dozen times the size of a slice in memory.
SLICE_BYTES = 2 << 20


def slice_by_bytes(
    *columns: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split string or binary columns into contiguous slices that exceed `max_bytes` by at most one row."""
    byte_offsets = sum(Ragged.of_binary(column).offsets[:-1] for column in columns)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(byte_offsets // max_bytes)) + 1).tolist(),
        len(byte_offsets),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield [column[start:end] for column in columns]


def make_batch_udf(
    compute: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `compute` to size-bounded slices of its string or binary arguments."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(*chunk) for chunk in slice_by_bytes(*columns)])

    # Catalyst would inline a deterministic UDF into any filter on its result and evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def record(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class DictionaryEncodedWords(NamedTuple):
    """Texts as rows of indices (`numbers`) into a dictionary (`distinct`), so expensive work runs once per word."""

    numbers: Ragged
    distinct: pa.Array

    def spread(self, word_values: np.ndarray) -> Ragged:
        """Map each word occurrence to its entry in `word_values`."""
        return self.numbers.with_values(word_values[self.numbers.values])


class WordCache:
    """Memoizes an expensive word-to-number function across slices, caching its first `max_words` results.

    Each task starts with an empty cache. Frequent words appear early, so no eviction is needed. Once the cache is
    full, misses are recomputed on every call, with the same results.
    """

    def __init__(
        self, compute: Callable[[pa.Array], np.ndarray], max_words: int = 400_000
    ):
        self._compute = compute
        self._max_words = max_words
        self._words = pa.array([], pa.string())
        self._answers = np.empty(0)

    def __call__(self, words: pa.Array) -> np.ndarray:
        words, results = words.cast(pa.string()), np.full(len(words), np.nan)
        indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        results[indices[indices >= 0]] = self._answers[indices >= 0]
        misses = np.flatnonzero(np.isnan(results))
        if len(misses):
            results[misses] = self._compute(words.take(misses))
        to_cache = misses[: self._max_words - len(self._words)]
        self._words = pa.concat_arrays([self._words, words.take(to_cache)])
        self._answers = np.append(self._answers, results[to_cache])
        return results


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    flat_words = word_lists.flatten()
    encoded = flat_words.dictionary_encode()
    indices = Ragged.of_lengths(
        encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
    )
    return DictionaryEncodedWords(
        indices.where(pc.binary_length(flat_words).to_numpy() > 0), encoded.dictionary
    )


def split_short_words(texts: pa.Array, max_chars: int = 64) -> DictionaryEncodedWords:
    """Like `split_words`, but also split words longer than `max_chars` to bound the cost per word."""
    words = split_words(texts)
    if (pc.max(pc.binary_length(words.distinct)).as_py() or 0) <= max_chars:
        return words
    return split_words(
        pc.replace_substring_regex(texts, rf"[^\t-\r ]{{{max_chars}}}", r"\0 ")
    )


def split_before(texts: Ragged, split_mask: np.ndarray) -> pa.LargeListArray:
    """Split UTF-8 texts before each byte flagged in `split_mask`, which must start a character. All bytes are kept."""
    is_boundary = np.append(split_mask, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = Ragged(texts.values, boundaries).to_binary().view(pa.string())
    return pa.LargeListArray.from_arrays(
        np.searchsorted(boundaries, texts.offsets), parts
    )


def to_code_points(strings: pa.Array) -> Ragged:
    joined = Ragged.of_binary(strings).values.tobytes().decode()
    return Ragged.of_lengths(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(strings).to_numpy(),
    )


def pad_with_spaces(words: pa.Array) -> pa.Array:
    """Add a space to both ends of each word to distinguish its first and last letters from interior ones."""
    return pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijection on 64-bit integers in which every output bit depends on all input bits."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits


def hash_ends(strings: pa.Array, bits: int) -> np.ndarray:
    """Compute a fast hash of each string's length and its first and last eight bytes, for hash table lookups."""
    data = Ragged.of_binary(strings)
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    byte_windows = np.ndarray(
        len(data.values) + 9, "<u8", np.pad(data.values, 8), strides=1
    )
    lengths = data.lengths.view(np.uint64)
    hashes = byte_windows[8:][data.offsets[:-1]] << (64 - 8 * np.minimum(lengths, 8))
    long_rows = np.flatnonzero(lengths > 8)
    hashes[long_rows] += (
        byte_windows[data.offsets[long_rows + 1]] * multiplier + lengths[long_rows]
    )
    hashes ^= hashes >> np.uint64(32)
    hashes *= multiplier
    hashes >>= np.uint64(64 - bits)
    return hashes.view(np.int64)


def hash_rows(rows: Ragged) -> np.ndarray:
    """Compute a 64-bit hash of each row of bytes or code points. The hash is stable across processes."""
    return rows.with_values(splitmix64(rows.positions() << 21 | rows.values)).reduce(
        np.add
    )
