"""Word shingle sets and their prefixes, ordered by ascending corpus frequency.

A corpus has about as many shingles as words, and most occur once, so they are not shuffled as individual rows.
Documents are hash-partitioned into blocks, and each block sends its distinct shingles as packed arrays to the buckets
that count them. Only shingles that occur at least twice are returned. A block sends each shingle once, however frequent
it is.
"""

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from moderato.llm.batches import (
    make_batch_udf,
    hash_rows,
    record,
    splitmix64,
    split_words,
)
from moderato.llm.frames import group_evenly
from moderato.llm.ragged import Ragged

_MESSAGES_SCHEMA = "recipient int, sender long, tokens binary, counts binary"
_PREFIXES_SCHEMA = "doc_id long, n_shingles long, n_private long, prefix array<long>, parities array<long>, digest binary, text string"

# Size of a set's parity bitmap in 64-bit words. A bit is set if an odd number of shingles hash to it.
PARITY_WORDS = 16

# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 64


def compute_prefixes(
    texts: DataFrame, shingle_size: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles` and the prefix join inputs for a similarity of `threshold_pct`.

    Two similar sets share a shingle among the rarest `n - ceil(n * threshold_pct / 100) + 1` of each. The first
    `n_private` of these are unique to the document, and `prefix` lists the rest as tokens. If all are unique, the
    document cannot match any other, and `prefix`, `parities`, `text` and the `digest` of its words are null. A token
    collision between two shingles only adds a false positive candidate.
    """
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def compute_tokens(block: pa.Table) -> Ragged:
        """Hash each shingle to a bucket id followed by 32 bits, so the token space grows with the corpus."""
        hashes = _hash_shingle_sets(block["text"].combine_chunks(), shingle_size)
        return hashes.with_values(
            (hashes.values % np.uint64(n_blocks << 32)).astype(np.int64)
        )

    def count_block_tokens(block: pa.Table) -> pa.Table:
        tokens, counts = np.unique(
            compute_tokens(_deduplicate_by_id(block)).values, return_counts=True
        )
        return _pack_messages(tokens >> 32, block["block"][0].as_py(), tokens, counts)

    def build_block_prefixes(block: pa.Table, parcels: pa.Table) -> pa.Table:
        block = _deduplicate_by_id(block)
        tokens = compute_tokens(block)
        buckets, shared_tokens, counts = _unpack_messages(parcels)
        frequencies = np.append(counts, 1)[
            pd.Index(buckets << 32 | shared_tokens).get_indexer(tokens.values)
        ]
        return _build_prefix_rows(
            block, tokens, tokens.with_values(frequencies), threshold_pct
        )

    with_block_id = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")
    )
    blocks = group_evenly(with_block_id, "block", n_blocks)
    buckets = group_evenly(
        blocks.applyInArrow(count_block_tokens, _MESSAGES_SCHEMA), "recipient", n_blocks
    )
    totals = group_evenly(
        buckets.applyInArrow(_count_token_frequencies, _MESSAGES_SCHEMA),
        "recipient",
        n_blocks,
    )
    return blocks.cogroup(totals).applyInArrow(build_block_prefixes, _PREFIXES_SCHEMA)


def shingle_overlap(left_text: Column, right_text: Column, shingle_size: int) -> Column:
    """Return the exact shingle intersection (`n_common`) and union (`n_either`) sizes, comparing words, not hashes."""

    def compute_overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        words = split_words(pc.ascii_lower(encoded.dictionary))
        word_ids = words.spread(np.arange(1, len(words.distinct) + 1))
        sets = _build_shingle_sets(
            word_ids, shingle_size, lambda acc, word: pd.factorize(acc << 32 | word)[0]
        )
        left, right = encoded.indices.to_numpy().reshape(2, -1)
        n_common = [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in zip(left, right)
        ]
        n_common = np.array(n_common, np.int64)
        return record(
            n_common=n_common,
            n_either=sets.lengths[left] + sets.lengths[right] - n_common,
        )

    return make_batch_udf(compute_overlap, "n_common long, n_either long")(
        left_text, right_text
    )


def _hash_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    words = split_words(pc.ascii_lower(texts))
    hashes = words.spread(hash_rows(Ragged.of_binary(words.distinct)))
    return _build_shingle_sets(
        hashes, shingle_size, lambda acc, word: splitmix64(acc) + word
    )


def _build_shingle_sets(
    words: Ragged,
    shingle_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Ragged:
    """Build shingle ids one word at a time. A text shorter than `shingle_size` is zero-padded to yield one shingle."""
    shingle_ids = words.values
    remaining = words.remaining()
    for step in range(1, shingle_size):
        next_words = np.roll(words.values, -step)
        next_words[remaining <= step] = 0
        shingle_ids = combine(shingle_ids, next_words)
    return (
        words.with_values(shingle_ids)
        .where((remaining >= shingle_size) | (words.positions() == 0))
        .tally()[0]
    )


def _deduplicate_by_id(block: pa.Table) -> pa.Table:
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_block.take(
        np.unique(sorted_block["doc_id"].to_numpy(), return_index=True)[1]
    )


def _count_token_frequencies(parcels: pa.Table) -> pa.Table:
    """Return messages for each block with the corpus frequencies of its tokens that occur more than once."""
    blocks, tokens, counts = _unpack_messages(parcels)
    codes = pd.factorize(tokens)[0]
    totals = np.bincount(codes, counts)[codes]
    is_shared = totals > 1
    return _pack_messages(
        blocks[is_shared],
        parcels["recipient"][0].as_py(),
        tokens[is_shared],
        totals[is_shared],
    )


def _pack_messages(
    recipients: np.ndarray, sender: int, tokens: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one message per run of equal `recipients`, keeping the low 32 bits of each token."""
    starts = np.flatnonzero(np.diff(recipients, prepend=-1))
    offsets = np.append(starts, len(recipients))
    return pa.table(
        {
            "recipient": recipients[starts].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int64),
            "tokens": Ragged(tokens.astype(np.uint32), offsets).to_binary(),
            "counts": Ragged(counts.astype(np.float32), offsets).to_binary(),
        }
    )


def _unpack_messages(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = Ragged.of_binary(parcels["tokens"], np.uint32)
    senders = np.repeat(parcels["sender"].to_numpy(), tokens.lengths)
    return (
        senders,
        tokens.values,
        Ragged.of_binary(parcels["counts"], np.float32).values,
    )


def _build_prefix_rows(
    block: pa.Table, tokens: Ragged, frequencies: Ragged, threshold_pct: int
) -> pa.Table:
    sizes = tokens.lengths
    n_private = frequencies.where(frequencies.values == 1).lengths
    prefix_lengths = (
        np.minimum(sizes - (sizes * threshold_pct + 99) // 100 + 1, sizes) - n_private
    )
    prefixes, parities, digests, texts = ([None] * len(sizes) for _ in range(4))
    for row in np.flatnonzero(prefix_lengths > 0):
        frequency_order = np.lexsort((tokens[row], frequencies[row]))
        prefixes[row] = tokens[row][
            frequency_order[n_private[row] :][: prefix_lengths[row]]
        ]
        counts_per_bit = np.bincount(
            tokens[row] % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
        )
        parities[row] = np.packbits(counts_per_bit % 2).view(np.int64)
        texts[row] = b" ".join(block["text"][row].as_py().encode().lower().split())
        digests[row] = hashlib.sha256(texts[row]).digest()
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "n_private": n_private,
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "parities": pa.array(parities, pa.list_(pa.int64())),
            "digest": pa.array(digests, pa.binary()),
            "text": pa.array(texts, pa.string()),
        }
    )
