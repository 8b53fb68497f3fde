"""Pack documents into training sequences, grouping lexically similar documents in the same context window.

Documents are tokenised once, and each one's best BM25 match is found across the whole corpus. These matches are used to
assign documents to shards of bounded size. Within a shard, each window is filled with the unused neighbours of a seed
document in descending BM25 score order. The document that overflows a window becomes the seed for the next one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from moderato.llm.batches import SLICE_BYTES, slice_by_bytes, splitmix64
from moderato.llm.best_matches import best_matches, build_match_trees
from moderato.llm.bm25 import Bm25Shard, CorpusStatistics
from moderato.llm.frames import select_valid_documents, group_evenly
from moderato.llm.ragged import Ragged
from moderato.llm.vocabularies import CachingVocabulary, Vocabulary
from moderato.scratch import materialize
from moderato.session import with_settings

_TOKENISED_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "ids": "binary",
        "doc_tokens": "int64",
        "topic": "int32",
        "term": "int64",
        "docs": "int64",
    }
)
_PIECES_SCHEMA = "doc_id long, copy_no long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Broadcast shard assignments for up to this many documents to avoid a shuffle of all token ids.
_MAX_BROADCAST_DOCS = 1_000_000

# Tasks process one slice at a time, so larger Arrow batches would only use more JVM and Python memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}

# With larger slices, the working arrays would be released to the OS after each slice and paged in again for the next.
_TEXT_SLICE_BYTES = 1 << 20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    end_id: int = 0,
    shard_tokens: int = 1 << 20,
    query_terms: int = 32,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into pieces that fill sequences of `window` tokens.

    A piece has its document's `doc_id` and `doc_tokens`, its `start` and `length` in that document, its `sequence_id`
    and `offset` in that sequence, and its token `ids` as little-endian 32-bit integers. Every token belongs to exactly
    one piece, and only a shard's last sequence may be partial. Sequence ids are unique but not consecutive, and the
    output is deterministic.

    Null or empty text produces only `end_id`, and long text spans as many sequences as needed. Score ties go to the
    smaller `doc_id`. Rows with a duplicate `doc_id` are packed separately and numbered from 0 in `copy_no`.

    A document is in the same shard as its best match unless a shard boundary separates them. Lower-ranked neighbours
    may be in other shards. The match search is quadratic in the number of documents.
    """
    n_terms = max(vocabulary.size, end_id + 1)
    id_type = np.dtype("<u2" if n_terms <= 1 << 16 else "<u4")
    with with_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        tokenised, corpus_stats = _tokenise(
            select_valid_documents(docs), vocabulary, end_id, n_terms, id_type
        )
        matches = (
            best_matches(tokenised, corpus_stats, id_type, query_terms)
            if corpus_stats.n_tokens > shard_tokens
            else None
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        doc_ids = shard["doc_id"].to_numpy()
        documents = Ragged.of_binary(shard["ids"], id_type)
        copy_numbers = np.arange(len(doc_ids)) - np.searchsorted(doc_ids, doc_ids)
        first_sequence_id = shard["shard"][0].as_py() << 32
        pieces = []
        # Duplicates would be each other's nearest neighbours, so pack each copy in a separate pass.
        for copy_no in range(copy_numbers.max() + 1):
            rows = np.flatnonzero(copy_numbers == copy_no)
            pass_docs = documents.take(rows)
            order = _compute_packing_order(
                Bm25Shard(pass_docs, corpus_stats, query_terms),
                pass_docs.lengths,
                window,
            )
            pieces.append(
                _split_into_pieces(
                    doc_ids[rows][order],
                    copy_no,
                    pass_docs.take(order),
                    window,
                    first_sequence_id,
                )
            )
            first_sequence_id = pieces[-1]["sequence_id"][-1].as_py() + 1
        return pa.concat_tables(pieces)

    if matches is None:
        sharded = tokenised.select("doc_id", "ids", lit(0).alias("shard"))
    else:
        assignments = _assign_shards(tokenised, matches, shard_tokens)
        assignments = (
            broadcast(assignments)
            if corpus_stats.n_docs <= _MAX_BROADCAST_DOCS
            else assignments
        )
        sharded = tokenised.select("doc_id", "ids").join(assignments, "doc_id")
    return group_evenly(
        sharded, "shard", corpus_stats.n_tokens // shard_tokens + 1
    ).applyInArrow(pack_shard, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return `sequence_id`, `n_tokens` and concatenated `ids`, padded to `window` unless `n_tokens` is a power of 2."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded = rpad(col("ids"), 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def _tokenise(
    texts: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    n_terms: int,
    id_type: np.dtype,
) -> tuple[DataFrame, CorpusStatistics]:
    """Materialize each document's token `ids` and `topic`, a MinHash that similar documents are likely to share.

    Corpus statistics are collected in the same pass: each task ends by emitting a document frequency row per term seen.
    """
    id_permutation = np.argsort(splitmix64(np.arange(vocabulary.size))).astype(np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caching_vocabulary = CachingVocabulary(vocabulary)
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for (text_slice,) in slice_by_bytes(
                batch["text"], max_bytes=_TEXT_SLICE_BYTES
            ):
                ids = caching_vocabulary.encode(text_slice)
                min_hashes = ids.with_values(id_permutation.take(ids.values)).reduce(
                    np.minimum
                )
                terminated = Ragged.of_lengths(
                    np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
                )
                counts += np.bincount(terminated.tally()[0].values, minlength=n_terms)
                id_bytes = terminated.with_values(
                    terminated.values.astype(id_type)
                ).to_binary()
                yield _build_tokenised_batch(
                    doc_id=doc_ids[: len(ids)],
                    ids=id_bytes,
                    doc_tokens=terminated.lengths,
                    topic=min_hashes,
                )
                doc_ids = doc_ids[len(ids) :]
        yield _build_tokenised_batch(
            term=np.flatnonzero(counts), docs=counts[counts > 0]
        )

    encoded = materialize(
        texts.mapInArrow(encode, from_arrow_schema(_TOKENISED_SCHEMA)), "tokens"
    )
    term_stats = (
        encoded.where(col("term").isNotNull())
        .groupBy("term")
        .agg(F.sum("docs").alias("docs"))
        .toArrow()
    )
    doc_frequencies = np.zeros(n_terms, np.int64)
    doc_frequencies[term_stats["term"].to_numpy()] = term_stats["docs"].to_numpy()
    tokenised = encoded.where(col("doc_id").isNotNull()).drop("term", "docs")
    n_docs, n_tokens = tokenised.agg(count("*"), F.sum("doc_tokens")).first()
    return tokenised, CorpusStatistics(n_docs, n_tokens or 0, doc_frequencies)


def _build_tokenised_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a batch of document rows or term rows, filling the missing columns with nulls."""
    nulls = pa.nulls(max(map(len, columns.values())))
    return pa.record_batch(
        [columns.get(name, nulls) for name in _TOKENISED_SCHEMA.names],
        schema=_TOKENISED_SCHEMA,
    )


def _assign_shards(
    tokenised: DataFrame, matches: DataFrame, shard_tokens: int
) -> DataFrame:
    """Order the best-match trees by their root's `topic`, and assign shards by cumulative token count.

    A large tree can span many shards. Running totals are computed per range partition, so no task reads all documents.
    """
    sizes = tokenised.groupBy("doc_id").agg(
        F.sum("doc_tokens").alias("tokens"), F.min("topic").alias("topic")
    )
    nodes = build_match_trees(matches).join(sizes.drop("topic"), "doc_id")
    nodes = materialize(
        nodes.join(sizes.select((col("doc_id") + 0).alias("root"), "topic"), "root"),
        "trees",
    )
    nodes = materialize(
        nodes.repartitionByRange("topic", "place").withColumn(
            "range", spark_partition_id()
        ),
        "line",
    )
    ranges = nodes.groupBy("range").agg(F.sum("tokens").alias("tokens"))
    ranges = ranges.select(
        "range",
        (F.sum("tokens").over(Window.orderBy("range")) - col("tokens")).alias("before"),
    )
    local_offset = F.sum("tokens").over(
        Window.partitionBy("range").orderBy("topic", "place")
    ) - col("tokens")
    shard = (
        floor((col("before") + local_offset) / shard_tokens).cast("int").alias("shard")
    )
    return nodes.join(broadcast(ranges), "range").select("doc_id", shard)


def _compute_packing_order(
    index: Bm25Shard, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return the order in which to pack the indexed documents into windows."""
    used = np.zeros(len(lengths), bool)
    order = []
    scores = np.zeros(len(lengths))
    window_offset = 0
    for _ in lengths:
        best_doc = int(scores.argmax())
        order.append(best_doc)
        used[best_doc] = True
        is_seed = window_offset == 0 or window_offset + lengths[best_doc] > window
        window_offset = (window_offset + lengths[best_doc]) % window
        if is_seed:
            scores = index.scores(best_doc)
        scores[used] = -1.0
    return np.array(order)


def _split_into_pieces(
    doc_ids: np.ndarray,
    copy_no: int,
    documents: Ragged,
    window: int,
    first_sequence_id: int,
) -> pa.Table:
    """Split the concatenated documents at every document and window boundary."""
    boundaries = np.union1d(
        documents.offsets, np.arange(0, len(documents.values), window)
    )
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(documents.offsets, starts, side="right") - 1
    return pa.table(
        {
            "doc_id": doc_ids[doc_indices],
            "copy_no": np.full(len(starts), copy_no, np.int64),
            "start": starts - documents.offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": documents.lengths[doc_indices],
            "sequence_id": first_sequence_id + starts // window,
            "offset": starts % window,
            "ids": Ragged(documents.values.astype("<u4"), boundaries).to_binary(),
        }
    )
