"""Find each document's best BM25 match in the corpus, and order documents so that matches stay together.

Queries are cross-joined with all index segments, so the search is exhaustive and its cost is quadratic in the number
of documents. Each task searches a partition of segments for a bundle of queries. A query tracks its best match so far,
which lets score upper bounds prune most documents, and a task emits only the matches it has improved. Partitions are
searched in waves of increasing size, each initialized with the best matches from the previous waves.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    element_at,
    get,
    lit,
    pmod,
    reverse,
    spark_partition_id,
    struct,
    xxhash64,
)

from moderato.llm.batches import slice_by_bytes
from moderato.llm.bm25 import Bm25Shard, CorpusStatistics
from moderato.llm.bm25_segment import Segment
from moderato.llm.frames import group_evenly, materialize_and_clean_up
from moderato.llm.ragged import Ragged
from moderato.scratch import materialize, scratch_folder
from moderato.session import with_settings

_BLOCK_DOCS = 1024
_BLOCK_BYTES = 4 << 20

# A segment is unpacked once per query bundle, so a bundle needs a few thousand queries to amortize that cost.
_BUNDLE_QUERIES = 1 << 17
_SMALL_QUERY_COUNT = 1 << 13

# Approximate number of documents indexed per task, and the posting count at which a task starts a new segment.
_SEGMENT_DOCS = 1 << 14
_SEGMENT_POSTINGS = 1 << 22
_SEGMENTS_PER_RUN = 16
_WAVE_GROWTH = 8

# Spark's off-heap buffers use many times the size of a batch or a compressed page, so each segment is split across
# several rows and tasks read one row at a time.
_POSTINGS_PER_ROW = 3 << 18
_ONE_ROW_PER_PAGE = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_ONE_ROW_PER_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}


def best_matches(
    tokenised: DataFrame, corpus: CorpusStatistics, id_type: np.dtype, query_terms: int
) -> DataFrame:
    """Return one row per `doc_id`, with the `match_id` of the other document whose `ids` score highest for its query.

    Ties go to the smaller id, and `match_id` is null if no other document contains a query term. Rows with a duplicate
    `doc_id` are all searchable, but only the smallest of their queries is run.
    """
    spark = tokenised.sparkSession
    docs = tokenised.select("doc_id", "ids")
    query_type = np.min_scalar_type(len(corpus.docs_with_term))
    n_bundles = _choose_bundle_count(
        corpus.n_docs, spark.sparkContext.defaultParallelism
    )
    dtypes = {"terms": id_type, "weights": np.uint16, "queries": query_type}

    def unpack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _unpack(batches, dtypes):
            queries = Ragged.of_lengths(
                row["queries"], np.full(len(row["seeds"]), query_terms)
            )
            yield pa.record_batch(
                {"doc_id": row["seeds"], "query": queries.to_binary()}
            )

    def pack_bundle(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("query", "ascending")])
        rows = rows.take(np.unique(rows["doc_id"].to_numpy(), return_index=True)[1])
        seeds, match_ids, scores = (
            rows[name].fill_null(0).to_numpy()
            for name in ("doc_id", "match_id", "score")
        )
        # Sort each query's terms for locality: many queries then read the same few rows of a segment's tables at once.
        queries = np.sort(
            Ragged.of_binary(rows["query"], query_type).values.reshape(-1, query_terms)
        ).ravel()
        return pa.table(
            _pack(seeds=seeds, queries=queries, match_ids=match_ids, scores=scores)
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_better_matches(_unpack(batches, dtypes))

    def search_wave(query_state: DataFrame, segments: DataFrame) -> DataFrame:
        bucketed = query_state.withColumn(
            "bundle", pmod(xxhash64("doc_id"), lit(n_bundles)).cast("int")
        )
        bundles = group_evenly(bucketed, "bundle", n_bundles).applyInArrow(
            pack_bundle, "seeds binary, queries binary, match_ids binary, scores binary"
        )
        pairs = segments.crossJoin(
            materialize(bundles, "queries")
            .coalesce(n_bundles)
            .hint("shuffle_replicate_nl")
        )
        with with_settings(spark, _ONE_ROW_PER_BATCH):
            improved = materialize(
                pairs.mapInArrow(search, "doc_id long, match_id long, score long"),
                "better",
            )
        match_id = F.min(struct(-col("score"), "match_id"))["match_id"]
        grouped = query_state.unionByName(improved, allowMissingColumns=True).groupBy(
            "doc_id"
        )
        return grouped.agg(
            F.min("query").alias("query"),
            match_id.alias("match_id"),
            F.max("score").alias("score"),
        )

    def search_all_waves() -> DataFrame:
        queries, waves = _build_index_in_waves(
            docs, corpus, id_type, query_terms, query_type
        )
        query_state = queries.mapInArrow(unpack_queries, "doc_id long, query binary")
        query_state = query_state.withColumns(
            {"match_id": lit(None).cast("long"), "score": lit(0).cast("long")}
        )
        for segments in waves[:-1]:
            query_state = materialize_and_clean_up(
                spark, "wave", partial(search_wave, query_state, segments)
            )
        return search_wave(query_state, waves[-1]).select("doc_id", "match_id")

    return materialize_and_clean_up(spark, "matches", search_all_waves)


def build_match_trees(matches: DataFrame) -> DataFrame:
    """Return each `doc_id` with the `root` of its best-match chain and a sort key, `place`.

    Sorting by `place` gives a pre-order traversal: each document precedes its descendants, with leaf children first.
    If a chain ends in a cycle, the cycle's smallest id is the root. Uses pointer jumping, so each iteration doubles
    the length followed.
    """
    is_unresolved = col("next").isNotNull() & ~array_contains("chain", col("next"))
    chains = matches.select(
        "doc_id", F.array("doc_id").alias("chain"), col("match_id").alias("next")
    )
    while not chains.where(is_unresolved).isEmpty():
        successors = chains.toDF("via", "onward_chain", "onward_next")
        extended = chains.where(is_unresolved).join(
            successors, col("next") == col("via")
        )
        cycle_entry = get(array_intersect("onward_chain", "chain"), 0)
        extended = extended.select(
            "doc_id",
            array_union("chain", "onward_chain"),
            coalesce(cycle_entry, "onward_next"),
        )
        chains = materialize(chains.where(~is_unresolved).union(extended), "chains")

    cycle = F.slice(
        "chain", array_position("chain", col("next")).cast("int"), F.size("chain")
    )
    chains = chains.withColumn(
        "root", coalesce(array_min(cycle), element_at("chain", -1))
    )
    matched = matches.select(
        col("match_id").alias("doc_id"), lit(1).alias("is_match")
    ).distinct()
    chains = chains.join(matched, "doc_id", "left")
    is_leaf = col("is_match").isNull() & (col("doc_id") != col("root"))
    depth = array_position("chain", col("root")).cast("int")
    branch = F.slice(
        reverse(F.slice("chain", 1, depth)), 1, depth - is_leaf.cast("int")
    )
    sort_key = struct(branch.alias("branch"), is_leaf.alias("is_leaf"), "doc_id")
    return chains.select("doc_id", "root", sort_key.alias("place"))


def _choose_bundle_count(n_docs: int, n_cores: int) -> int:
    """Return the smallest multiple of `n_cores` that bounds the bundle size, or fewer bundles for a small corpus."""
    return min(
        n_cores * (n_docs // (n_cores * _BUNDLE_QUERIES) + 1),
        n_docs // min(_SMALL_QUERY_COUNT, _BUNDLE_QUERIES) + 1,
    )


def _find_better_matches(
    pairs: Iterator[dict[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Search (segment, bundle) pairs and emit one row for each query whose best match improved."""
    bundle_states = {}
    for pair in pairs:
        seeds = pair["seeds"]
        segment = Segment(*(pair[name] for name in Segment._fields))
        if seeds[0] not in bundle_states:
            bundle_states[seeds[0]] = *np.array(
                [seeds, pair["match_ids"], pair["scores"]]
            ), np.zeros(len(seeds), bool)
        _, best_ids, best_scores, has_improved = bundle_states[seeds[0]]
        match_ids, scores = segment.best(
            seeds, pair["queries"].reshape(len(seeds), -1), best_scores
        )
        is_better = (scores > best_scores) | (
            (scores == best_scores) & (scores > 0) & (match_ids < best_ids)
        )
        best_ids[is_better], best_scores[is_better], has_improved[is_better] = (
            match_ids[is_better],
            scores[is_better],
            True,
        )
    for seeds, best_ids, scores, has_improved in bundle_states.values():
        yield pa.record_batch(
            {"doc_id": seeds, "match_id": best_ids, "score": scores}
        ).filter(has_improved)


def _build_index_in_waves(
    docs: DataFrame,
    corpus: CorpusStatistics,
    id_type: np.dtype,
    query_terms: int,
    query_type: np.dtype,
) -> tuple[DataFrame, list[DataFrame]]:
    """Write the index, and return its documents' packed `seeds` and `queries` along with one DataFrame per wave.

    Each segment belongs to exactly one wave. A wave draws segments from across the corpus and is coalesced to
    partitions of about `_SEGMENTS_PER_RUN` segments.
    """

    def pack_segment(
        chunks: list[tuple], queries: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        seeds = np.concatenate([doc_ids for doc_ids, _, _ in chunks])
        queries = np.concatenate(queries)
        parts = list(Segment.of(chunks, query_terms).parts(_POSTINGS_PER_ROW))
        for part_no, part in enumerate(parts):
            query_slice = slice(part_no, None, len(parts))
            yield _pack(
                **part._asdict(),
                seeds=seeds[query_slice],
                queries=queries[query_slice].ravel(),
            )

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, queries, n_docs, n_postings = [], [], 0, 0
        for doc_ids, documents in _blocks(batches, id_type):
            shard = Bm25Shard(documents, corpus, query_terms)
            terms, weights = shard.whole_weights()
            chunks.append((doc_ids, terms, weights))
            queries.append(shard.queries().astype(query_type))
            n_docs = n_docs + len(terms)
            n_postings = n_postings + len(terms.values)
            if n_docs >= 2 * _SEGMENT_DOCS or n_postings >= _SEGMENT_POSTINGS:
                yield from pack_segment(chunks, queries)
                chunks, queries, n_docs, n_postings = [], [], 0, 0
        if chunks:
            yield from pack_segment(chunks, queries)

    n_tasks = corpus.n_docs // _SEGMENT_DOCS + 1
    strides = [
        _WAVE_GROWTH**power
        for power in range(round(math.log(n_tasks, _WAVE_GROWTH)), -1, -1)
    ]
    wave = sum((spark_partition_id() % stride != 0).cast("int") for stride in strides)
    schema = ", ".join(
        f"{name} binary" for name in (*Segment._fields, "seeds", "queries")
    )
    segments = (
        docs.coalesce(n_tasks)
        .mapInArrow(pack_segments, schema)
        .withColumn("wave", wave)
    )
    path = f"{scratch_folder(docs.sparkSession, 'index')}/rows"
    segments.write.options(**_ONE_ROW_PER_PAGE).partitionBy("wave").parquet(
        path, compression="none"
    )
    index = docs.sparkSession.read.schema(segments.schema).parquet(path)
    wave_sizes = np.diff([math.ceil(n_tasks / stride) for stride in strides], prepend=0)
    return index.select("seeds", "queries"), [
        index.where(col("wave") == wave_no)
        .select(*Segment._fields)
        .coalesce(math.ceil(size / _SEGMENTS_PER_RUN))
        for wave_no, size in enumerate(wave_sizes)
    ]


def _blocks(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield blocks of documents bounded by row count and byte size, dropping consecutive duplicate rows in each."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_DOCS):
            rows = batch.slice(start, _BLOCK_DOCS)
            differs_from_previous = pc.or_(
                *(pc.not_equal(column[1:], column[:-1]) for column in rows.columns)
            )
            rows = rows.filter(
                pa.concat_arrays([pa.array([True]), differs_from_previous])
            )
            doc_ids = rows["doc_id"].to_numpy().copy()
            for (token_ids,) in slice_by_bytes(rows["ids"], max_bytes=_BLOCK_BYTES):
                yield doc_ids[: len(token_ids)], Ragged.of_binary(token_ids, id_type)
                doc_ids = doc_ids[len(token_ids) :]


def _pack(**arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize arrays into a single-row batch with one binary column per array."""
    return pa.record_batch(
        {
            name: Ragged.of_lengths(array, [len(array)]).to_binary()
            for name, array in arrays.items()
        }
    )


def _unpack(
    batches: Iterator[pa.RecordBatch], dtypes: dict[str, np.dtype]
) -> Iterator[dict[str, np.ndarray]]:
    """Deserialize each packed row into read-only arrays. Columns missing from `dtypes` default to int64."""
    for batch in batches:
        for packed in batch.to_struct_array():
            yield {
                name: np.frombuffer(
                    packed[name].as_buffer(), dtypes.get(name, np.int64)
                )
                for name in packed
            }
