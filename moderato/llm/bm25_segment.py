"""A size-bounded BM25 index segment for exact batch search without fully scoring every document.

Two upper bounds prune documents that cannot reach a query's best score so far. The first is a block-max bound, which
sums the maximum term weights in a block of documents with similar vocabulary. The second does the same with 8-bit
weights for pools of a few documents: the less promising a block is for a query, the larger the pools.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from moderato.llm.ragged import Ragged

_BLOCK_DOCS = 1024

# Number of adjacent documents (a lane) whose exact scores are computed together.
_LANE_DOCS = 16

# Number of terms summed per 8-bit accumulator when computing bounds. Fewer terms allow finer weight quantization.
_BYTE_TERMS = 8

_QUERIES_AT_ONCE = 2048
_CACHE_BYTES = 1 << 17

# How documents are grouped into blocks and pools affects only search time, never the results.
_MAX_OPEN_POOLS = 0.025
_TRIAL_SAMPLE_STRIDE = 64
_DEFAULT_POOL = 2
_PROFILE_WIDTH = 251
_MAX_CLUSTERS = 8
_KMEANS_ITERATIONS = 6


class Segment(NamedTuple):
    """Documents with their distinct `terms` and quantized `weights`, grouped into blocks delimited by `borders`.

    `peaks` holds an upper bound on each document's score for any query.
    """

    doc_ids: np.ndarray
    peaks: np.ndarray
    offsets: np.ndarray
    borders: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, chunks: Sequence[tuple[np.ndarray, Ragged, Ragged]], query_terms: int
    ) -> "Segment":
        """Build a segment from chunks of documents, each a tuple of ids, terms and weights."""
        doc_ids, terms, weights = zip(*chunks)
        lengths = np.concatenate([chunk.lengths for chunk in terms])
        clusters = _cluster_profiles(
            np.concatenate([_build_term_profiles(chunk) for chunk in terms])
        )
        clusters = [rows[np.argsort(lengths[rows])] for rows in clusters]
        blocks = [
            block
            for rows in clusters
            for block in np.array_split(rows, -(-len(rows) // _BLOCK_DOCS))
        ]
        terms, weights = (
            Ragged.concatenate([rows.take(block) for block in blocks])
            for rows in map(Ragged.concatenate, (terms, weights))
        )
        max_scores = np.concatenate(
            [_sum_top_weights(chunk, query_terms) for _, _, chunk in chunks]
        )[np.concatenate(blocks)]
        doc_ids = np.concatenate(doc_ids)[np.concatenate(blocks)]
        block_offsets = np.cumsum([0, *map(len, blocks)])
        return cls(
            doc_ids,
            max_scores,
            terms.offsets,
            block_offsets,
            terms.values,
            weights.values,
        )

    def parts(self, max_postings: int) -> Iterator["Segment"]:
        """Split into smaller segments at block boundaries. Only a single-block segment can exceed `max_postings`."""
        starts, block = self.offsets[self.borders], 0
        while block < len(starts) - 1:
            end_block = max(
                np.searchsorted(starts, starts[block] + max_postings, side="right") - 1,
                block + 1,
            )
            first = self.borders[block]
            end = self.borders[end_block]
            span = slice(starts[block], starts[end_block])
            offsets = (
                self.offsets[first : end + 1] - starts[block],
                self.borders[block : end_block + 1] - first,
            )
            yield Segment(
                self.doc_ids[first:end],
                self.peaks[first:end],
                *offsets,
                self.terms[span],
                self.weights[span],
            )
            block = end_block

    def best(
        self, seeds: np.ndarray, queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and score of each query's top document, excluding its seed. Ties go to the smallest id.

        The score is 0 if no document reaches the query's entry in `min_scores`.
        """
        n_terms = int(max(queries.max(), self.terms.max())) + 1
        n_blocks = len(self.borders) - 1
        sum_type = np.min_scalar_type(int(self.weights.max()) * queries.shape[1])
        weights_by_term = np.concatenate(self._block_weights(n_terms)).T.astype(
            sum_type, order="C"
        )
        bounds, estimates = np.hsplit(_add_rows(weights_by_term, queries.T), 2)

        # Encode each match as one sort key: the score in the high bits, the id's descending rank in the low bits.
        descending_ids = np.unique(self.doc_ids)[::-1]
        ranks = (
            len(descending_ids)
            - 1
            - np.searchsorted(descending_ids[::-1], self.doc_ids)
        )
        best_keys = np.zeros(len(seeds), np.int64)

        def search_block(
            block: int, active: np.ndarray, thresholds: np.ndarray | None
        ) -> None:
            if len(active):
                for rows, doc_indices, scores in self._scores(
                    block, n_terms, queries.take(active, axis=0), thresholds
                ):
                    match_keys = scores.astype(np.int64) << 32 | ranks[doc_indices]
                    match_keys[self.doc_ids[doc_indices] == seeds[active[rows]]] = 0
                    np.maximum.at(best_keys, active[rows], match_keys)

        # Warm-start queries with a low or missing threshold from the top candidates in their most promising block.
        cold_queries = np.flatnonzero(min_scores <= estimates.max(axis=1) // 2)
        top_blocks = estimates[cold_queries].argmax(axis=1)
        for block in range(n_blocks):
            search_block(block, cold_queries[top_blocks == block], None)
        min_scores = np.maximum(min_scores, 1)
        for block in reversed(range(n_blocks)):
            thresholds = np.maximum(min_scores, best_keys >> 32)
            active = np.flatnonzero(bounds[:, block] >= thresholds)
            score_ratios = np.minimum(
                estimates[active, block] / thresholds[active] * 128, 255
            ).astype(np.uint8)
            active = active[np.argsort(score_ratios, kind="stable")]
            search_block(block, active, thresholds[active].astype(sum_type))
        return descending_ids[best_keys & 0xFFFFFFFF], np.where(
            best_keys >> 32 >= min_scores, best_keys >> 32, 0
        )

    def _block_weights(self, n_terms: int) -> np.ndarray:
        """Return two block-by-term tables: the max weight, and the estimated max among `_DEFAULT_POOL` documents."""
        max_weights, estimated_weights = tables = np.zeros(
            (2, len(self.borders) - 1, n_terms), self.weights.dtype
        )
        for block, (first, end) in enumerate(zip(self.borders, self.borders[1:])):
            span = slice(self.offsets[first], self.offsets[end])
            terms = self.terms[span].astype(np.intp)
            np.maximum.at(max_weights[block], terms, self.weights[span])
            present_terms = np.flatnonzero(max_weights[block])
            miss_probs = (
                1 - np.bincount(terms)[present_terms] / (end - first)
            ) ** _DEFAULT_POOL
            estimated_weights[block, present_terms] = np.ceil(
                max_weights[block, present_terms] * (1 - miss_probs)
            )
        return tables

    def _scores(
        self,
        block: int,
        n_terms: int,
        queries: np.ndarray,
        thresholds: np.ndarray | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query indices, document indices and scores of the matches that reach `thresholds`.

        If `thresholds` is None, only a few top candidates are scored. Runs fastest when the queries are sorted from
        least to most likely to reach their threshold.
        """
        first, end = self.borders[block : block + 2]
        span = slice(self.offsets[first], self.offsets[end])
        lengths = np.diff(self.offsets[first : end + 1])
        terms = self.terms[span].astype(np.intp)
        weights = self.weights[span]
        n_lanes = -((first - end) // _LANE_DOCS)
        is_present = np.bincount(terms, minlength=n_terms) > 0
        term_to_row = np.cumsum(is_present) * is_present
        width = n_lanes * _LANE_DOCS
        flat_indices = (term_to_row * width).take(terms) + np.repeat(
            np.arange(end - first), lengths
        )
        dense = np.zeros(
            (term_to_row.max() + 1, width),
            np.min_scalar_type(self.peaks[first:end].max()),
        )
        dense.reshape(-1)[flat_indices] = weights

        max_scores = np.pad(self.peaks[first:end], (0, width - (end - first)))
        pools = _PooledScoreBounds(
            dense,
            (max_scores // queries.shape[1]).astype(dense.dtype),
            queries.shape[1],
        )
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            term_rows = term_to_row.take(queries[batch].T)
            hits = (
                pools.likeliest(term_rows)
                if thresholds is None
                else pools.reaching(term_rows, thresholds[batch, None])
            )
            hits //= _LANE_DOCS
            hits = hits[np.diff(hits, prepend=-1) > 0]
            for hit_chunk in np.array_split(
                hits, len(hits) // (8 * _QUERIES_AT_ONCE) + 1
            ):
                rows, lanes = np.divmod(hit_chunk, n_lanes)
                scores = _add_rows(
                    dense.reshape(-1, _LANE_DOCS),
                    term_rows.take(rows, axis=1) * n_lanes + lanes,
                )
                matches = np.flatnonzero(
                    scores
                    >= (1 if thresholds is None else thresholds[start + rows, None])
                )
                pairs, positions = np.divmod(matches, _LANE_DOCS)
                yield start + rows[pairs], first + lanes[
                    pairs
                ] * _LANE_DOCS + positions, scores.take(matches)


class _PooledScoreBounds:
    """Score upper bounds computed from a term-by-document matrix of `weights`.

    Adjacent documents are max-pooled in groups of 1 to `_LANE_DOCS`. The bounds are valid for any per-document
    `baselines`, and tight when each baseline is the mean of the document's top weights.
    """

    def __init__(self, weights: np.ndarray, baselines: np.ndarray, query_terms: int):
        self._levels = [(weights, baselines)]
        self._rounded = {}
        self._query_terms = query_terms
        while 1 << len(self._levels) <= _LANE_DOCS:
            self._levels.append(
                tuple(
                    np.maximum(finer[..., ::2], finer[..., 1::2])
                    for finer in self._levels[-1]
                )
            )
        self._level = len(self._levels) - 1

    def likeliest(self, term_rows: np.ndarray) -> np.ndarray:
        """Return the position of each query's highest bound, as a flat index into a query-by-document matrix."""
        bounds = self._bounds(0, term_rows)
        return np.arange(len(bounds)) * bounds.shape[1] + bounds.argmax(axis=1)

    def reaching(self, term_rows: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return flat query-by-document indices within the lanes that may reach `thresholds`.

        A sample of the queries determines whether the pool size needs to be reduced.
        """
        level = self._level
        sample = slice(
            _TRIAL_SAMPLE_STRIDE // 2 % len(thresholds), None, _TRIAL_SAMPLE_STRIDE
        )
        while (
            level
            and np.mean(self._bounds(level, term_rows[:, sample]) >= thresholds[sample])
            > _MAX_OPEN_POOLS
        ):
            level -= 1
        self._level, pools_per_group = level, min(_LANE_DOCS >> level, 8)
        is_candidate = (self._bounds(level, term_rows) >= thresholds).view(
            f"u{pools_per_group}"
        ) != 0
        return np.flatnonzero(is_candidate) * (pools_per_group << level)

    def _bounds(self, level: int, term_rows: np.ndarray) -> np.ndarray:
        if level not in self._rounded:
            self._rounded[level] = self._round_up(*self._levels[level])
        table, scales = self._rounded[level]
        bounds = np.empty((term_rows.shape[1], len(scales)), scales.dtype)
        for chunk in _cache_sized_slices(len(bounds), table[0].nbytes):
            chunk_bounds = bounds[chunk]
            chunk_bounds[:] = _add_rows(table, term_rows[:_BYTE_TERMS, chunk])
            for start in range(_BYTE_TERMS, len(term_rows), _BYTE_TERMS):
                chunk_bounds += _add_rows(
                    table, term_rows[start : start + _BYTE_TERMS, chunk]
                )
            chunk_bounds *= scales
        return bounds

    def _round_up(
        self, weights: np.ndarray, baselines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Quantize weights to uint8, rounding up, with a per-pool scale large enough that no sum overflows."""
        chunks = _cache_sized_slices(len(weights), weights[0].nbytes)
        table = np.empty(weights.shape, np.uint8)
        excess = sum(
            (np.maximum(weights[chunk], baselines) - baselines).sum(
                axis=0, dtype=np.uint32
            )
            for chunk in chunks
        )
        scales = (_BYTE_TERMS * baselines.astype(np.int64) + excess) // (
            255 - _BYTE_TERMS
        ) + 1
        for chunk in chunks:
            scaled_weights = weights[chunk].astype(np.float32)
            scaled_weights /= scales.astype(np.float32)
            table[chunk] = np.ceil(scaled_weights, out=scaled_weights)
        return table, scales.astype(
            np.min_scalar_type(
                -(-self._query_terms // _BYTE_TERMS) * 255 * scales.max()
            )
        )


def _cache_sized_slices(n_rows: int, row_bytes: int) -> list[slice]:
    """Return row slices small enough to fit in the CPU cache."""
    chunk_size = _CACHE_BYTES // row_bytes + 1
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]


def _add_rows(table: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sum the rows of `table` indexed by each column of `choices`, in chunks that fit in the CPU cache."""
    if choices.size * table[0].nbytes <= 4 * _CACHE_BYTES:
        return table.take(choices, axis=0).sum(axis=0, dtype=table.dtype)
    sums = table.take(choices[0], axis=0)
    chunk_size = _CACHE_BYTES // table[0].nbytes + 1
    for start in range(0, len(sums), chunk_size):
        chunk_sums = sums[start : start + chunk_size]
        for rows in choices[1:, start : start + chunk_size]:
            chunk_sums += table.take(rows, axis=0)
    return sums


def _sum_top_weights(weights: Ragged, query_terms: int) -> np.ndarray:
    """Sum each document's top `query_terms` weights."""
    top_weights = weights.sorted().where(weights.remaining() <= query_terms)
    return top_weights.with_values(top_weights.values.astype(np.int64)).reduce(np.add)


def _build_term_profiles(terms: Ragged) -> np.ndarray:
    """Feature-hash each document's terms into a short L2-normalized vector."""
    flat_indices = terms.row_numbers() * _PROFILE_WIDTH + terms.values % _PROFILE_WIDTH
    signs = 1.0 - 2.0 * (terms.values & 1)
    profiles = (
        np.bincount(flat_indices, signs, len(terms) * _PROFILE_WIDTH)
        .reshape(len(terms), -1)
        .astype(np.float32)
    )
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)


def _cluster_profiles(profiles: np.ndarray) -> list[np.ndarray]:
    """Run a few iterations of spherical k-means and return the row indices of each cluster."""
    n_clusters = min(len(profiles) // _BLOCK_DOCS + 1, _MAX_CLUSTERS)
    centroids = profiles[np.linspace(0, len(profiles) - 1, n_clusters).astype(int)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = (profiles @ centroids.T).argmax(axis=1)
        centroids = (labels == np.arange(n_clusters)[:, None]).astype(
            np.float32
        ) @ profiles
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
    return [np.flatnonzero(labels == cluster) for cluster in np.unique(labels)]
