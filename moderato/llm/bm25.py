"""One shard of a BM25 inverted index over token ids, weighted using corpus-wide statistics."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from moderato.llm.ragged import Ragged

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalization.
_K1 = 1.2
_B = 0.75

# Batch scoring quantizes weights relative to the largest possible weight, so that a sum of 32 terms fits in 16 bits.
_QUANTIZATION_LEVELS = 2047


class CorpusStatistics(NamedTuple):
    n_docs: int
    n_tokens: int
    docs_with_term: np.ndarray

    def idf(self) -> np.ndarray:
        return np.log1p(
            (self.n_docs - self.docs_with_term + 0.5) / (self.docs_with_term + 0.5)
        )


class Bm25Shard:
    """Indexes every term in `documents`. A document's query consists of its top `query_terms` terms by weight."""

    def __init__(self, documents: Ragged, corpus: CorpusStatistics, query_terms: int):
        self._terms, term_freqs = documents.tally()
        self._corpus = corpus
        self._query_terms = query_terms
        relative_lengths = documents.lengths * (corpus.n_docs / corpus.n_tokens)
        length_norms = _K1 * (1 - _B + _B * relative_lengths)
        weights = corpus.idf().take(self._terms.values) * term_freqs * (_K1 + 1)
        weights /= term_freqs + np.repeat(length_norms, self._terms.lengths)
        self._weights = self._terms.with_values(weights)

    def scores(self, seed: int) -> np.ndarray:
        """Return each document's BM25 score for the query of the document at index `seed`."""
        offsets, doc_indices, weights = self._inverted
        query = self._query(seed).astype(np.int64)
        posting_slices = list(
            map(slice, offsets[query].tolist(), offsets[1:][query].tolist())
        )
        hits = (
            _concat_slices(postings, posting_slices)
            for postings in (doc_indices, weights)
        )
        return np.bincount(*hits, len(self._terms))

    def queries(self) -> np.ndarray:
        """Return one query row per document, padding short queries with the first out-of-vocabulary id."""
        queries = np.full(
            (len(self._terms), self._query_terms), len(self._corpus.docs_with_term)
        )
        for seed, row in enumerate(queries):
            query = self._query(seed)
            row[: len(query)] = query
        return queries

    def whole_weights(self) -> tuple[Ragged, Ragged]:
        """Return each document's distinct terms and their weights, quantized on a scale shared by all shards."""
        scale = (
            self._corpus.idf()[self._corpus.docs_with_term > 0].max()
            * (_K1 + 1)
            / _QUANTIZATION_LEVELS
        )
        quantized = np.maximum(np.rint(self._weights.values / scale), 1)
        return self._terms, self._terms.with_values(quantized.astype(np.uint16))

    @cached_property
    def _inverted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The inverted index: each term's posting list offset, and each posting's document index and weight."""
        term_order = np.argsort(self._terms.values, kind="stable")
        posting_counts = np.bincount(
            self._terms.values, minlength=len(self._corpus.docs_with_term)
        )
        offsets = np.append(0, np.cumsum(posting_counts))
        return (
            offsets,
            self._terms.row_numbers()[term_order],
            self._weights.values[term_order],
        )

    def _query(self, seed: int) -> np.ndarray:
        query = self._terms[seed]
        if len(query) > self._query_terms:
            query = query[
                self._weights[seed].argpartition(-self._query_terms)[
                    -self._query_terms :
                ]
            ]
        return query


def _concat_slices(values: np.ndarray, slices: list[slice]) -> np.ndarray:
    """Concatenate slices of an array. Many short slices are faster to join as bytes than as arrays."""
    view = memoryview(values)
    return np.frombuffer(
        bytearray().join([view[span] for span in slices]), values.dtype
    )
