"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002) and an SVM built on it.

Similarity is based on shared subsequences, each down-weighted by the number of characters it skips. This makes the
kernel robust to inserted, repeated or deleted characters.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from moderato.llm.batches import pad_with_spaces, slice_by_bytes, to_code_points
from moderato.llm.linear import minimise
from moderato.llm.ragged import Ragged

# Each character expands to about twenty subsequences, so process words in small slices.
_SLICE_BYTES = 16 << 10

# Each subsequence is packed into one integer sort key: word row index, character hash, skip count.
_HASH_BITS, _SKIP_BITS = 40, 3


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given `lengths` with up to `max_skips` skips, each weighted by `decay`.

    Both word boundaries count as characters. The kernel is normalised so that k(word, word) = 1.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_skips: int = 2
    decay: float = 0.7

    def features(self, words: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the hashes of each word's distinct subsequences and their L2-normalised weights."""
        chars = to_code_points(pad_with_spaces(words))
        rows = chars.row_numbers() << (_HASH_BITS + _SKIP_BITS)
        remaining = chars.remaining()
        max_span = max(self.lengths) + self.max_skips
        shifted_chars = [
            np.roll(chars.values, -step).astype(np.uint64) for step in range(max_span)
        ]
        entries = []
        for steps in self._patterns():
            hashes = np.zeros(len(rows), np.uint64)
            for step in steps:
                hashes += shifted_chars[step]
                hashes *= np.uint64(0x9E3779B97F4A7C15)
            packed = (hashes >> np.uint64(64 - _HASH_BITS)).view(
                np.int64
            ) << _SKIP_BITS | (steps[-1] + 1 - len(steps))
            entries.append((rows | packed)[remaining > steps[-1]])
        entries = np.concatenate(entries)
        entries.sort()

        keys = entries >> _SKIP_BITS
        is_first = np.diff(keys, prepend=-1) != 0
        decay_factors = self.decay ** np.arange(1 << _SKIP_BITS)
        weights = np.bincount(
            np.cumsum(is_first) - 1, decay_factors[entries & ((1 << _SKIP_BITS) - 1)]
        )
        keys = keys[is_first]
        hashes = Ragged(
            keys & ((1 << _HASH_BITS) - 1),
            np.searchsorted(keys, np.arange(len(words) + 1) << _HASH_BITS),
        )
        return hashes, weights / np.repeat(
            np.sqrt(hashes.with_values(weights**2).reduce(np.add)), hashes.lengths
        )

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix using an inverted index of landmark subsequences."""
        landmark_hashes, landmark_weights = self.features(landmarks)
        codes, unique_hashes = pd.factorize(landmark_hashes.values)
        inverted_index = Ragged.of_lengths(
            np.argsort(codes, kind="stable"), np.bincount(codes)
        )
        lookup = pd.Index(unique_hashes)
        landmark_ids = landmark_hashes.row_numbers()
        blocks = []
        for (chunk,) in slice_by_bytes(words, max_bytes=_SLICE_BYTES // 4):
            hashes, weights = self.features(chunk)
            idx = lookup.get_indexer(hashes.values)
            hits = inverted_index.take(idx[idx >= 0])
            cells = (
                np.repeat(hashes.row_numbers()[idx >= 0], hits.lengths) * len(landmarks)
                + landmark_ids[hits.values]
            )
            products = (
                np.repeat(weights[idx >= 0], hits.lengths)
                * landmark_weights[hits.values]
            )
            blocks.append(
                np.bincount(cells, products, len(chunk) * len(landmarks)).astype(
                    np.float32
                )
            )
        return np.concatenate(blocks).reshape(len(words), len(landmarks))

    def _patterns(self) -> list[tuple[int, ...]]:
        """Return each subsequence pattern as character offsets from its first character."""
        return [
            (0, *offsets)
            for length in self.lengths
            for offsets in itertools.combinations(
                range(1, length + self.max_skips), length - 1
            )
        ]


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM whose decision function is a weighted sum of kernel values against `landmarks`, plus `bias`.

    The sum is precomputed as one weight per subsequence, so scoring cost is independent of the number of landmarks.
    """

    kernel: SubsequenceKernel
    landmarks: pa.Array
    subsequences: pd.Index
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        words: pa.Array,
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: pa.Array,
    ) -> "KernelMachine":
        """Minimise the squared hinge loss, weighted by per-word `costs`, on the landmarks' Nyström features."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        is_significant = eigenvalues > 1e-4
        whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )
        features = kernel.matrix(words, landmarks) @ whitening

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            coef, bias = params[:-1], params[-1]
            slack = np.maximum(
                0, 1 - labels * (features @ coef.astype(np.float32) + bias)
            )
            margin_gradient = -2 * costs * labels * slack
            gradient = np.append(
                margin_gradient.astype(np.float32) @ features + coef,
                margin_gradient.sum(),
            )
            return costs @ slack**2 + coef @ coef / 2, gradient

        params = minimise(objective, np.zeros(features.shape[1] + 1), 1e-5)
        hashes, weights = kernel.features(landmarks)
        codes, unique_hashes = pd.factorize(hashes.values)
        subsequence_weights = np.bincount(
            codes, weights * (whitening @ params[:-1])[hashes.row_numbers()]
        )
        return cls(
            kernel,
            landmarks,
            pd.Index(unique_hashes),
            subsequence_weights,
            float(params[-1]),
        )

    def margins(self, words: pa.Array) -> np.ndarray:
        subsequence_weights = np.append(self.weights, 0.0)
        sums = []
        for (chunk,) in slice_by_bytes(words, max_bytes=_SLICE_BYTES):
            hashes, weights = self.kernel.features(chunk)
            products = (
                weights
                * subsequence_weights[self.subsequences.get_indexer(hashes.values)]
            )
            sums.append(hashes.with_values(products).reduce(np.add))
        return np.concatenate(sums) + self.bias
