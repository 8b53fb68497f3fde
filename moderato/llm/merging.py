"""Vectorised byte-pair encoding (BPE) that applies merges in rank order to batches of sequences."""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from moderato.llm.ragged import Ragged

_NO_SYMBOL = -1
_MULTIPLE_RULES = -1
_NO_MERGE = 1 << 62
_POSITION_BITS = 32

# Each round is linear in the sequence length and applies one merge. The rare sequence that needs more rounds, such as
# a page of spaces, falls back to a heap-based merge, which gives the same result in subquadratic time.
_ROUNDS = 64

# Sequences of similar length are merged in batches small enough for the working arrays to fit in the CPU cache.
_SYMBOLS_AT_ONCE = 1 << 16


class MergeRules:
    """BPE rules `(left, right, merged, rank)` over symbol ids, applied lowest rank first and leftmost first on ties."""

    def __init__(self, rules: Sequence[tuple[int, int, int, int]]):
        left, right, merged, rank = np.array(sorted(rules), np.int64).reshape(-1, 4).T
        # Rule 0 is a sentinel for pairs that have no rule.
        self._pairs = np.append(np.iinfo(np.int64).min, left << 32 | right)
        self._merged = np.append(_NO_SYMBOL, merged).astype(np.int32)
        # Adding a pair's position gives a single priority key that sorts by rank, then position.
        self._urgency = np.append(_NO_MERGE, rank << _POSITION_BITS)

        self._slot_bits = len(rules).bit_length() + 3
        slots = self._slots(self._pairs)
        self._rule_in_slot = np.zeros(1 << self._slot_bits, np.int32)
        self._rule_in_slot[slots] = np.where(
            np.bincount(slots)[slots] == 1, np.arange(len(slots)), _MULTIPLE_RULES
        )

    def apply(self, sequences: Ragged) -> Ragged:
        """Apply the merge rules to `sequences`, each of which must be non-empty, and return the resulting symbols.

        Each round merges the lowest-ranked pair in every sequence, until no mergeable pairs remain.
        """
        length_bits = np.frexp(sequences.lengths)[1]
        merged = [Ragged.of_rows([], np.int32)]
        row_batches = [np.empty(0, np.int64)]
        for bits in np.flatnonzero(np.bincount(length_bits)):
            bucket_rows = np.flatnonzero(length_bits == bits)
            batch_size = max(_SYMBOLS_AT_ONCE >> bits, 1)
            for rows in np.array_split(bucket_rows, -(-len(bucket_rows) // batch_size)):
                merged.append(self._finish(*self._merge_together(sequences, rows)))
                row_batches.append(rows)
        return Ragged.concatenate(merged).take(
            np.argsort(np.concatenate(row_batches), kind="stable")
        )

    def _merge_together(
        self, sequences: Ragged, rows: np.ndarray
    ) -> tuple[Ragged, np.ndarray]:
        """Run the vectorised merge rounds on `rows`. Return the sequences and a mask of those still mergeable.

        Each sequence is a matrix column, treated as a doubly linked list so that merging never moves a symbol.
        """
        starts = sequences.offsets[rows]
        ends = sequences.offsets[rows + 1]
        # The last matrix row is padding and acts as a sentinel at both ends of each sequence.
        indices = starts + np.arange((ends - starts).max() + 1)[:, None]
        matrix = np.where(
            indices < ends,
            sequences.values.take(indices, mode="clip").astype(np.int32),
            _NO_SYMBOL,
        )
        symbols = matrix.reshape(-1)
        cells = np.arange(matrix.size)
        next_pos = np.roll(cells, -len(rows))
        prev_pos = np.roll(cells, len(rows))
        rule_ids = self._find(symbols, np.roll(symbols, -len(rows)))
        priority = self._urgency.take(rule_ids) + cells
        best = priority.reshape(matrix.shape).min(axis=0)
        for _ in range(min(_ROUNDS, len(matrix))):
            positions = best[best < _NO_MERGE] & ((1 << _POSITION_BITS) - 1)
            if not len(positions):
                break
            before = prev_pos.take(positions)
            removed = next_pos.take(positions)
            after = next_pos.take(removed)
            symbols[positions], symbols[removed] = (
                self._merged.take(rule_ids.take(positions)),
                _NO_SYMBOL,
            )
            next_pos[positions], prev_pos[after], priority[removed] = (
                after,
                positions,
                _NO_MERGE,
            )
            affected = np.concatenate([before, positions, after])
            changed = affected[: -len(positions)]
            neighbours = symbols.take(affected)
            rule_ids[changed] = new_rule_ids = self._find(
                neighbours[: -len(positions)], neighbours[len(positions) :]
            )
            priority[changed] = self._urgency.take(new_rule_ids) + changed
            best = priority.reshape(matrix.shape).min(axis=0)
        padded = Ragged(matrix.T.ravel(), np.arange(len(rows) + 1) * len(matrix))
        return padded.where(padded.values != _NO_SYMBOL), best < _NO_MERGE

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        slots = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        slots >>= np.uint64(64 - self._slot_bits)
        return slots.view(np.int64)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rule id in the hash table, falling back to binary search on collisions."""
        pairs = left.astype(np.int64) << 32 | right
        rule_ids = self._rule_in_slot.take(self._slots(pairs)).astype(np.intp)
        collisions = np.flatnonzero(rule_ids == _MULTIPLE_RULES)
        rule_ids[collisions] = (
            np.searchsorted(self._pairs, pairs.take(collisions), side="right") - 1
        )
        rule_ids *= self._pairs.take(rule_ids) == pairs
        return rule_ids

    def _finish(self, sequences: Ragged, is_mergeable: np.ndarray) -> Ragged:
        if not is_mergeable.any():
            return sequences
        rows = list(sequences)
        for row in np.flatnonzero(is_mergeable):
            rows[row] = _merge_with_heap(rows[row].tolist(), self._by_pair)
        return Ragged.of_rows(rows, np.int32)

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self._pairs.tolist(), zip(self._urgency.tolist(), self._merged.tolist())
            )
        )


def _merge_with_heap(
    symbols: list[int], rules: dict[int, tuple[int, int]]
) -> list[int]:
    end = len(symbols)
    next_pos = list(range(1, end + 2))
    prev_pos = list(range(-1, end))

    def get_rule(position: int) -> tuple[int, int] | None:
        if position < 0 or symbols[position] is None or next_pos[position] == end:
            return None
        return rules.get(symbols[position] << 32 | symbols[next_pos[position]])

    heap = [
        rule[0] + position for position in range(end) if (rule := get_rule(position))
    ]
    heapq.heapify(heap)
    while heap:
        entry = heapq.heappop(heap)
        position = entry & ((1 << _POSITION_BITS) - 1)
        rule = get_rule(position)
        if rule is None or rule[0] + position != entry:
            continue
        removed = next_pos[position]
        symbols[position], symbols[removed] = rule[1], None
        next_pos[position] = next_pos[removed]
        prev_pos[next_pos[position]] = position
        for changed in (prev_pos[position], position):
            if rule := get_rule(changed):
                heapq.heappush(heap, rule[0] + changed)
    return [symbol for symbol in symbols if symbol is not None]
