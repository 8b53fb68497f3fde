"""Tests for ragged arrays and word splitting, using plain Python lists as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moderato.llm.batches import slice_by_bytes, split_short_words, split_words
from moderato.llm.ragged import Ragged
from tests.llm.support import words_of

DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)
TEXTS = st.lists(st.text("aé😀 \t\n\x0b\x0c\r\x1c\xa0\x00", max_size=30), max_size=8)


def as_lists(ragged: Ragged) -> list[list]:
    return [row.tolist() for row in ragged]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6))
def test_ragged_operations_match_python_lists(lists):
    ragged = Ragged.of_rows(lists, np.int32)
    distinct, counts = ragged.tally()
    value_counts = zip(as_lists(distinct), as_lists(distinct.with_values(counts)))
    assert [dict(zip(*pair)) for pair in value_counts] == list(map(Counter, lists))
    assert ragged.reduce(np.maximum, -1).tolist() == [
        max(row, default=-1) for row in lists
    ]
    assert as_lists(ragged.where(ragged.remaining() > 1)) == [row[:-1] for row in lists]
    assert as_lists(ragged.take(np.arange(len(ragged))[::-1])) == lists[::-1]
    assert as_lists(Ragged.of_binary(ragged.to_binary()[1:], np.int32)) == lists[1:]


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_splits_on_ascii_whitespace_and_chunks_long_words_losslessly(texts):
    def decode_words(words) -> list[list[str]]:
        return [words.distinct.take(word_ids).to_pylist() for word_ids in words.numbers]

    batch = pa.array(texts, pa.string())
    expected = list(map(words_of, texts))
    assert decode_words(split_words(batch)) == expected
    expected_chunks = [
        [word[n : n + 3] for word in words for n in range(0, len(word), 3)]
        for words in expected
    ]
    assert decode_words(split_short_words(batch, 3)) == expected_chunks


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_slices_preserve_rows_and_exceed_max_bytes_by_at_most_one_row(texts):
    slices = [
        part.to_pylist()
        for (part,) in slice_by_bytes(pa.array(texts, pa.string()), max_bytes=20)
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(part[:-1]).encode()) < 20 for part in slices)
