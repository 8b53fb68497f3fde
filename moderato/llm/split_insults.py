"""Rejoin insults that were split in two to evade a filter.

Scoring every pair of adjacent words would multiply the kernel's cost and produce false positives that span two benign
words. A pair is therefore merged only if it spells a known insult and at least one fragment is not a word on its own.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from moderato.llm.batches import DictionaryEncodedWords

# Single-letter fragments are skipped because the kernel still matches a word with one letter missing.
_MIN_FRAGMENT_LENGTH = 2


class SplitInsults:
    """Index of the distinct fragment `pairs` to merge into single words."""

    def __init__(self, pairs: Sequence[tuple[str, str]] = ()):
        fragments = pa.array(
            [fragment for pair in pairs for fragment in pair], pa.string()
        ).dictionary_encode()
        left, right = fragments.indices.to_numpy().astype(np.int64).reshape(-1, 2).T
        self._halves = fragments.dictionary
        self._pairs = pd.Index(left << 32 | right)
        self._insults = pa.array(["".join(pair) for pair in pairs], pa.string())

    @classmethod
    def fit(cls, insults: Sequence[str], clean_words: DataFrame) -> "SplitInsults":
        """Index the two-way splits of `insults`, except those whose fragments both occur in `clean_words.word`."""
        pairs = [
            (insult[:split_index], insult[split_index:])
            for insult in sorted(set(insults))
            for split_index in range(
                _MIN_FRAGMENT_LENGTH, len(insult) - _MIN_FRAGMENT_LENGTH + 1
            )
        ]
        fragments = clean_words.sparkSession.createDataFrame(
            pa.table({"word": cls(pairs)._halves})
        )
        matched = (
            clean_words.select("word")
            .join(broadcast(fragments), "word", "left_semi")
            .distinct()
        )
        clean_fragments = {word for (word,) in matched.collect()}
        return cls([pair for pair in pairs if not clean_fragments.issuperset(pair)])

    def mend(self, words: DictionaryEncodedWords) -> DictionaryEncodedWords:
        """Replace the first fragment of each matched pair with the full insult. Pairs never span two texts."""
        fragments = words.spread(
            pc.index_in(words.distinct, self._halves)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        left = fragments.values
        right = np.roll(fragments.values, -1)
        positions = np.flatnonzero(
            (left >= 0) & (right >= 0) & (fragments.remaining() > 1)
        )
        pair_ids = self._pairs.get_indexer(left[positions] << 32 | right[positions])
        matched_ids, inverse = np.unique(pair_ids[pair_ids >= 0], return_inverse=True)
        word_ids = words.numbers.values.copy()
        word_ids[positions[pair_ids >= 0]] = len(words.distinct) + inverse
        insults = self._insults.take(matched_ids).cast(words.distinct.type)
        return DictionaryEncodedWords(
            words.numbers.with_values(word_ids),
            pa.concat_arrays([words.distinct, insults]),
        )
