"""License detection by conditional compression.

A block that contains a license's text compresses far better when the compressor is primed with that text. Each
candidate block is compressed with each template as a raw zstandard dictionary, the templates are ranked by compression
saving, and the top candidates are verified with a word-level diff, which distinguishes similar licenses.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from moderato.llm.batches import make_batch_udf
from moderato.llm.frames import select_valid_documents
from moderato.llm.license_templates import TEMPLATES, LicenseTemplate

_FINDINGS_TYPE = "array<struct<license_id: string, start: long, end: long, saving: double, differences: array<string>>>"

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_SPELLING_VARIANTS = {"licence": "license", "licenced": "licensed"}

# Adding or removing one of these words changes what the license grants.
_RESTRICTIVE_WORDS = frozenset(
    "no not non never neither nor without except only unless".split()
)

# A candidate block ends after this many words without a template bigram.
_BLOCK_GAP = 12


class Finding(NamedTuple):
    license_id: str
    start: int
    end: int
    saving: float
    differences: tuple[str, ...]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_saving: float = 0.4,
    max_difference: float = 0.2,
) -> DataFrame:
    """Return each row's `doc_id`, its sorted license ids in `licenses`, and its `findings` in text order.

    A finding has a `license_id`, `start` and `end` offsets in code points, the compression `saving` relative to the
    template's saving on its own text, and word-level `differences` such as `licensed -> distributed`. A template is a
    candidate if its saving is at least `min_saving`. It is confirmed if the fraction of differing words is at most
    `max_difference` and none is a negation or part of the license name. Case, punctuation and line breaks are ignored.
    Overlapping findings are resolved by most matching words, then highest saving, then template order.

    Each text is scanned in full. Null or empty text has no findings. Duplicate rows are scanned independently. No
    shuffle is required.
    """
    result_type = to_arrow_type(DataType.fromDDL(_FINDINGS_TYPE))

    def scan(texts: pa.Array) -> pa.Array:
        scanner = _LicenseScanner(templates, min_saving, max_difference)
        return pa.array(
            [
                [finding._asdict() for finding in scanner.scan(text)]
                for text in texts.to_pylist()
            ],
            result_type,
        )

    scanned = select_valid_documents(docs).select(
        "doc_id", make_batch_udf(scan, _FINDINGS_TYPE)("text").alias("findings")
    )
    return scanned.select(
        "doc_id",
        sort_array(array_distinct("findings.license_id")).alias("licenses"),
        "findings",
    )


class _CompiledTemplate:
    """A tokenised license template and its compression dictionary."""

    def __init__(self, template: LicenseTemplate):
        self.license_id = template.license_id
        self.words = _words(template.text)
        self.name = _words(template.name)
        dictionary = zstandard.ZstdCompressionDict(
            _as_bytes(self.words), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(level=6, dict_data=dictionary)
        self._own_saving = max(
            self._saved_bytes(
                _as_bytes(self.words), _baseline_compressed_size(_as_bytes(self.words))
            ),
            1,
        )

    def saving(self, block: bytes, baseline_size: int) -> float:
        return self._saved_bytes(block, baseline_size) / self._own_saving

    def _saved_bytes(self, block: bytes, baseline_size: int) -> int:
        return baseline_size - len(self._compressor.compress(block))


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_saving: float,
        max_difference: float,
    ):
        self._wordings = [_CompiledTemplate(template) for template in templates]
        self._pairs = {
            bigram for template in self._wordings for bigram in pairwise(template.words)
        }
        self._reach = round(
            max((len(template.words) for template in self._wordings), default=1)
            * (1 + max_difference)
        )
        self._min_saving = min_saving
        self._max_difference = max_difference
        # Cache matches, since most licensed documents use the same few notices.
        self._match_block = lru_cache(maxsize=1024)(self._match_block)

    def scan(self, text: str) -> list[Finding]:
        words, matches = _words(text), []
        for block_start, block_end in self._blocks(words):
            for score, finding in self._match_block(words[block_start:block_end]):
                matches.append(
                    (
                        score,
                        finding._replace(
                            start=block_start + finding.start,
                            end=block_start + finding.end,
                        ),
                    )
                )
        spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if matches else []
        )
        is_covered, findings = bytearray(len(words)), []
        for _, finding in sorted(matches, key=lambda match: -match[0]):
            is_negated = {"not", "never"} & set(
                words[max(finding.start - 1, 0) : finding.start]
            )
            if not is_negated and not any(is_covered[finding.start : finding.end]):
                is_covered[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                findings.append(
                    finding._replace(
                        start=spans[finding.start][0], end=spans[finding.end - 1][1]
                    )
                )
        return sorted(findings, key=lambda finding: finding.start)

    def _blocks(self, words: tuple[str, ...]) -> Iterator[tuple[int, int]]:
        """Yield word spans that are dense in template bigrams, splitting long spans into overlapping windows."""
        spans: list[list[int]] = []
        for position, bigram in enumerate(pairwise(words)):
            if bigram not in self._pairs:
                continue
            if not spans or position - spans[-1][1] > _BLOCK_GAP:
                spans.append([max(position - 1, 0), 0])
            spans[-1][1] = position + 2
        for span_start, span_end in spans:
            for start in range(
                span_start, max(span_end - self._reach, span_start + 1), self._reach
            ):
                yield start, min(start + 2 * self._reach, span_end)

    def _match_block(self, words: tuple[str, ...]) -> list[tuple[int, Finding]]:
        """Return confirmed `(score, finding)` pairs by descending saving. Score is matching minus differing words."""
        block = _as_bytes(words)
        baseline_size = _baseline_compressed_size(block)
        savings = [
            (template.saving(block, baseline_size), template)
            for template in self._wordings
        ]
        candidates = sorted(
            (entry for entry in savings if entry[0] >= self._min_saving),
            key=lambda entry: -entry[0],
        )
        return [
            match
            for saving, template in candidates
            for match in self._confirm(template, words, saving)
        ]

    def _confirm(
        self, template: _CompiledTemplate, words: tuple[str, ...], saving: float
    ) -> Iterator[tuple[int, Finding]]:
        """Diff the template against the block around each long run of matching words, and yield confirmed matches."""
        max_edits = int(self._max_difference * len(template.words))
        min_run_length = max(
            (len(template.words) - max_edits) // (max_edits + 1), len(template.name), 1
        )
        matcher = SequenceMatcher(None, template.words, words, autojunk=False)
        pending_ranges = [(0, len(words))]
        while pending_ranges:
            low, high = pending_ranges.pop()
            run = matcher.find_longest_match(0, len(template.words), low, high)
            if run.size < min_run_length:
                continue
            first = max(run.b - run.a - max_edits, low)
            last = min(run.b - run.a + len(template.words) + max_edits, high)
            start, end, changes = _diff_words(template.words, words[first:last])
            matched_words = words[first + start : first + end]
            n_edits = sum(
                max(len(expected), len(actual)) for expected, actual in changes
            )
            alters_terms = any(
                _RESTRICTIVE_WORDS & (set(expected) ^ set(actual))
                for expected, actual in changes
            )
            if (
                n_edits <= max_edits
                and not alters_terms
                and _as_bytes(template.name) in _as_bytes(matched_words)
            ):
                differences = tuple(
                    f"{' '.join(old)} -> {' '.join(new)}".strip()
                    for old, new in changes
                )
                finding = Finding(
                    template.license_id, first + start, first + end, saving, differences
                )
                yield len(template.words) - 2 * n_edits, finding
            pending_ranges += [(low, run.b), (run.b + run.size, high)]


def _diff_words(
    expected: tuple[str, ...], actual: tuple[str, ...]
) -> tuple[int, int, list[tuple[tuple, tuple]]]:
    """Align `expected` within `actual`. Return the match's start, end and differing `(expected, actual)` spans."""
    opcodes = SequenceMatcher(None, expected, actual, autojunk=False).get_opcodes()
    start, end, changes = 0, len(actual), []
    for i, (tag, expected_start, expected_end, actual_start, actual_end) in enumerate(
        opcodes
    ):
        if tag == "equal":
            continue
        if i == 0:
            start = actual_start = max(actual_end - expected_end, 0)
        elif i == len(opcodes) - 1:
            end = actual_end = min(
                actual_start + expected_end - expected_start, actual_end
            )
        if expected_end > expected_start or actual_end > actual_start:
            changes.append(
                (expected[expected_start:expected_end], actual[actual_start:actual_end])
            )
    return start, end, changes


def _words(text: str) -> tuple[str, ...]:
    return tuple(
        _SPELLING_VARIANTS.get(word, word)
        for word in map(str.lower, _WORD_PATTERN.findall(text))
    )


def _as_bytes(words: Sequence[str]) -> bytes:
    return " ".join(("", *words, "")).encode()


def _baseline_compressed_size(block: bytes) -> int:
    return len(zstandard.compress(block, 6))
