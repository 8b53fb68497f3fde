"""Vectorised encoders for published BPE vocabularies. Token ids match those of the reference libraries.

A vocabulary is loaded on the driver and serialised with the query plan, so executors do not need the file.
"""

import json
import os
import string
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer

from moderato.llm.batches import (
    DictionaryEncodedWords,
    to_code_points,
    split_before,
    hash_ends,
)
from moderato.llm.merging import MergeRules
from moderato.llm.ragged import Ragged

# Detects tokenizers that normalise case, width, accents or whitespace, which these classes do not support.
_PROBE_TEXT = "  It's  a Ｗide ﬁne tést,\tof 12345 words.\r\n\nПривет 世界 🙂 "


class Vocabulary:
    """Base class for batch text encoders. No BOS, EOS or other tokens are added. All ids are less than `size`."""

    size: int

    def cut(self, texts: pa.Array) -> pa.LargeListArray:
        """Split texts into pre-tokens at boundaries that no token can span."""
        raise NotImplementedError

    def pre_tokens(self, texts: pa.Array) -> DictionaryEncodedWords:
        parts = self.cut(texts)
        encoded = parts.values.dictionary_encode()
        return DictionaryEncodedWords(
            Ragged(encoded.indices.to_numpy(), parts.offsets.to_numpy()),
            encoded.dictionary,
        )

    def merge(self, pre_tokens: pa.Array) -> Ragged:
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> Ragged:
        parts = self.pre_tokens(texts)
        return parts.numbers.substitute(self.merge(parts.distinct))

    def count(self, texts: pa.Array) -> np.ndarray:
        parts = self.pre_tokens(texts)
        return parts.spread(self.merge(parts.distinct).lengths).reduce(np.add)

    def _require_probe_ids(self, expected: list[int], path: str) -> None:
        if self.encode(pa.array([_PROBE_TEXT])).values.tolist() != expected:
            raise ValueError(
                f"{path} normalises or splits texts in a way that is not supported"
            )


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece BPE model with byte fallback. Control strings such as `<s>` are encoded as plain text."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        is_text = [
            not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
            for i in range(self.size)
        ]
        ids = {
            model.id_to_piece(i).replace("▁", " "): i
            for i in range(self.size)
            if is_text[i]
        }
        ranks = np.unique(
            [-model.get_score(i) for i in range(self.size)], return_inverse=True
        )[1]
        splits = (
            (piece[:pos], piece[pos:], i)
            for piece, i in ids.items()
            for pos in range(1, len(piece))
        )
        self._rules = MergeRules(
            [
                (ids[a], ids[b], i, ranks[i])
                for a, b, i in splits
                if a in ids and b in ids
            ]
        )
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        characters = {ord(piece): i for piece, i in ids.items() if len(piece) == 1}
        self._character_ids = np.full(max(characters) + 2, -1, np.int32)
        self._character_ids[list(characters)] = list(characters.values())

        # It is safe to split between two bytes if the second starts a character and no piece contains the pair.
        pieces = Ragged.of_binary(pa.array(list(ids)))
        self._can_part = np.tile(_is_char_start(np.arange(256)), 256)
        self._can_part[_pack_byte_pairs(pieces.values)[pieces.positions() > 0]] = False
        self._require_probe_ids(model.encode(_PROBE_TEXT), path)

    def cut(self, texts: pa.Array) -> pa.LargeListArray:
        normalized = pc.replace_substring(texts.cast(pa.string()), "▁", " ")
        prefix = pc.if_else(pc.equal(normalized, ""), "", " ")
        data = Ragged.of_binary(pc.binary_join_element_wise(prefix, normalized, ""))
        return split_before(data, self._can_part[_pack_byte_pairs(data.values)])

    def merge(self, pre_tokens: pa.Array) -> Ragged:
        data = Ragged.of_binary(pre_tokens)
        is_start = _is_char_start(data.values)
        char_ids = self._character_ids.take(
            to_code_points(pre_tokens).values, mode="clip"
        )[np.cumsum(is_start) - 1]
        is_byte_fallback = char_ids < 0
        symbols = data.with_values(
            np.where(is_byte_fallback, self._byte_ids[data.values], char_ids)
        )
        return self._rules.apply(symbols.where(is_start | is_byte_fallback))


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE vocabulary in the `tokenizers` format. Special tokens in the input are encoded as their ids."""

    # Matches parts guaranteed to be one pre-token. The library splits the rest, such as contractions and rare scripts.
    _PLAIN = r"^( ?([A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+|[0-9]+|[!-&(-;=?@]+)|[\t-\r ])$"
    _ENDS_WORD = b'\n!"#$%&()*,-./:;?'

    def __init__(self, path: str):
        self._definition = Tokenizer.from_file(path).to_str()
        self.size = self._library.get_vocab_size()
        model = json.loads(self._definition)["model"]
        ids = model.get("vocab")
        alphabet = _byte_alphabet()
        if model["type"] != "BPE" or not ids.keys() >= set(alphabet):
            raise ValueError(f"{path} is not a byte-level BPE vocabulary")
        self._rules = MergeRules(
            [
                (ids[a], ids[b], ids[a + b], rank)
                for rank, (a, b) in enumerate(model["merges"])
            ]
        )
        self._byte_ids = np.array([ids[char] for char in alphabet], np.int32)
        self._require_probe_ids(
            self._library.encode(_PROBE_TEXT, add_special_tokens=False).ids, path
        )
        for token_id, token in self._library.get_added_tokens_decoder().items():
            if (
                token.lstrip
                or token.rstrip
                or self.encode(pa.array([token.content])).values.tolist() != [token_id]
            ):
                raise ValueError(
                    f"the added token {token.content!r} of {path} is not supported"
                )

    @property
    def _library(self) -> Tokenizer:
        return _parse_tokenizer(self._definition)

    def cut(self, texts: pa.Array) -> pa.LargeListArray:
        data = Ragged.of_binary(texts)
        raw = data.values.tobytes()
        is_whitespace = _byte_membership_mask(raw, string.whitespace.encode())
        # Every non-ASCII whitespace character starts with one of these four UTF-8 lead bytes.
        is_visible = ~_byte_membership_mask(raw, bytes(range(33)) + b"\xc2\xe1\xe2\xe3")
        is_visible[data.offsets[:-1][data.lengths > 0]] = False
        # The last whitespace byte before a visible character starts a pre-token, and also ends it unless it is a space.
        is_last_whitespace = is_whitespace[:-1] & is_visible[1:]
        is_boundary = np.zeros(len(raw), bool)
        is_boundary[:-1] = is_last_whitespace
        is_boundary[1:] |= is_last_whitespace & (data.values[:-1] != ord(" "))
        delimiter_idx = (
            np.flatnonzero(_byte_membership_mask(raw, self._ENDS_WORD)[1:]) + 1
        )
        is_boundary[delimiter_idx] |= _is_letter_end(
            data.values[delimiter_idx - 2], data.values[delimiter_idx - 1]
        )
        return split_before(data, is_boundary)

    def merge(self, pre_tokens: pa.Array) -> Ragged:
        is_plain = pc.match_substring_regex(pre_tokens, self._PLAIN).to_numpy(
            zero_copy_only=False
        )
        plain = Ragged.of_binary(pre_tokens.filter(is_plain))
        merged = self._rules.apply(plain.with_values(self._byte_ids[plain.values]))
        fallback_parts = pre_tokens.filter(~is_plain).to_pylist()
        encoded = self._library.encode(
            fallback_parts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(fallback_parts)
        )
        combined = Ragged.concatenate(
            [merged, Ragged.of_lengths(np.array(encoded.ids, np.int32), lengths)]
        )
        return combined.take(
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )


class CachingVocabulary(Vocabulary):
    """Vocabulary wrapper that caches the token ids of merged pre-tokens across batches.

    Each task starts with an empty cache. There is no eviction, since common pre-tokens appear early. Once cached
    pre-tokens reach `max_bytes`, new ones are merged once per batch, as are the few with a hash collision.
    """

    _SLOT_BITS = 21

    def __init__(self, vocabulary: Vocabulary, max_bytes: int = 3 << 20):
        self._vocabulary = vocabulary
        self._max_bytes = max_bytes
        self.size = vocabulary.size
        # Empty slots point to row 0, a sentinel that matches no pre-token.
        self._known = pa.array([""])
        self._ids = pa.array([b""])

    def cut(self, texts: pa.Array) -> pa.LargeListArray:
        return self._vocabulary.cut(texts)

    def encode(self, texts: pa.Array) -> Ragged:
        parts = self.cut(texts)
        ids = self.merge(parts.values)
        return Ragged(ids.values, ids.offsets[parts.offsets.to_numpy()])

    def merge(self, pre_tokens: pa.Array) -> Ragged:
        rows = self._row_in_slot.take(hash_ends(pre_tokens, self._SLOT_BITS))
        ids = self._ids
        misses = np.flatnonzero(
            pc.not_equal(self._known.take(rows), pre_tokens).to_numpy(
                zero_copy_only=False
            )
        )
        if len(misses):
            uncached = pre_tokens.take(misses).dictionary_encode()
            rows[misses] = len(ids) + uncached.indices.to_numpy()
            ids = pa.concat_arrays(
                [ids, self._vocabulary.merge(uncached.dictionary).to_binary()]
            )
            if self._known.nbytes + uncached.dictionary.nbytes <= self._max_bytes:
                self._keep(uncached.dictionary, ids)
        return Ragged.of_binary(ids.take(rows), np.int32)

    @cached_property
    def _row_in_slot(self) -> np.ndarray:
        return np.zeros(1 << self._SLOT_BITS, np.int32)

    def _keep(self, pre_tokens: pa.Array, all_ids: pa.Array) -> None:
        slots = hash_ends(pre_tokens, self._SLOT_BITS)
        # Assign in reverse so that collisions resolve to the earliest pre-token, which is likely the most common.
        insert_idx = np.flatnonzero(self._row_in_slot[slots] == 0)[::-1]
        self._row_in_slot[slots[insert_idx]] = len(self._known) + insert_idx
        self._known, self._ids = pa.concat_arrays([self._known, pre_tokens]), all_ids


def load_vocabulary(name: str, base_dir: str | None = None) -> Vocabulary:
    """Load a `.model` or `.json` file, resolving a relative `name` against `base_dir` (default `$TOKENIZER_DIR`)."""
    path = (
        Path(name)
        if Path(name).is_absolute()
        else Path(base_dir or os.environ["TOKENIZER_DIR"], name)
    )
    return (
        SentencePieceVocabulary(str(path))
        if path.suffix == ".model"
        else ByteLevelVocabulary(str(path))
    )


@lru_cache(maxsize=1)
def _parse_tokenizer(definition: str) -> Tokenizer:
    """Parse a tokenizer definition. Cached per process, since parsing costs as much as encoding megabytes of text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_letter_end(previous: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return whether each byte pair ends an ASCII, Latin-1 or basic Cyrillic letter."""
    is_ascii = ((last | 32) >= ord("a")) & ((last | 32) <= ord("z"))
    is_latin = (
        (previous == 0xC3) & (last != "×".encode()[1]) & (last != "÷".encode()[1])
    )
    return is_ascii | is_latin | (previous == 0xD0) | (previous == 0xD1)


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    return np.roll(data, 1).astype(np.uint16) << 8 | data


def _byte_membership_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping of vocabulary files: identity if visible, else sequential from U+0100."""
    replacements = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(replacements)
        for char in map(chr, range(256))
    ]
