"""Array merging against the tokenizers' own libraries. The texts, garbled ones included, are made up for the tests."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moderato.llm import merging
from moderato.llm.queries import COUNTING_VOCABULARY, PACKING_VOCABULARY
from moderato.llm.token_counts import count_tokens
from moderato.llm.vocabularies import load_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import values

PARTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　▁'.,<|>1aAéя世😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]
TEXTS = st.text() | st.lists(st.sampled_from(PARTS), max_size=40).map("".join)


def library_encoder(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[COUNTING_VOCABULARY, PACKING_VOCABULARY])
def assert_same_ids(request):
    vocabulary = load_vocabulary(request.param)
    encode = library_encoder(request.param)

    def assert_matches_reference(texts: list[str]) -> None:
        expected = list(map(encode, texts))
        batch = pa.array(texts, pa.string())
        assert [ids.tolist() for ids in vocabulary.encode(batch)] == expected
        assert vocabulary.count(batch).tolist() == list(map(len, expected))

    return assert_matches_reference


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, max_size=12))
def test_token_ids_match_reference_for_any_batch(assert_same_ids, texts):
    assert_same_ids(texts)


@pytest.mark.parametrize("rounds", [0, 64, 10**6], ids=["heap", "both", "arrays"])
def test_long_pre_tokens_and_tied_ranks(assert_same_ids, monkeypatch, rounds):
    monkeypatch.setattr(merging, "_ROUNDS", rounds)
    long_word = "".join(random.Random(1).choices("etaoinsh", k=600))
    assert_same_ids(
        [
            long_word,
            "a" * 777,
            "=" * 300,
            "ab" * 200,
            *(" " * n + "x" for n in (*range(40), 500)),
        ]
    )


@pytest.mark.parametrize("at_once", [1, 100])
def test_batched_merging_preserves_pre_token_order(
    assert_same_ids, monkeypatch, at_once
):
    monkeypatch.setattr(merging, "_SYMBOLS_AT_ONCE", at_once)
    rng = random.Random(3)
    assert_same_ids(
        [
            " ".join(
                "".join(rng.choices("etaoiné", k=rng.randint(1, 150)))
                for _ in range(80)
            )
        ]
    )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="word_bpe_49k"):
        load_vocabulary("word_bpe_49k.json")


def test_counts_tokens_in_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        generate_prose(random.Random(2), 5000) * 100,
    ]
    counts = list(
        map(len, library_encoder(COUNTING_VOCABULARY)([text or "" for text in texts]))
    )
    result_df = count_tokens(
        make_documents_df(spark, texts), load_vocabulary(COUNTING_VOCABULARY)
    )
    assert values(result_df) == [
        (n, len((texts[n] or "").encode()), count, count > 4096)
        for n, count in enumerate(counts)
    ]
    assert {4096, 4097} < set(counts)
