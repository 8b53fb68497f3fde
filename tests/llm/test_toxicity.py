"""Test the string kernel against its definition and the model on held-out texts. All words and insults are synthetic."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from moderato.llm.batches import WordCache, split_words
from moderato.llm.split_insults import SplitInsults
from moderato.llm.string_kernel import KernelMachine, SubsequenceKernel
from moderato.llm.toxicity import fit_toxicity_model, label_sentences, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_prose,
)
from tests.support import values

INSULTS = ["grumblefish", "snarglet", "брюзга"]
OBFUSCATED_INSULTS = [
    "SNARGLET!!",
    "s.n.a.r.g.l.e.t",
    "s n a r g l e t",
    "snarrglet",
    "gr*umb1efish",
    "grumbxlefish",
    "брюзгаа",
]


def insert_insults(rng: random.Random, text: str, insults: list[str]) -> str:
    words = text.split(" ")
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus() -> list[tuple[str, int]]:
    rng = random.Random(1)
    texts = [
        generate_prose(rng, rng.randint(10, 120), rng.choice(["aa", "bb", "cc"]))
        for _ in range(400)
    ]
    toxic_texts = [
        insert_insults(rng, text, rng.choices(INSULTS, k=rng.randint(1, 2)))
        for text in texts[:80]
    ]
    return [(text, 1) for text in toxic_texts + toxic_texts[:1] * 30] + [
        (text, 0) for text in texts[80:]
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    texts, labels = zip(*corpus)
    labels_df = make_labels_df(
        spark, "toxic", dict(enumerate(labels)) | {len(texts): None, -1: 1}
    )
    return fit_toxicity_model(
        make_documents_df(spark, [*texts, "unjudged"]), labels_df, max_documents=350
    )


def test_kernel_weights_shared_subsequences_by_gap_length():
    def extract_features(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for indices in itertools.chain(
            *(itertools.combinations(range(len(padded)), length) for length in (3, 4))
        ):
            if (skips := indices[-1] - indices[0] + 1 - len(indices)) <= 2:
                weights["".join(padded[index] for index in indices)] += 0.7**skips
        return weights

    def dot_product(a: str, b: str) -> float:
        return sum(
            weight * extract_features(b)[subsequence]
            for subsequence, weight in extract_features(a).items()
        )

    words = ["a", "aaaaaa", "cat", "cart", "caat", "tac", "брюзга"]
    expected = [
        [
            dot_product(a, b) / math.sqrt(dot_product(a, a) * dot_product(b, b))
            for b in words
        ]
        for a in words
    ]
    assert SubsequenceKernel().matrix(
        pa.array(words), pa.array(words)
    ) == pytest.approx(np.array(expected), abs=1e-6)


def test_kernel_machine_is_exact_when_every_word_is_a_landmark():
    kernel = SubsequenceKernel()
    words = pa.array(["cat", "cart", "card", "dog"])
    signs = np.array([1, 1, -1, -1])
    svm = KernelMachine.fit(kernel, words, signs, np.full(4, 5.0), words)
    margins = svm.margins(words)
    dual_coefs = 2 * 5.0 * signs * np.maximum(0, 1 - signs * margins)
    assert margins == pytest.approx(
        kernel.matrix(words, words) @ dual_coefs + svm.bias, abs=0.05
    )


@pytest.mark.parametrize(("max_words", "n_computed"), [(0, 8), (2, 5), (100, 4)])
def test_word_cache_preserves_margins_and_avoids_recomputation_within_capacity(
    max_words, n_computed
):
    train_words = pa.array(["cat", "dog"])
    computed_words = []
    svm = KernelMachine.fit(
        SubsequenceKernel(), train_words, np.array([1, -1]), np.ones(2), train_words
    )

    def margins_spy(words: pa.Array) -> np.ndarray:
        computed_words.extend(words)
        return svm.margins(words)

    cache = WordCache(margins_spy, max_words)
    for batch in (["cat", "cart", "dog"], [], ["dog", "кот", "cat"], ["cart", "cat"]):
        words = pa.array(batch, pa.string())
        assert cache(words).tolist() == svm.margins(words).tolist()
    assert len(computed_words) == n_computed


def test_labels_toxic_sentences_despite_duplicate_documents(spark, corpus):
    corpus_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(corpus)],
        "doc_id long, text string, label int",
    )
    toxic_sentences = {
        text
        for (text,) in values(label_sentences(corpus_df).where("label = 1"), "text")
    }
    assert len(toxic_sentences) >= 80 and all(
        any(insult in text for insult in INSULTS) for text in toxic_sentences
    )


def test_detects_plain_and_obfuscated_insults_in_held_out_texts_without_false_positives(
    spark, model
):
    rng = random.Random(2)
    toxic_texts = [
        insert_insults(rng, generate_prose(rng, 60), [insult])
        for insult in INSULTS + OBFUSCATED_INSULTS
    ]
    toxic_texts.append(f"{generate_prose(rng, 50_000)} snarglet")
    clean_texts = [
        *(generate_prose(rng, 200, lang) for lang in ["aa", "bb", "cc"] * 30),
        *EDGE_CASE_TEXTS,
    ]
    actual = values(
        score_toxicity(make_documents_df(spark, toxic_texts + clean_texts), model)
    )
    assert [predicted for *_, predicted in actual] == [1] * len(toxic_texts) + [
        0
    ] * len(clean_texts)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )


def test_detects_insults_split_at_any_position(spark, model):
    rng = random.Random(3)
    split_insults = [
        f"{insult[:index]} {insult[index:]}"
        for insult in INSULTS
        for index in range(1, len(insult))
    ]
    texts = [
        insert_insults(rng, generate_prose(rng, 60), [insult])
        for insult in [*split_insults, "Snar-\nGlet!", "snar * glet"]
    ]
    assert values(
        score_toxicity(make_documents_df(spark, texts), model), "predicted"
    ) == [(1,)] * len(texts)


def test_does_not_merge_clean_words_or_fragments_across_texts(spark):
    clean_words_df = spark.createDataFrame(
        [("grumble",), ("fish",), ("let",)], "word string"
    )
    words = split_words(
        pa.array(
            [
                "they grumble fish swim",
                "a snarg",
                "let go",
                "",
                "snarg let grum blefish",
            ]
        )
    )
    merged_words = SplitInsults.fit(INSULTS * 2, clean_words_df).mend(words)
    texts = [
        " ".join(merged_words.distinct.take(merged_words.numbers[row]).to_pylist())
        for row in range(5)
    ]
    assert texts == [
        "they grumble fish swim",
        "a snarg",
        "let go",
        "",
        "snarglet let grumblefish blefish",
    ]
    assert SplitInsults.fit([], clean_words_df).mend(words).distinct == words.distinct
