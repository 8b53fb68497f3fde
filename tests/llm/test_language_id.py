"""Language identification on held-out texts of three languages that are made up for the tests."""

import random
from statistics import mean

import pyarrow as pa
import pytest

from moderato.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from tests.llm.support import SYLLABLES, make_documents_df, generate_prose
from tests.support import values


@pytest.fixture(scope="module")
def corpus() -> list[dict]:
    rng = random.Random(1)
    langs = ["aa"] * 600 + ["bb"] * 60 + ["cc"] * 15
    rows = [
        {"text": generate_prose(rng, rng.randint(1, 120), lang), "lang": lang}
        for lang in langs
    ]
    return [
        *rows,
        {"text": generate_prose(rng, 50, "bb")},
        {"text": None, "lang": "aa"},
        {"text": "123", "lang": "digits"},
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_language_model(make_documents_df(spark, corpus), max_documents=120)


def predictions(model, texts: list[str]) -> list[dict]:
    return model.predict(pa.array(texts)).to_pylist()


def test_identifies_held_out_texts_including_rare_language(model):
    rng = random.Random(2)
    langs = list(SYLLABLES) * 100
    results = predictions(
        model, [generate_prose(rng, rng.randint(3, 300), lang) for lang in langs]
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [row["lang_pred"] for row in results] == langs
    assert (
        not any(row["rejected"] for row in results)
        and mean(row["score"] for row in results) > 0.98
    )


def test_uses_full_text_and_rejects_unknown_script(model):
    rng = random.Random(3)
    texts = [
        f"{generate_prose(rng, 2000, 'aa')} {generate_prose(rng, 9000, 'bb')}",
        "καλημέρα σε όλους τους φίλους μας " * 20,
    ]
    mostly_bb, greek = predictions(model, texts)
    assert (mostly_bb["lang_pred"], mostly_bb["rejected"], greek["rejected"]) == (
        "bb",
        False,
        True,
    )


def test_scores_are_low_for_indistinguishable_languages(spark):
    rng = random.Random(4)
    rows = [
        {"text": generate_prose(rng, 40), "lang": rng.choice("xy")} for _ in range(200)
    ]
    model = fit_language_model(make_documents_df(spark, rows), max_passages=2000)
    results = predictions(model, [generate_prose(rng, 40) for _ in range(100)])
    assert (
        mean(row["score"] for row in results) < 0.65
        and mean(row["rejected"] for row in results) > 0.8
    )


def test_texts_without_letters_are_undetermined_and_prediction_ignores_labels(
    spark, model
):
    docs = make_documents_df(
        spark,
        [
            None,
            "",
            "12 ?! 😀",
            {"text": generate_prose(random.Random(5), 30, "cc"), "lang": "aa"},
        ],
    )
    result_df = identify_languages(docs, model)
    assert values(result_df.where("rejected")) == [
        (n, "und", 0.0, True) for n in range(3)
    ]
    assert values(result_df.where("not rejected"), "lang_pred") == [("cc",)]
    assert values(filter_identified_languages(docs, model), "doc_id", "lang") == [
        (3, "aa")
    ]


def test_unlabelled_corpus_rejects_only_texts_without_letters(spark):
    docs = make_documents_df(spark, ["some words", "42"])
    assert values(identify_languages(docs, fit_language_model(docs))) == [
        (0, "und", 0.0, False),
        (1, "und", 0.0, True),
    ]


def test_too_few_labels_do_not_cause_rejections(spark):
    docs = make_documents_df(
        spark, [{"text": "the same words", "lang": lang} for lang in "xyz" * 4]
    )
    assert filter_identified_languages(docs, fit_language_model(docs)).count() == 12
