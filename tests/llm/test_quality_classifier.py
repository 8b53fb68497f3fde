"""Co-training on pages that are made up for the tests."""

import random
from dataclasses import replace
from statistics import mean

import pytest

from moderato.llm.quality_classifier import CoTraining
from moderato.llm.quality_views import extract_features
from moderato.scratch import materialize
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    make_labels_df,
    generate_prose,
)
from tests.support import values

N_LABELLED = 160


def make_page(rng: random.Random, kind: str) -> dict:
    """Generate a page of prose. Spam pages have some words replaced with spam terms and come from a content farm."""
    words = generate_prose(rng, 100).split(" ")
    for i in range(3, len(words), 3) if kind != "good" else ():
        if words[i].isalpha() and words[i].islower():
            words[i] = rng.choice(
                ["pill", "cure"] if kind == "known spam" else ["loan", "cash"]
            )
    return {
        "text": " ".join(words),
        "source": "press" if kind == "good" else "farm",
        "kind": kind,
    }


@pytest.fixture(scope="module")
def pages() -> list[dict]:
    rng = random.Random(1)
    kinds = ["good", "known spam"] * (N_LABELLED // 2) + [
        "good",
        "known spam",
        "new spam",
    ] * 150
    return [make_page(rng, kind) for kind in kinds]


def test_content_view_learns_unlabelled_spam_type_from_metadata_view(spark, pages):
    features_df = materialize(
        extract_features(make_documents_df(spark, pages), ["source", "lang"]), "views"
    )
    labels = {n: int(pages[n]["kind"] == "good") for n in range(N_LABELLED)}
    labels_df = make_labels_df(spark, "quality", labels | {-1: 1, 200: None})

    def compute_positive_rates(model, score_col: str) -> dict[str, float]:
        results = collect_by_doc_id(model.score(features_df))
        unlabelled = [
            (pages[n]["kind"], results[n][score_col] >= 0.5)
            for n in range(N_LABELLED, len(pages))
        ]
        return {
            kind: mean(good for page_kind, good in unlabelled if page_kind == kind)
            for kind, _ in unlabelled[:3]
        }

    trainer = CoTraining(rounds=2, picks=100)
    baseline, co_trained = (
        variant.fit(features_df, labels_df)
        for variant in (replace(trainer, rounds=0), trainer)
    )
    assert compute_positive_rates(baseline, "content_score")["new spam"] > 0.5
    assert all(200 <= count <= 400 for count in co_trained.n_pseudo_labels.values())
    for score_col in ("content_score", "score"):
        assert compute_positive_rates(co_trained, score_col) == {
            "good": 1,
            "known spam": 0,
            "new spam": 0,
        }


def test_content_and_metadata_views_are_independent(spark):
    rows = [
        {"text": "one two", "source": "a"},
        {"text": "one two"},
        {"text": "six ten", "source": "a"},
    ]
    base, other_source, other_words = values(
        extract_features(make_documents_df(spark, rows), ["source"])
    )
    assert (
        base[1] == other_source[1] != other_words[1]
        and base[2] == other_words[2] != other_source[2]
    )
