"""Tests on synthetic texts that mix targets match water-filling and the cube method is balanced and unbiased."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from moderato.llm import mixing
from tests.llm.support import make_documents_df, words_of
from tests.support import values


def compute_capped_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        level = (budget * sum(sizes.values()) - sum(capped.values())) / (
            sum(weights[s] for s in uncapped) or 1
        )
        over_cap = {
            source: 2 * sizes[source]
            for source in uncapped
            if level * weights[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | {source: level * weights[source] for source in uncapped}
        capped |= over_cap


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(1)
    sources = ["hot"] * 900 + ["Z", "a", "é", "😀", "￿", None] * 60
    records = [
        {"source": source, "text": "word\t" * int(rng.paretovariate(1.5) * 20)}
        for source in sources
    ]
    return [
        *records,
        {"source": "alone", "text": " a\nb  c" * 9000},
        {"source": "empty"},
        {"source": "a", "text": " "},
    ]


def test_each_source_meets_word_and_document_targets(spark, rows):
    docs = make_documents_df(spark, rows)
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(words_of(row.get("text")))
    sorted_sources = [*sorted(filter(None, sizes)), None]
    targets = compute_capped_targets(
        sizes,
        {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)},
        1.5,
    )
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    plan = mixing.plan_mix(docs, weights, 1.5, tolerance=0.005, block_docs=20)

    plan_rows = plan.toArrow().to_pylist()
    assert sorted(row["doc_id"] for row in plan_rows) == list(range(len(rows)))
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in plan_rows)
    for source, target in targets.items():
        group = [row for row in plan_rows if row["source"] == source]
        assert {row["source_size"] for row in group} == {sizes[source]} and group[0][
            "target"
        ] == pytest.approx(target)
        assert sum(row["taken"] for row in group) == pytest.approx(
            target, rel=0.005, abs=0.5
        )
        assert sum(row["copies"] for row in group) == pytest.approx(
            len(group) * target / (sizes[source] or 1), abs=2
        )
        assert sum(row["taken"] != row["copies"] * row["size"] for row in group) <= 1

    sampled_words = Counter()
    for doc_id, text in values(mixing.apply_mix_plan(docs, plan), "doc_id", "text"):
        assert (rows[doc_id].get("text") or "").startswith(text or "")
        sampled_words[doc_id] += len(words_of(text))
    assert sampled_words == Counter({row["doc_id"]: row["taken"] for row in plan_rows})
    assert values(
        mixing.plan_mix(
            docs.repartition(7), weights, 1.5, tolerance=0.005, block_docs=20
        )
    ) == values(plan)


def test_excludes_unweighted_sources_and_does_not_truncate_copies(spark):
    docs = make_documents_df(
        spark,
        [
            {"source": source, "text": "a b c d"}
            for source in ["wanted"] * 3 + ["zero", "unlisted"]
        ],
    )
    weights = spark.createDataFrame(
        [("wanted", 1.0), ("zero", 0.0), ("absent", 9.0)],
        "source string, weight double",
    )
    mixed = mixing.apply_mix_plan(docs, mixing.plan_mix(docs, weights, budget=0.85))
    assert values(mixed, "source", "text") == [("wanted", "a b c d")] * 4


def test_flight_phase_preserves_totals_and_expected_copy_counts():
    rng = np.random.default_rng(2)
    sizes = np.array([0, 5, 5, 5, 9, 40, 41, 300, 2000])
    expected = np.linspace(0.1, 1.9, 9)
    outcomes = []
    for _ in range(3000):
        block = pa.table(
            {
                "doc_id": range(9),
                "size": sizes,
                "expected": expected,
                "luck": rng.random(9),
            }
        )
        copy_counts = (
            mixing._run_flight_phase(block).sort_by("doc_id")["expected"].to_numpy()
        )
        assert np.count_nonzero(copy_counts % 1) <= 2
        assert (copy_counts.sum(), copy_counts @ sizes) == pytest.approx(
            (expected.sum(), expected @ sizes)
        )
        outcomes.append(copy_counts)
    assert np.mean(outcomes, axis=0) == pytest.approx(expected, abs=0.035)
