"""Tests of text statistics against plain Python and robust estimates against NumPy, on synthetic prose and junk."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from moderato.llm.quality_rules import apply_quality_rules, compute_text_statistics
from moderato.llm.robust_covariance import chi_square_cdf, chi_square_quantile, fit_mcd
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    words_of,
)
from tests.support import values


def statistics_of(text: str | None) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "b ", "\n", "\r\n", "<😀> "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\nx \nX\nx\n \n \n",
        generate_prose(rng, 10_000) * 3,
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = values(compute_text_statistics(make_documents_df(spark, texts)), *columns)
    assert results == [(n, *statistics_of(text)) for n, text in enumerate(texts)]


def test_chi_square_quantiles():
    assert [
        chi_square_quantile(0.975, 1),
        chi_square_quantile(0.5, 6),
    ] == pytest.approx([5.0239, 5.3481], abs=1e-4)


def test_mcd_ignores_outlier_cluster_and_matches_exact_c_steps(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0.2], [0, 0.2, 2]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 1500)
    points = np.vstack([inliers, rng.normal([7, -4, 3], 0.3, (500, 3))])
    strata = {
        "stratum": ["cloud"] * 2000 + ["constant"] * 20 + ["few"],
        "point": [*points, *np.ones((21, 3))],
    }
    fits = fit_mcd(
        spark.createDataFrame(pa.table(strata)),
        [0.01] * 3,
        min_points=10,
        tolerance=1e-4,
    ).collect()
    fits = {
        row.stratum: (
            row.centre,
            np.linalg.inv(np.reshape(row.precision, (3, 3))),
            row.log_det,
        )
        for row in fits
    }

    support = points[:1500]
    for _ in range(30):
        offsets = points - support.mean(axis=0)
        support = points[
            np.argsort(
                (offsets @ np.linalg.inv(np.cov(support.T)) * offsets).sum(axis=1)
            )[:1400]
        ]
    scatter = (
        np.cov(support.T, bias=True)
        * 0.7
        / chi_square_cdf(chi_square_quantile(0.7, 3), 5)
    )
    assert set(fits) == {"cloud", "constant"}
    assert fits["cloud"][0] == pytest.approx(support.mean(axis=0), abs=0.02)
    assert fits["cloud"][1] == pytest.approx(scatter, abs=0.05)
    assert fits["cloud"][2] == pytest.approx(np.linalg.slogdet(scatter)[1], abs=0.01)
    assert fits["constant"][1] == pytest.approx(np.eye(3) * 1e-4)


def test_detects_outliers_per_source(spark):
    rng = random.Random(3)

    def make_row(
        source: str | None, separator: str = " ", lang: str | None = "aa"
    ) -> dict:
        return {
            "text": generate_prose(rng, rng.randint(30, 300)).replace(" ", separator),
            "source": source,
            "lang": lang,
        }

    clean = [
        *(make_row("blog") for _ in range(250)),
        *(make_row("tables", " | ") for _ in range(55)),
    ]
    clean += [
        make_row(None),
        make_row("x", lang=None),
        *(make_row("blog") | {"text": generate_prose(rng, n)} for n in (20, 1500)),
    ]
    outliers = [
        make_row("blog", " | "),
        make_row("tables"),
        make_row("rare", "### "),
        make_row(None, "&& ", None),
    ]
    outliers += [make_row("blog") | {"text": generate_prose(rng, 80).upper()}]
    base_failures = [
        make_row("blog") | {"text": text}
        for text in (None, generate_prose(rng, 19), generate_prose(rng, 30) * 3)
    ]
    results = collect_by_doc_id(
        apply_quality_rules(make_documents_df(spark, clean + outliers + base_failures))
    )
    expected = (
        [(False, True)] * len(clean)
        + [(False, False)] * len(outliers)
        + [(True, False)] * len(base_failures)
    )
    assert [
        (results[n]["base_failed"], results[n]["kept"]) for n in range(len(expected))
    ] == expected
