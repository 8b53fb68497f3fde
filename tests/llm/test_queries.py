"""Tests of the production queries and pipeline on stored tables against SQL, reference libraries or held-out labels."""

import zlib
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

import corpus_pipeline
from moderato.llm import queries, queries_sql
from tests.llm.support import ascii_lower, collect_by_doc_id, words_of
from tests.llm.test_token_counts import library_encoder
from tests.support import assert_matches_sql, run_side_by_side, run_sql


def _get_held_out_rows(
    results: dict, docs: dict, n_folds: int, held_out_fold: int
) -> list[dict]:
    expected = {n: zlib.crc32(str(n).encode()) % n_folds == held_out_fold for n in docs}
    assert {n: row["held_out"] for n, row in results.items()} == expected
    assert all(0 <= row["score"] <= 1 for row in results.values())
    return [row | docs[n] for n, row in results.items() if row["held_out"]]


def token_counts(spark, data_dir, docs):
    encode = library_encoder(queries.COUNTING_VOCABULARY)
    results = collect_by_doc_id(queries.token_counts(spark, data_dir))
    assert {n: row["n_tokens"] for n, row in results.items()} == {
        n: len(encode(doc["text"])) for n, doc in docs.items()
    }


def near_copy_components(spark, data_dir, docs):
    assert_matches_sql(
        queries.near_copy_components(spark, data_dir),
        queries_sql.NEAR_DUPLICATE_COMPONENTS,
        data_dir,
    )


def exact_copies(spark, data_dir, docs):
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), queries_sql.EXACT_DUPLICATES, data_dir
    )


def packed_pieces(spark, data_dir, docs):
    encode = library_encoder(queries.PACKING_VOCABULARY)
    ids_by_doc = {
        n: np.array([*encode(doc["text"]), 0], "<u4") for n, doc in docs.items()
    }
    packed_counts = Counter()
    sequence_lengths = Counter()
    for piece in (
        queries.packed_pieces(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.offset) == (
            packed_counts[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )
        packed_counts[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {n: len(ids) for n, ids in ids_by_doc.items()}
    assert (
        max(sequence_lengths.values()) == 1024
        and mean(sequence_lengths.values()) > 1020
    )


def predicted_languages(spark, data_dir, docs):
    held_out = _get_held_out_rows(
        collect_by_doc_id(queries.predicted_languages(spark, data_dir)), docs, 3, 1
    )
    assert mean(row["lang_pred"] == row["lang"] for row in held_out) >= 0.99
    assert mean(row["rejected"] for row in held_out) <= 0.01


def source_mix(spark, data_dir, docs):
    results = collect_by_doc_id(queries.source_mix(spark, data_dir))
    shortfalls = {}
    assert {n: row["size"] for n, row in results.items()} == {
        n: len(words_of(doc["text"])) for n, doc in docs.items()
    }
    for row in results.values():
        shortfalls[row["source"]] = (
            shortfalls.get(row["source"], 1) - row["taken"] / row["target"]
        )
    assert max(map(abs, shortfalls.values())) <= 0.005
    sampled_words, total_words = (
        sum(row[name] for row in results.values()) for name in ("taken", "size")
    )
    assert sampled_words == pytest.approx(1.5 * total_words, rel=0.005)


def quality_scores(spark, data_dir, docs):
    held_out = _get_held_out_rows(
        collect_by_doc_id(queries.quality_scores(spark, data_dir)), docs, 5, 0
    )
    assert (
        mean(
            row["kept"] == row["quality"]
            for row in held_out
            if row["quality"] is not None
        )
        >= 0.97
    )


def quality_verdicts(spark, data_dir, docs):
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        result_df,
        queries_sql.BASE_RULES,
        data_dir,
        [("kept", "boolean"), ("distance", "double")],
    )
    outcomes = [
        (docs[n]["quality"], row["kept"])
        for n, row in collect_by_doc_id(result_df).items()
        if not row["base_failed"]
    ]
    junk_keep_rate, good_keep_rate = (
        mean(kept for quality, kept in outcomes if quality == label) for label in (0, 1)
    )
    assert junk_keep_rate <= 0.05 and good_keep_rate >= 0.99


def toxicity_scores(spark, data_dir, docs):
    held_out = _get_held_out_rows(
        collect_by_doc_id(queries.toxicity_scores(spark, data_dir)), docs, 5, 0
    )
    fpr, recall = (
        mean(row["predicted"] for row in held_out if row["toxic"] == label)
        for label in (0, 1)
    )
    assert fpr <= 0.03 and recall >= 0.8


def license_findings(spark, data_dir, docs):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0-only": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    results = {
        n: row["licenses"]
        for n, row in collect_by_doc_id(
            queries.license_findings(spark, data_dir)
        ).items()
    }
    assert results == {
        n: ",".join(key for key in notices if notices[key] in doc["text"])
        for n, doc in docs.items()
    }


def pipeline(spark, data_dir, docs):
    encode = library_encoder(queries.PACKING_VOCABULARY)
    ids_by_copy = defaultdict(bytes)
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        ids_by_copy[piece.doc_id, piece.copy_no] += piece.ids
    assert all(
        np.frombuffer(ids, "<u4").tolist() == [*encode(docs[n]["text"]), 0]
        for (n, _), ids in ids_by_copy.items()
    )

    copy_counts = Counter(n for n, _ in ids_by_copy)
    components = run_sql(queries_sql.NEAR_DUPLICATE_COMPONENTS, data_dir).to_pylist()
    component_by_doc = {row["doc_id"]: row["component_id"] for row in components}
    assert (
        len({ascii_lower(docs[n]["text"]) for n in copy_counts})
        == len({component_by_doc[n] for n in copy_counts})
        == len(copy_counts)
    )
    assert set(copy_counts.values()) == {1, 2}
    n_words = {n: len(words_of(doc["text"])) for n, doc in docs.items()}
    deduplicated_words = sum(n_words[n] for n in set(component_by_doc.values()))
    assert sum(n_words[n] for n in copy_counts.elements()) == pytest.approx(
        1.5 * deduplicated_words, rel=0.01
    )


CHECKS = [
    pipeline,
    near_copy_components,
    toxicity_scores,
    quality_verdicts,
    quality_scores,
    predicted_languages,
    source_mix,
    packed_pieces,
    exact_copies,
    token_counts,
    license_findings,
]


@pytest.fixture(scope="module")
def runs(spark, request, data_dir):
    rows = run_sql(
        "FROM documents LEFT JOIN labels USING (doc_id)", data_dir
    ).to_pylist()
    docs = {row["doc_id"]: row | {"text": row["text"] or ""} for row in rows}
    with run_side_by_side(
        request, lambda check: check(spark.newSession(), data_dir, docs)
    ) as futures:
        yield futures


@pytest.mark.parametrize("check", CHECKS)
def test_queries_on_stored_documents(runs, request, check):
    runs[request.node.name].result()
