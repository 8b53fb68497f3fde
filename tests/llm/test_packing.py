"""Packing as an exact round trip, and BM25 against its formula. The texts are made up for the tests."""

import math
import pickle
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from moderato.llm import bm25_segment, packing
from moderato.llm.best_matches import best_matches, build_match_trees
from moderato.llm.bm25 import Bm25Shard, CorpusStatistics
from moderato.llm.packing import assemble_sequences, pack_documents
from moderato.llm.queries import PACKING_VOCABULARY
from moderato.llm.ragged import Ragged
from moderato.llm.vocabularies import CachingVocabulary, load_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.llm.test_token_counts import library_encoder
from tests.support import values


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(PACKING_VOCABULARY)


def concat_ids_by_key(pieces: list[tuple]) -> dict:
    """Concatenate token IDs per key from sorted (*key, position, ids) rows, which must be contiguous and non-empty."""
    ids_by_key = defaultdict(list)
    for *key, position, ids in pieces:
        assert position == len(ids_by_key[tuple(key)]) and ids
        ids_by_key[tuple(key)] += np.frombuffer(ids, "<u4").tolist()
    return ids_by_key


def test_packs_every_token_exactly_once_into_full_sequences(spark, vocabulary):
    rng = random.Random(1)
    encode = library_encoder(PACKING_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randint(1, 90)) for _ in range(100)),
        *["the same text"] * 100,
    ]
    docs = make_documents_df(spark, [*texts, {"doc_id": 20, "text": texts[20]}])
    pieces = pack_documents(docs, vocabulary, window=64, shard_tokens=4000)
    by_document = concat_ids_by_key(values(pieces, "doc_id", "copy_no", "start", "ids"))
    expected = {(n, 0): [*encode(text or ""), 0] for n, text in enumerate(texts)}
    assert by_document == expected | {(20, 1): expected[20, 0]}

    rows = pieces.toArrow().to_pylist()
    assert all(4 * row["length"] == len(row["ids"]) for row in rows)
    assert all(row["doc_tokens"] == len(expected[row["doc_id"], 0]) for row in rows)
    assert {row["doc_id"] for row in rows if row["copy_no"]} == {20}
    assert len({(row["sequence_id"], row["copy_no"]) for row in rows}) == len(
        {row["sequence_id"] for row in rows}
    )

    by_sequence = concat_ids_by_key(values(pieces, "sequence_id", "offset", "ids"))
    n_shards = len({sequence_id >> 32 for (sequence_id,) in by_sequence})
    assert (
        n_shards > 2
        and sum(len(ids) != 64 for ids in by_sequence.values()) <= n_shards + 1
    )
    repacked = pack_documents(
        docs.repartition(5), vocabulary, window=64, shard_tokens=4000
    )
    for sequence_id, n_tokens, ids in values(
        assemble_sequences(repacked, window=64, pad_id=7)
    ):
        padding = [] if n_tokens.bit_count() == 1 else [7] * (64 - n_tokens)
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == by_sequence.pop((sequence_id,)) + padding
        )
    assert not by_sequence


def test_documents_on_the_same_topic_share_windows(spark, vocabulary):
    rng = random.Random(2)
    topics = [
        "cat dog horse mouse sheep",
        "red green blue yellow black",
        "one two three four five",
        "oak ash pine",
    ]
    texts = [
        " ".join(["", *rng.choices(topics[n % 4].split() + ["the", "and"], k=15)])
        for n in range(160)
    ]
    topics_by_sequence = defaultdict(set)
    for sequence_id, doc_id in values(
        pack_documents(make_documents_df(spark, texts), vocabulary, 64),
        "sequence_id",
        "doc_id",
    ):
        topics_by_sequence[sequence_id].add(doc_id % 4)
    assert Counter(map(len, topics_by_sequence.values())) == {1: 40}


def test_nearest_neighbours_share_a_sequence_with_many_shards(spark, vocabulary):
    rng = random.Random(4)
    encode = library_encoder(PACKING_VOCABULARY)
    words = [word for word in (f" {n}" for n in range(500)) if len(encode(word)) == 1]
    # Documents n and n + 60 share five words that appear in no other document.
    texts = [
        "".join(words[n % 60 * 5 :][:5] + rng.sample(words[300:320], 10))
        for n in range(120)
    ]
    pieces = pack_documents(
        make_documents_df(spark, texts), vocabulary, window=32, shard_tokens=192
    )
    sequence_by_doc = dict(values(pieces, "doc_id", "sequence_id"))
    assert len({sequence_id >> 32 for sequence_id in sequence_by_doc.values()}) == 10
    assert [n for n in range(60) if sequence_by_doc[n] != sequence_by_doc[n + 60]] == []


def test_best_matches_agree_with_a_single_global_index(spark, monkeypatch):
    monkeypatch.setattr("moderato.llm.best_matches._BUNDLE_QUERIES", 100)
    rng = random.Random(5)
    corpus = [rng.choices(range(200), k=rng.randint(3, 60)) for _ in range(250)] + [
        [200],
        *[[201]] * 3,
    ]
    ids = Ragged.of_rows(corpus, np.uint16)
    statistics = CorpusStatistics(
        len(ids), len(ids.values), np.bincount(ids.tally()[0].values)
    )
    docs = spark.createDataFrame(
        [(n, ids[n].tobytes()) for n in [*range(len(ids)), 0]],
        "doc_id long, ids binary",
    )
    matches = values(best_matches(docs, statistics, np.dtype("<u2"), 32))
    index = Bm25Shard(ids, statistics, 32)
    assert matches[250:] == [(250, None), (251, 252), (252, 251), (253, 251)]
    for query_id, match_id in matches[:250]:
        scores = index.scores(query_id)
        scores[query_id] = 0
        assert scores[match_id] == pytest.approx(scores.max(), rel=0.002)


def make_overlapping_vocab_corpus(n_docs: int) -> tuple[Ragged, CorpusStatistics]:
    """Generate documents from three overlapping vocabularies. The last 40 are duplicates of the first document."""
    rng = np.random.default_rng(6)
    rows = [
        rng.zipf(1.2, rng.integers(1, 300)) % 600 + n % 3 * 400
        for n in range(n_docs - 40)
    ]
    ids = Ragged.of_rows(rows + rows[:1] * 40, np.uint16)
    return ids, CorpusStatistics(
        len(ids), len(ids.values), np.bincount(ids.tally()[0].values)
    )


def matches_by_brute_force(index: Bm25Shard) -> list[tuple]:
    (terms, weights), queries = index.whole_weights(), index.queries()
    weight_matrix = np.zeros((terms.values.max() + 2, len(terms)), np.int64)
    weight_matrix[terms.values, terms.row_numbers()] = weights.values
    scores = np.array([weight_matrix[query].sum(axis=0) for query in queries])
    np.fill_diagonal(scores, 0)
    return [
        (query_id, row.argmax() if row.any() else None)
        for query_id, row in enumerate(scores)
    ]


@pytest.mark.parametrize("query_terms", [8, 32, 100])
def test_segment_finds_all_best_matches_while_pruning_most_documents(
    monkeypatch, query_terms
):
    add_rows = bm25_segment._add_rows
    scored_counts = []

    def add_rows_spy(table: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        sums = add_rows(table, row_indices)
        scored_counts.append(sums.size * (table.shape[1] == bm25_segment._LANE_DOCS))
        return sums

    monkeypatch.setattr(bm25_segment, "_add_rows", add_rows_spy)
    index = Bm25Shard(*make_overlapping_vocab_corpus(3000), query_terms)
    doc_ids = np.arange(3000)
    segment = bm25_segment.Segment.of([(doc_ids, *index.whole_weights())], query_terms)
    match_ids, scores = segment.best(doc_ids, index.queries(), np.zeros(3000, np.int64))
    assert [
        (n, match_ids[n] if scores[n] else None) for n in doc_ids
    ] == matches_by_brute_force(index)
    assert sum(scored_counts) < 3000**2 / 4

    rerun_ids, rerun_scores = segment.best(
        doc_ids, index.queries(), scores + doc_ids % 2
    )
    assert (rerun_scores == scores * (1 - doc_ids % 2)).all() and (
        rerun_ids == match_ids
    )[rerun_scores > 0].all()


def test_matches_and_ties_are_exact_across_segments_and_waves(spark, monkeypatch):
    monkeypatch.setattr("moderato.llm.best_matches._BUNDLE_QUERIES", 400)
    monkeypatch.setattr("moderato.llm.best_matches._SEGMENT_DOCS", 150)
    monkeypatch.setattr("moderato.llm.best_matches._WAVE_GROWTH", 2)
    ids, statistics = make_overlapping_vocab_corpus(600)
    rows = [
        (n, ids[n].tobytes()) for n in reversed(range(600)) for _ in range(1 + n % 2)
    ]
    matches = best_matches(
        spark.createDataFrame(rows, "doc_id long, ids binary"),
        statistics,
        np.dtype("<u2"),
        32,
    )
    assert values(matches) == matches_by_brute_force(Bm25Shard(ids, statistics, 32))


def test_query_emits_one_row_per_run_of_segments(spark, monkeypatch):
    ids, statistics = make_overlapping_vocab_corpus(600)
    docs = spark.createDataFrame(
        [(n, ids[n].tobytes()) for n in range(600)], "doc_id long, ids binary"
    ).repartition(16)
    map_in_arrow = type(docs).mapInArrow
    row_counts_by_wave = []
    original_conf = spark.conf.getAll

    def map_in_arrow_spy(*args):
        mapped = map_in_arrow(*args)
        if "match_id" in mapped.columns:
            row_counts_by_wave.append(Counter(values(mapped, "doc_id")))
        return mapped

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr("moderato.llm.best_matches._SEGMENT_DOCS", 40)
    matches = best_matches(docs, statistics, np.dtype("<u2"), 32)
    assert values(matches) == matches_by_brute_force(Bm25Shard(ids, statistics, 32))
    assert [max(counts.values()) for counts in row_counts_by_wave] == [1, 1]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("max_postings", [1, 130_000])
def test_splitting_a_segment_preserves_matches(max_postings):
    index = Bm25Shard(*make_overlapping_vocab_corpus(3000), 32)
    doc_ids = np.arange(3000)
    parts = list(
        bm25_segment.Segment.of([(doc_ids, *index.whole_weights())], 32).parts(
            max_postings
        )
    )
    assert len(parts) > 1 and all(
        len(part.terms) <= max_postings or len(part.borders) == 2 for part in parts
    )
    results = np.array(
        [
            part.best(doc_ids, index.queries(), np.zeros(3000, np.int64))
            for part in parts
        ]
    )
    best = [min(zip(-scores, match_ids)) for match_ids, scores in results.T]
    assert [
        (n, match if score else None) for n, (score, match) in enumerate(best)
    ] == matches_by_brute_force(index)


def test_low_scoring_queries_are_pruned_by_coarse_pooled_bounds(monkeypatch):
    add_rows = bm25_segment._add_rows
    addition_counts = []

    def add_rows_spy(table: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        addition_counts.append(row_indices.size * table.shape[1])
        return add_rows(table, row_indices)

    index = Bm25Shard(*make_overlapping_vocab_corpus(3000), 32)
    doc_ids = np.arange(3000)
    segment = bm25_segment.Segment.of([(doc_ids, *index.whole_weights())], 32)
    _, scores = segment.best(doc_ids, index.queries(), np.zeros(3000, np.int64))
    monkeypatch.setattr(bm25_segment, "_QUERIES_AT_ONCE", 256)
    monkeypatch.setattr(bm25_segment, "_add_rows", add_rows_spy)
    assert (segment.best(doc_ids, index.queries(), scores)[1] == scores).all()
    assert sum(addition_counts) < 32 * 3000**2 / 2


@pytest.mark.parametrize("max_bytes", [0, 500, 1 << 20])
def test_cached_pre_tokens_keep_their_ids_and_are_merged_once(
    vocabulary, monkeypatch, max_bytes
):
    merge, merge_counts = vocabulary.merge, Counter()

    def merge_spy(pre_tokens: pa.Array) -> Ragged:
        merge_counts.update(pre_tokens.to_pylist())
        return merge(pre_tokens)

    monkeypatch.setattr(type(vocabulary), "merge", staticmethod(merge_spy))
    caching_vocabulary = CachingVocabulary(vocabulary, max_bytes)
    encode = library_encoder(PACKING_VOCABULARY)
    for text in [text or "" for text in EDGE_CASE_TEXTS] * 2:
        assert caching_vocabulary.encode(pa.array([text])).values.tolist() == encode(
            text
        )
    assert (max(merge_counts.values()) == 1) == (max_bytes == 1 << 20)


@pytest.mark.parametrize("slot_bits", [1, 21])
def test_pre_token_cache_handles_hash_collisions(vocabulary, monkeypatch, slot_bits):
    monkeypatch.setattr(CachingVocabulary, "_SLOT_BITS", slot_bits)
    caching_vocabulary = CachingVocabulary(vocabulary)
    encode = library_encoder(PACKING_VOCABULARY)
    texts = [f"internat{middle}lisation \x00a a" for middle in ("iona", "oina", "aion")]
    for batch in (texts[:1], texts, [], [""], texts[::-1]):
        encoded = caching_vocabulary.encode(pa.array(batch, pa.string()))
        assert [ids.tolist() for ids in encoded] == list(map(encode, batch))


def test_unpickled_vocabularies_share_one_parsed_tokenizer(vocabulary):
    first, second = (pickle.loads(pickle.dumps(vocabulary)) for _ in range(2))
    assert first._library is second._library


def test_splits_punctuation_from_accented_and_cyrillic_words(vocabulary):
    pre_tokens = vocabulary.pre_tokens(
        pa.array([" café, café. мир! мир ×."])
    ).distinct.to_pylist()
    assert pre_tokens == [" café", ",", ".", " мир", "!", " ×."]
    texts = [f"a{chr(code_point)}.{chr(code_point)}\n\n" for code_point in range(0x600)]
    expected = list(map(library_encoder(PACKING_VOCABULARY), texts))
    assert [ids.tolist() for ids in vocabulary.encode(pa.array(texts))] == expected


def test_computes_token_ids_and_corpus_statistics_in_one_pass(spark, vocabulary):
    rng = random.Random(7)
    encode = library_encoder(PACKING_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 30, lang) for lang in ("aa", "bb", "cc") * 4),
    ]
    docs = spark.createDataFrame(
        [(n % 15, text or "") for n, text in enumerate(texts)],
        "doc_id long, text string",
    )
    eos_id = vocabulary.size
    id_dtype = np.dtype("<u2")
    tokenised, statistics = packing._tokenise(
        docs.repartition(6, "doc_id"), vocabulary, eos_id, eos_id + 1, id_dtype
    )
    expected = [np.array([*encode(text or ""), eos_id], id_dtype) for text in texts]
    assert values(tokenised, "doc_id", "ids") == sorted(
        (n % 15, ids.tobytes()) for n, ids in enumerate(expected)
    )
    assert (statistics.n_docs, statistics.n_tokens) == (
        len(texts),
        sum(map(len, expected)),
    )
    assert (
        statistics.docs_with_term.tolist()
        == np.bincount(np.concatenate(list(map(np.unique, expected)))).tolist()
    )


def test_score_upper_bounds_hold_without_copying_weights():
    rng = np.random.default_rng(8)
    weights = rng.integers(0, 300, (4000, 1024), np.uint16)
    term_indices = rng.integers(0, 4000, (32, 300))
    pools = bm25_segment._PooledScoreBounds(weights, weights.max(axis=0), 32)
    tracemalloc.start()
    try:
        bounds, (_, peak) = (
            pools._bounds(0, term_indices),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert (bounds >= weights[term_indices].sum(axis=0)).all() and peak < weights.nbytes


def test_match_chains_resolve_to_one_root_even_with_cycles(spark):
    edges = [
        (5, 6),
        (6, 7),
        (7, 5),
        (1, 7),
        (9, 5),
        (2, 1),
        (3, 2),
        (8, None),
        (4, 8),
        (0, None),
    ]
    trees = (
        build_match_trees(spark.createDataFrame(edges, "doc_id long, match_id long"))
        .orderBy("place")
        .collect()
    )
    assert [row.doc_id for row in trees] == [0, 5, 9, 7, 1, 2, 3, 6, 8, 4]
    assert [row.root for row in trees] == [0, *[5] * 7, 8, 8]


def test_shard_scores_match_bm25_formula_with_global_statistics():
    rng = random.Random(3)
    corpus = [rng.choices(range(30), k=rng.randint(1, 40)) for _ in range(50)]
    doc_freqs = Counter(term for terms in corpus for term in set(terms))
    n_tokens = sum(map(len, corpus))

    def compute_weight(term: int, terms: list[int]) -> float:
        idf = math.log(1 + (50 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return (
            idf
            * terms.count(term)
            * 2.2
            / (terms.count(term) + 1.2 * (0.25 + 0.75 * len(terms) * 50 / n_tokens))
        )

    statistics = CorpusStatistics(
        50, n_tokens, np.array([doc_freqs[term] for term in range(30)])
    )
    shard = Bm25Shard(
        Ragged.of_rows(corpus[:10], np.uint16), statistics, query_terms=30
    )
    for query_id in range(10):
        expected = [
            sum(compute_weight(term, terms) for term in set(corpus[query_id]))
            for terms in corpus[:10]
        ]
        assert shard.scores(query_id) == pytest.approx(expected)
