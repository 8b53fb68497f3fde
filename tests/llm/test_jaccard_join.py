"""The grouped prefix join against a comparison of all pairs. The texts are made up for the tests."""

import itertools
import random

import pytest

from moderato.llm import jaccard_join
from moderato.llm.components import connected_components
from moderato.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_prose,
    words_of,
)
from tests.support import values


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = words_of(ascii_lower(text))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(texts: list, width: int = 5, percent: int = 80) -> list[tuple]:
    shingle_sets = enumerate(get_shingles(text, width) for text in texts)
    overlaps = (
        (m, n, len(a & b), len(a | b))
        for (m, a), (n, b) in itertools.combinations(shingle_sets, 2)
        if a and b
    )
    return [pair for pair in overlaps if 100 * pair[2] >= percent * pair[3]]


def find_connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        return node if parent[node] == node else find_root(parent[node])

    for a, b, *_ in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def expected_components(texts: list, width: int = 5, percent: int = 80) -> list[tuple]:
    roots = find_connected_components(
        range(len(texts)), find_similar_pairs(texts, width, percent)
    )
    return [
        (n, len(get_shingles(text, width)), roots[n]) for n, text in enumerate(texts)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = words_of(text)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(1)
    passage = generate_prose(rng, 70)
    edit_chain = [generate_prose(rng, 80)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    originals = [generate_prose(rng, rng.randint(8, 150)) for _ in range(15)]
    near_duplicates = [
        apply_random_edits(rng, text, rng.randint(0, 5))
        for text in originals
        for _ in range(8)
    ]
    shared_prefix = [
        f"{passage} {generate_prose(rng, rng.randint(1, 40))}" for _ in range(30)
    ]
    near_threshold = [
        " ".join(map(str, range(start, start + n)))
        for start, n in [(0, 8), (0, 9), (50, 83), (50, 104)]
    ]
    short = [
        "a b",
        "A\tB ",
        "a b c",
        "a b c d",
        "a b c d e",
        "É é",
        "é é",
        "a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    corpus = (
        edit_chain
        + near_duplicates
        + shared_prefix
        + near_threshold
        + short
        + EDGE_CASE_TEXTS * 2
        + [originals[0].upper()] * 40
    )
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("width", "percent", "block_bytes"), [(5, 80, 1 << 20), (2, 55, 5000)]
)
def test_components_match_brute_force(spark, texts, width, percent, block_bytes):
    actual = JaccardJoin(width, percent, block_bytes).components(
        make_documents_df(spark, texts)
    )
    assert values(actual) == expected_components(texts, width, percent)


def test_pairs_and_membership_match_brute_force(spark, texts):
    pairs, membership = JaccardJoin().pairs(make_documents_df(spark, texts))
    doc_words = [words_of(ascii_lower(text)) for text in texts]
    canonical_ids = {
        n: doc_words.index(words) if words else n for n, words in enumerate(doc_words)
    }
    assert dict(values(membership)) == canonical_ids
    assert values(pairs) == [
        pair
        for pair in find_similar_pairs(texts)
        if {pair[0], pair[1]} <= set(canonical_ids.values())
    ]


def test_large_sparse_cluster_is_connected_without_comparing_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(2)
    n_compared = []
    original_verified = JaccardJoin._verified
    base_text = generate_prose(rng, 120)
    cluster = [
        f"{apply_random_edits(rng, base_text, rng.randint(2, 4))} end{n}"
        for n in range(700)
    ]

    def count_and_verify(self, pairs, members):
        n_compared.append(pairs.count())
        return original_verified(self, pairs, members)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    assert values(
        JaccardJoin().components(make_documents_df(spark, cluster))
    ) == expected_components(cluster)
    assert sum(n_compared) < 30 * len(cluster)


def test_pages_just_below_threshold_leave_no_postings_to_probe(spark, monkeypatch):
    template = generate_prose(random.Random(5), 100)
    posting_counts = []
    pages = [
        " ".join([template, *(f"own{n}x{k}" for k in range(16))]) for n in range(300)
    ]
    monkeypatch.setattr(
        jaccard_join,
        "_sample_saves_work",
        lambda postings, _: posting_counts.append(postings.count()),
    )
    assert values(
        JaccardJoin().components(make_documents_df(spark, pages))
    ) == expected_components(pages)
    assert posting_counts == [0]


def test_keeps_one_document_per_near_duplicate_cluster(spark):
    text = generate_prose(random.Random(3), 100)
    rows = [{"doc_id": 7, "text": text}] * 2 + [
        {"doc_id": 9, "text": f"{text} more"},
        {"doc_id": 1},
        {"doc_id": 2},
    ]
    rows.insert(
        0,
        {
            "doc_id": 7,
            "text": "~ a larger text under the same id, which the join never judged",
        },
    )
    assert values(
        JaccardJoin().drop_near_copies(make_documents_df(spark, rows)), "doc_id", "text"
    ) == [
        (1, None),
        (2, None),
        (7, text),
    ]


def test_connected_components_on_long_path_star_and_cycles(spark):
    path = random.Random(4).sample(range(-40, 40), 80)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    roots = find_connected_components(set(itertools.chain(*edges)), edges)
    actual = connected_components(
        spark.createDataFrame(edges, "doc_id long, other_id long")
    )
    assert values(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
