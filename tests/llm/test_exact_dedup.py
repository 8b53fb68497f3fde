"""The content sort against a dictionary of texts. The texts are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id

from moderato.llm import exact_dedup
from moderato.llm.frames import select_valid_documents, deduplicate_by
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, make_documents_df
from tests.support import values

COMMON_PREFIX = (
    "The same beginning for many different texts, longer than any splitter: "
)
FLOOD = ["flood", "FLOOD", "Flood"] * 400
TEXTS = [
    *FLOOD,
    *(f"{COMMON_PREFIX}{n % 450:03d}" for n in range(600)),
    *EDGE_CASE_TEXTS * 2,
    "É",
    "é",
    "K",
    "k",
    "K",
    "k ",
]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_exact_duplicates_including_salted_keys(spark, keep, choose):
    groups = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        groups[ascii_lower(text)].append(doc_id)
    assert values(
        exact_dedup.find_exact_copies(make_documents_df(spark, TEXTS), keep)
    ) == sorted(
        (
            doc_id,
            choose(ids),
            len(ids),
            doc_id == choose(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_hot_key_is_spread_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partition_sizes = (
        exact_dedup._range_partition(
            select_valid_documents(make_documents_df(session, FLOOD))
        )
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(values(partition_sizes, "count")) < (len(FLOOD) / 4,)


def test_keeps_one_copy_of_duplicate_rows(spark):
    docs = make_documents_df(
        spark,
        [{"doc_id": 5, "text": "a"}] * 300
        + [{"doc_id": 6, "text": "A"}, *[{"doc_id": 7}] * 2],
    )
    deduped = exact_dedup.find_exact_copies(docs).where("kept")
    assert values(deduped, "doc_id", "group_size") == [(5, 301), (7, 2)]
    assert values(exact_dedup.drop_exact_duplicates(docs), "doc_id", "text") == [
        (5, "a"),
        (7, None),
    ]


def test_keeps_one_row_per_text_when_doc_ids_collide(spark):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [(5, "a"), (5, "b"), (5, "c"), (5, "C"), (6, "A")]
    ]
    deduped = exact_dedup.drop_exact_duplicates(
        make_documents_df(spark, rows), keep="largest"
    )
    assert values(deduped, "doc_id", "text") == [(5, "C"), (5, "b"), (6, "A")]


def test_deduplicate_by_is_independent_of_row_order(spark):
    rows = [
        {"doc_id": 1, "text": text, "source": source}
        for text in "ba"
        for source in "wxyz"
    ]
    unorderable_col = create_map(lit("from"), "source")
    inputs = (
        make_documents_df(spark, ordering).withColumn("tags", unorderable_col)
        for ordering in (rows, rows[::-1])
    )
    forward, backward = (deduplicate_by(docs, "doc_id").collect() for docs in inputs)
    assert forward == backward and [row.text for row in forward] == ["a"]
