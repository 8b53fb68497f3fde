"""Tests for every operator and stage on synthetic edge-case rows and on an empty DataFrame."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from corpus_pipeline import STAGES
from moderato.llm.exact_dedup import find_exact_copies
from moderato.llm.language_id import fit_language_model, identify_languages
from moderato.llm.licenses import scan_licenses
from moderato.llm.quality_classifier import CoTraining
from moderato.llm.quality_rules import apply_quality_rules
from moderato.llm.queries import COUNTING_VOCABULARY
from moderato.llm.token_counts import count_tokens
from moderato.llm.toxicity import fit_toxicity_model, score_toxicity
from moderato.llm.vocabularies import load_vocabulary
from tests.llm.support import make_documents_df
from tests.support import run_side_by_side, values

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "block categories content copies count digest ids keep_id kept key label n_bytes n_words point prefix row salt "
    "score shard size stratum taken target topic weight words"
).split()

LONG_TEXT = " ".join(f"w{n}" for n in range(60_000))
ROWS = [
    *[{"doc_id": -1, "text": "the same row twice", "lang": "en", "source": "a"}] * 2,
    {"doc_id": None, "text": "a row without an id", "lang": "en", "source": "a"},
    {"doc_id": 0},
    {"doc_id": 1, "text": "", "lang": "en"},
    {"doc_id": 2, "text": "broken bytes follow", "source": "a"},
    {
        "doc_id": 2**63 - 1,
        "text": LONG_TEXT,
        "lang": "en",
        "source": "a",
        "n_chars": -5,
    },
]
ALL_DOC_IDS = [-1, -1, 0, 1, 2, 2**63 - 1]


def _make_labels_df(docs: DataFrame) -> DataFrame:
    label = when(col("doc_id") <= 1, col("doc_id") + 1).cast("int")
    return docs.select("doc_id", label.alias("toxic"), label.alias("quality"))


def _make_stage_operator(name: str):
    return lambda docs: dict(STAGES)[name](docs.sparkSession, docs, "unused")


# name -> (operator, expected doc IDs for ROWS). The IDs are a list, or a set if the operator may repeat rows.
OPERATORS = {
    "token counts": (
        lambda docs: count_tokens(docs, load_vocabulary(COUNTING_VOCABULARY)),
        ALL_DOC_IDS,
    ),
    "exact copies": (find_exact_copies, ALL_DOC_IDS),
    "languages": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        ALL_DOC_IDS,
    ),
    "quality scores": (
        lambda docs: CoTraining(rounds=1).score_documents(docs, _make_labels_df(docs)),
        ALL_DOC_IDS,
    ),
    "quality rules": (apply_quality_rules, ALL_DOC_IDS),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, fit_toxicity_model(docs, _make_labels_df(docs))
        ),
        ALL_DOC_IDS,
    ),
    "licences": (scan_licenses, ALL_DOC_IDS),
    "language_id": (_make_stage_operator("language_id"), [-1, -1, 2, 2**63 - 1]),
    "exact_dedup": (_make_stage_operator("exact_dedup"), [-1, 1, 2, 2**63 - 1]),
    "jaccard_join": (_make_stage_operator("jaccard_join"), [-1, 0, 1, 2, 2**63 - 1]),
    "source_mix": (_make_stage_operator("source_mix"), {-1, 2, 2**63 - 1}),
    "packing": (_make_stage_operator("packing"), set(ALL_DOC_IDS)),
}


@pytest.fixture(scope="module")
def runs(spark, request):
    def check_operator(name: str) -> None:
        operator, expected = OPERATORS[name]
        invalid_utf8 = concat(col("text").cast("binary"), lit(b" \xff\xc3")).cast(
            "string"
        )
        docs = make_documents_df(spark.newSession(), ROWS).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
        )
        docs = docs.withColumn(
            "text", when(col("doc_id") == 2, invalid_utf8).otherwise(col("text"))
        )
        result_df = operator(docs)
        empty_df = operator(docs.limit(0))
        assert (
            type(expected)(doc_id for (doc_id,) in values(result_df, "doc_id"))
            == expected
        )
        assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
        if name in dict(STAGES[:-1]):
            assert (
                result_df.dtypes == docs.dtypes and result_df.subtract(docs).isEmpty()
            )
        else:
            assert result_df.toArrow().num_rows >= len(expected)

    with run_side_by_side(request, check_operator) as futures:
        yield futures


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_extra_columns_and_empty_input(runs, request, name):
    runs[request.node.name].result()
