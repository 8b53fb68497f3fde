"""Helpers for building small test corpora. All texts, words and labels are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi na ru te sa po ve di".split(),
    "bb": "sch ung ber eit ach zen för kle tzu wäh".split(),
    "cc": "ра ко ны ле ту ми за во ще ли".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    " ",
    "?! 42",
    "a",
    "İ K É ß 😀",
    "<s> <|endoftext|>",
    "x" * 30_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[n : n + 10]).capitalize() + "." for n in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 3]) for n in range(0, len(sentences), 3)
    )


def make_documents_df(spark: SparkSession, rows: list[str | dict | None]) -> DataFrame:
    """Build a documents DataFrame from texts or row dicts. `doc_id` defaults to the zero-based row index."""
    records = [
        {"doc_id": n} | (row if isinstance(row, dict) else {"text": row})
        for n, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(3)


def make_labels_df(
    spark: SparkSession, label_col: str, labels: dict[int, int | None]
) -> DataFrame:
    columns = {
        "doc_id": pa.array(list(labels), pa.int64()),
        label_col: pa.array(list(labels.values()), pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
