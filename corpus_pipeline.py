"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --py-files moderato.zip corpus_pipeline.py DATA OUTPUT

Each stage takes `(spark, docs, sf_dir)`. Its output is materialized as Parquet in the shared `spark.checkpoint.dir`
directory and read back by the next stage, so losing an executor recomputes at most the current stage. Every stage
except the last preserves the columns of `docs`, and every stage drops rows with a null `doc_id`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from moderato.llm.exact_dedup import drop_exact_duplicates
from moderato.llm.jaccard_join import JaccardJoin
from moderato.llm.language_id import fit_language_model, filter_identified_languages
from moderato.llm.mixing import plan_mix, assign_cyclic_weights, apply_mix_plan
from moderato.llm.packing import pack_documents
from moderato.llm.queries import (
    MIX_BUDGET,
    PACKING_VOCABULARY,
    SOURCE_WEIGHTS,
    read_documents,
)
from moderato.llm.vocabularies import load_vocabulary
from moderato.scratch import materialize
from moderato.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match any language in the corpus."""
    return filter_identified_languages(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return JaccardJoin().drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each at most twice, so that per-source word counts follow the source weights."""
    return apply_mix_plan(
        docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every document copy into chunks, with their ids, and pack them into 1,024-token sequences."""
    return pack_documents(docs, load_vocabulary(PACKING_VOCABULARY))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
