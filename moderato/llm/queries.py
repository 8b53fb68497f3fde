"""Queries that take `(spark, data_dir)` and run each operator over all documents with its production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, size, to_json

from moderato.files import Folder
from moderato.llm.exact_dedup import find_exact_copies
from moderato.llm.frames import assign_fold
from moderato.llm.jaccard_join import JaccardJoin
from moderato.llm.language_id import fit_language_model, identify_languages
from moderato.llm.licenses import scan_licenses
from moderato.llm.mixing import plan_mix, assign_cyclic_weights
from moderato.llm.packing import pack_documents
from moderato.llm.quality_classifier import CoTraining
from moderato.llm.quality_rules import apply_quality_rules
from moderato.llm.token_counts import count_tokens
from moderato.llm.toxicity import fit_toxicity_model, score_toxicity
from moderato.llm.vocabularies import load_vocabulary
from moderato.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5

# Spark's minimum input split size.
_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small to yield one split per core."""
    docs = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )
    cores = spark.sparkContext.defaultParallelism
    is_small = Folder(spark, data_dir).size("documents.parquet") < cores * _SPLIT_BYTES
    return docs.repartition(cores, "doc_id") if is_small else docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 4,096-token context window."""
    return count_tokens(
        read_documents(spark, data_dir), load_vocabulary(COUNTING_VOCABULARY)
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin().components(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the latest document (largest id) in each group as kept."""
    return find_exact_copies(read_documents(spark, data_dir), keep="largest")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_documents(spark, data_dir), load_vocabulary(PACKING_VOCABULARY)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone. A third of the documents is held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(3) == 1
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size, within 0.5% per source."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, tolerance=0.005
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict quality probabilities from content, metadata and both combined. A fifth of the labels is held out."""
    held_out = assign_fold(5) == 0
    labels = read_labels(spark, data_dir).where(~held_out)
    scored = CoTraining().score_documents(read_documents(spark, data_dir), labels)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "kept",
        "content_score",
        "metadata_score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics with the results of the base rules and of outlier detection per language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = apply_quality_rules(read_documents(spark, data_dir))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. A fifth of the labels is held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(5) == 0
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, read_labels(spark, data_dir).where(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with match locations and wording differences as JSON."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        size("licenses").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        to_json("findings").alias("findings"),
    )
