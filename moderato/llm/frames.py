"""Column expressions and DataFrame transformations shared across operators. None of them run Python on executors."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    tanh,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from moderato.scratch import materialize, scratch_folder, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Row limit for broadcasting an aggregate by source, language or label.
MAX_BROADCAST_ROWS = 50_000

# Approximate maximum number of blocks or shards per task, regardless of the shuffle partition setting.
_GROUPS_PER_TASK = 64


def sanitize_text(col_name: str = "text") -> Column:
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def select_valid_documents(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `doc_id`, `text` as non-null valid UTF-8, and `extra_cols` from rows with a non-null id."""
    valid_docs = docs.where(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols,
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than any in `df`, so it cannot collide."""
    return "_" * (max(map(len, df.columns)) + 1)


def deduplicate_by(docs: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the smallest `text` unchanged.

    Ties are broken by a hash of the other columns, so the result is deterministic across partitionings and task
    retries. Each task deduplicates locally before the shuffle.
    """
    rank_col = temp_column_name(docs)
    hashed = docs.withColumn(
        rank_col, xxhash64(to_json(struct("*").dropFields("text")))
    )
    ranked = hashed.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy("text", rank_col))
    )
    return ranked.where(col(rank_col) == 1).drop(rank_col)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which is several times faster than `translate`."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`. Used directly in a lambda, it is evaluated per element."""
    return transform(array(value), func)[0]


def deterministic_uniform(*keys: str | Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on `keys`, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def assign_fold(n_folds: int) -> Column:
    """Return the document's zero-based fold for holdout splits. Reproducible in any tool that supports CRC-32."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized aggregate and broadcast it if small. Otherwise, rely on the join's own skew handling."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def group_evenly(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by `group_col`, an int below `n_groups`, assigning groups round-robin to balance the load across tasks."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(n_groups, max(shuffle_partitions, n_groups // _GROUPS_PER_TASK))
    return df.repartitionById(n_tasks, group_col).groupBy(group_col)


def materialize_and_clean_up(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    path = f"{scratch_folder(spark, purpose)}/rows"
    with scratch_scope():
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def sample_balanced_by_label(
    df: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows of `df` with their `label`, roughly balanced across labels with enough rows.

    `weight` restores the original label distribution. Null labels are ignored, and a `doc_id` with several labels
    takes the largest. Sampling runs on ids, so only the selected rows are shuffled.
    """
    doc_labels = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    doc_labels = materialize(
        doc_labels.join(df.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    label_counts = materialize(doc_labels.groupBy("label").count(), "label-sizes")
    priority = deterministic_uniform("doc_id", lit("sample")) * col("count")
    sample = doc_labels.join(broadcast_if_small(label_counts), "label").withColumn(
        "priority", priority
    )
    sample = materialize(sample.orderBy("priority", "doc_id").limit(max_rows), "sample")
    # The maximum sampled priority approximates the sample size per label. Smaller labels are included in full.
    quota = max(sample.agg(F.max("priority")).first()[0] or 0.0, 1.0)
    weighted_ids = sample.select(
        "doc_id", "label", greatest(col("count") / quota, lit(1.0)).alias("weight")
    )
    return df.join(broadcast(weighted_ids), "doc_id").dropDuplicates(["doc_id"])
