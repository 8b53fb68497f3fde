"""Sort-based exact deduplication using only built-in Spark functions.

Duplicates are detected by comparing full texts rather than hashes, so a hash collision can never drop a document.
"""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    first,
    lag,
    last,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from moderato.llm.frames import (
    ascii_lower,
    select_valid_documents,
    deduplicate_by,
    temp_column_name,
    sanitize_text,
)
from moderato.operators.scaling import HotKeys
from moderato.scratch import materialize

# Range boundaries are sampled from the text prefix and length, so their size is independent of the text size.
_SPLITTER_CHARS = 48
_RANGE_KEY = ("head", "n_bytes", "salt")


def find_exact_copies(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the id retained for its text), `group_size`, `kept` and `text_sha256` for each row.

    Texts are compared and hashed after ASCII lowercasing. Null and empty texts form a single group. Repeated rows
    count as duplicates, and only one of them is marked `kept`.
    """
    id_order = {"smallest": asc, "largest": desc}[keep]("doc_id")
    range_window = Window.partitionBy(*_RANGE_KEY).orderBy("content", id_order)
    running_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    runs = materialize(
        _range_partition(select_valid_documents(docs))
        .withColumn("content", ascii_lower(col("text")).cast("binary"))
        .withColumn(
            "kept", ~col("content").eqNullSafe(lag("content").over(range_window))
        )
        .select(
            *_RANGE_KEY,
            "doc_id",
            "kept",
            last(when(col("kept"), col("doc_id")), ignorenulls=True)
            .over(running_window)
            .alias("keep_id"),
            sha2("content", 256).alias("text_sha256"),
            when(col("kept") & col("salt").isNotNull(), col("content")).alias(
                "open_content"
            ),
        )
        .withColumn(
            "group_size", count("*").over(Window.partitionBy(*_RANGE_KEY, "keep_id"))
        )
        .drop("head", "n_bytes"),
        "runs",
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]

    # A salted text has one run of duplicates per salt. Merge the runs with a second sort over their first rows.
    text_window = Window.partitionBy("open_content").orderBy(id_order)
    text_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_runs = runs.where(col("open_content").isNotNull()).select(
        "keep_id",
        "text_sha256",
        first("doc_id").over(text_window).alias("winner"),
        F.sum("group_size").over(text_window).alias("total"),
    )
    is_retained = col("kept") & (col("doc_id") == col("winner"))
    salted = (
        runs.where(col("salt").isNotNull())
        .join(merged_runs, ["keep_id", "text_sha256"])
        .withColumns(
            {"keep_id": col("winner"), "group_size": col("total"), "kept": is_retained}
        )
    )
    return (
        runs.where(col("salt").isNull())
        .select(columns)
        .unionByName(salted.select(columns))
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the original rows retained by `find_exact_copies`: one per text, even if texts share a `doc_id`."""
    digest_col = temp_column_name(docs)
    retained_keys = (
        find_exact_copies(docs, keep)
        .where("kept")
        .select("doc_id", col("text_sha256").alias(digest_col))
    )
    # Make the join key non-nullable, or Spark would evaluate it twice: for a null filter and for the join.
    text_digest = coalesce(
        sha2(ascii_lower(sanitize_text()).cast("binary"), 256), lit("")
    )
    retained_docs = docs.withColumn(digest_col, text_digest).join(
        retained_keys, ["doc_id", digest_col], "left_semi"
    )
    return deduplicate_by(retained_docs, "doc_id", digest_col).drop(digest_col)


def _range_partition(docs: DataFrame) -> DataFrame:
    """Range-partition by normalised text prefix and byte length, salting hot keys to avoid skew."""
    prefix = ascii_lower(substring("text", 1, _SPLITTER_CHARS)).cast("binary")
    keyed = docs.withColumns({"head": prefix, "n_bytes": octet_length("text")})
    keyed = keyed.withColumn("key", struct("head", "n_bytes"))
    hot_keys = HotKeys.of(keyed, "key", ["doc_id"])
    salt = when(
        xxhash64("key").isin(list(hot_keys.hashes)),
        pmod(F.hash("doc_id"), lit(hot_keys.SALTS)),
    )
    return keyed.withColumn("salt", salt).drop("key").repartitionByRange(*_RANGE_KEY)
