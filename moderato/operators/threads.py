"""Reconstruct reply threads from fetched comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    struct,
    when,
)

from moderato.classifiers.wordlist import WordList
from moderato.operators.comments import get_first_arrivals, flatten_listing
from moderato.operators.scaling import HotKeys, union_all
from moderato.scratch import materialize


def get_distinct_comments(pages: DataFrame, wordlist: WordList) -> DataFrame:
    """Deduplicate comments, keeping the first arrival, and return `name`, `parent_id` and a `toxic` flag."""
    comments = flatten_listing(pages, ("name", "parent_id", "body")).where(
        col("name").isNotNull()
    )
    deduped = get_first_arrivals(comments.drop("feed"), "name").withColumn(
        "text", coalesce("body", lit(""))
    )
    return wordlist.with_hits(deduped).select(
        "name", "parent_id", (size("hit_terms") > 0).alias("toxic")
    )


def compute_thread_toxicity(comments: DataFrame) -> DataFrame:
    """Compute each thread's size, depth, toxic comment count and number of toxic replies to toxic comments.

    A comment whose parent was never fetched is a root. Comments in or descended from a cycle have no root and are
    dropped. Joins to ancestors are salted, since one comment may have a large share of all replies.
    """
    comments = materialize(comments, "comments")
    parents = comments.select(
        col("name").alias("parent_id"), col("toxic").alias("toxic_parent")
    )
    is_root = col("toxic_parent").isNull()
    hot_keys = HotKeys.of(comments, "parent_id", spread_by=["name"])
    links = hot_keys.join(comments, parents, "left").select(
        "name",
        when(is_root, col("name")).otherwise(col("parent_id")).alias("ancestor"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        is_root.alias("at_root"),
        "toxic",
        (col("toxic") & col("toxic_parent")).alias("toxic_exchange"),
    )
    return (
        _resolve_roots(links)
        .groupBy(col("ancestor").alias("root_name"))
        .agg(
            count("*").alias("comments"),
            count_if("toxic").alias("toxic_comments"),
            count_if("toxic_exchange").alias("toxic_exchanges"),
            F.max("depth").cast("int").alias("max_depth"),
        )
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve roots by pointer doubling: each iteration replaces a comment's `ancestor` with that ancestor's own.

    A chain of depth d takes about log2(d) iterations, and each materializes only the previously unresolved comments.
    If any of those can reach a root, the one nearest to it resolves in the next iteration, so an iteration that
    makes no progress means only cycles and their descendants remain.
    """
    resolved_dfs, prev_unresolved_count = [], None
    while True:
        links = materialize(links, "links")
        resolved_dfs.append(links.where("at_root"))
        unresolved = links.where(~col("at_root"))
        hot_keys = HotKeys.of(unresolved, "ancestor", spread_by=["name"])
        if hot_keys.total_rows in (0, prev_unresolved_count):
            return union_all(resolved_dfs)
        prev_unresolved_count = hot_keys.total_rows
        ancestor_lookup = union_all([*resolved_dfs, unresolved]).select(
            col("name").alias("ancestor"),
            struct("ancestor", "depth", "at_root").alias("step"),
        )
        updated_columns = {
            "ancestor": col("step.ancestor"),
            "depth": col("depth") + col("step.depth"),
            "at_root": col("step.at_root"),
        }
        links = (
            hot_keys.join(unresolved, ancestor_lookup)
            .withColumns(updated_columns)
            .drop("step")
        )
