"""Ordered and keyed operations that stay parallel under heavy key skew.

A plain window sends all rows of a key to one task. That does not scale for a log partition, a source or a heavily
duplicated text, so these operations process bounded chunks of each key and combine their partial aggregates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from moderato.scratch import materialize


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition to the core count if the input has at most half that many partitions.

    Use before expensive per-row work. Large inputs already have enough partitions and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def prevent_inlining(expression: Column) -> Column:
    """Prevent predicate pushdown from inlining an expensive expression into downstream filters.

    Catalyst pushes a filter below a projection by inlining the expression, which is then evaluated twice. It
    does not push the filter below a generator.
    """
    return explode(array(expression))


def dedup_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each `key` within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side deduplication, so every copy of a heavily duplicated text would be
    shuffled to the same task.
    """

    def dedup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(dedup_batches, df.schema)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    block_filter: Column | None = None,
) -> DataFrame:
    """Add a `previous` struct with the non-key columns of the preceding row, by `order` within `keys`.

    Rows with the same `keys` and `order` must be identical, and are deduplicated. `block` must be non-decreasing
    in `order`. Each block is sorted independently, together with the last row of the preceding block. Rows in blocks
    excluded by `block_filter` are not returned or sorted, but can still be another row's `previous`.
    """
    value_columns = [name for name in df.columns if name not in keys]
    with_block = df.withColumn("block", block)
    boundary_rows = (
        with_block.groupBy(*keys, "block")
        .agg(*(max_by(name, order).alias(name) for name in value_columns))
        .withColumn(
            "block", lead("block").over(Window.partitionBy(*keys).orderBy("block"))
        )
        .where(col("block").isNotNull())
    )
    block_rows = (
        with_block if block_filter is None else with_block.where(block_filter)
    ).distinct()
    block_window = Window.partitionBy(*keys, "block").orderBy(order)
    return (
        block_rows.withColumn("is_own", lit(True))
        .unionByName(boundary_rows.withColumn("is_own", lit(False)))
        .withColumn("previous", lag(struct(*value_columns)).over(block_window))
        .where("is_own")
        .drop("block", "is_own")
    )


def with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running total of `amount` within `keys`, sorted by `order`, which must be unique.

    Range partitioning splits the rows into roughly equal partitions regardless of skew. Its boundaries are
    sampled, so the result is materialized before it is read twice. Only one subtotal per partition passes
    through a window over the whole key.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "slice_no", spark_partition_id()
        ),
        "slices",
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_key = struct(*keys, "slice_no")
    partition_offsets = (
        partitioned.groupBy(*keys, "slice_no")
        .agg(F.sum(amount).alias("slice_total"))
        .select(
            partition_key.alias("slice"),
            F.sum("slice_total").over(preceding_window).alias("carried"),
        )
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn("slice", partition_key)
        .join(partition_offsets, "slice")
        .select(
            *df.columns,
            (coalesce("carried", lit(0)) + F.sum(amount).over(running_window)).alias(
                name
            ),
        )
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based row number in `place`.

    Spark applies the limit in every map task before the shuffle, so a hot key shuffles at most `limit` rows
    per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= limit)


def top_n_overall(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows, with their 1-based row number in `place`. Per-task heaps avoid a full sort."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


@dataclass(frozen=True)
class HotKeys:
    """Values of the join key that account for roughly 0.1% of `total_rows` or more, used to salt skewed joins."""

    key: str
    spread_by: Sequence[str]
    hashes: Sequence[int]
    total_rows: int

    LIMIT = 1000
    SALTS = 256

    @classmethod
    def of(cls, df: DataFrame, key: str, spread_by: Sequence[str]) -> "HotKeys":
        """Detect hot keys with a fixed-size sketch. Estimation errors affect load balance, never correctness."""
        top_k = expr(f"approx_top_k(key_hash, {cls.LIMIT}, {4 * cls.LIMIT})")
        total, key_counts = (
            df.select(xxhash64(key).alias("key_hash")).agg(F.count("*"), top_k).first()
        )
        threshold = max(total / cls.LIMIT, cls.SALTS)
        return cls(
            key,
            spread_by,
            [key_hash for key_hash, count in key_counts if count >= threshold],
            total,
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a `lookup` of any size with one row per key, salting each hot key into `SALTS` buckets."""
        if not self.hashes:
            return df.join(lookup, self.key, how)
        is_hot = expr(f"xxhash64({self.key}) IN ({', '.join(map(str, self.hashes))})")
        num_salts = when(is_hot, self.SALTS).otherwise(1)
        salted = df.withColumn("salt", pmod(F.hash(*self.spread_by), num_salts))
        replicated_lookup = lookup.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated_lookup, [self.key, "salt"], how).drop("salt")


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: dict[str, int],
    bin_bits: int = 18,
) -> DataFrame:
    """Compute nearest-rank percentiles of the integer column `value`, one column each, grouped by non-null `keys`.

    A histogram locates the bin containing each rank, and only the distinct values in those bins are sorted: at
    most 2^`bin_bits` per bin, regardless of group size. `df` is read twice.
    """
    count, rank = col("count"), col("rank")

    def locate_ranks(
        counts_df: DataFrame, group_keys: Sequence[str], order: str
    ) -> DataFrame:
        """Return the row that covers each target rank, with the rank made relative to that row."""
        preceding_count = (
            F.sum(count).over(Window.partitionBy(*group_keys, "percent").orderBy(order))
            - count
        )
        return (
            counts_df.withColumn("rank", rank - preceding_count)
            .where(rank.between(1, count))
            .drop("count")
        )

    binned = df.withColumn("bin", shiftright(value, bin_bits))
    total = F.sum(count).over(Window.partitionBy(*keys))
    histogram = (
        binned.groupBy(*keys, "bin")
        .count()
        .withColumn("total", total)
        .withColumn("percent", explode(lit(sorted(set(percents.values())))))
        .select(
            *keys,
            "bin",
            "count",
            "percent",
            ceil(col("total") * col("percent") / 100).alias("rank"),
        )
    )
    # Materialize the few target bins so that Spark knows their size and can broadcast them instead of shuffling `df`.
    target_bins = materialize(locate_ranks(histogram, keys, "bin"), "bins")
    value_counts = (
        binned.join(target_bins, [*keys, "bin"])
        .groupBy(*keys, "percent", "rank", value)
        .count()
    )
    aggregates = (
        F.max(when(col("percent") == p, col(value))).alias(name)
        for name, p in percents.items()
    )
    return locate_ranks(value_counts, keys, value).groupBy(*keys).agg(*aggregates)
