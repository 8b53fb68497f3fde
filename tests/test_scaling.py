"""Test the skew-resistant operators against the equivalent plain window functions and joins."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from moderato.operators import scaling
from tests.support import values


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: about half the keys are "hot", some are null, and the positions have large gaps."""
    rng = random.Random(3)
    positions = rng.sample([*range(-900, 900), *range(50_000, 50_900)], 2000)
    data = [
        (rng.choice(["hot", "hot", "hot", "a", "b", None]), pos, rng.randint(-500, 500))
        for pos in positions
    ]
    return spark.createDataFrame(
        [*data, ("single", 0, 7)], "key string, position bigint, amount bigint"
    )


def make_position_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.mark.parametrize("block_bits", [0, 5, 40])
def test_with_previous_matches_lag_despite_empty_blocks_and_duplicates(
    rows, block_bits
):
    actual_df = scaling.with_previous(
        rows.union(rows), ["key"], "position", shiftright("position", block_bits)
    )
    expected_df = rows.select(
        "key", "position", lag("amount").over(make_position_window())
    )
    assert values(actual_df, "key", "position", "previous.amount") == values(
        expected_df
    )


def test_running_totals_continue_across_partitions(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual_df = scaling.with_running_total(
            rows, "total", col("amount"), order=["position"], keys=["key"]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(actual_df.inputFiles()) > 1
    assert values(actual_df) == values(
        rows.withColumn("total", F.sum("amount").over(make_position_window()))
    )


@pytest.mark.parametrize("bin_bits", [0, 4, 18])
def test_percentiles_are_exact(rows, bin_bits):
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    non_null_df = rows.dropna()
    expected = [
        (
            key,
            *(
                amounts[math.ceil(len(amounts) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, amounts in values(
            non_null_df.groupBy("key").agg(sort_array(collect_list("amount")))
        )
    ]
    assert (
        values(
            scaling.compute_exact_percentiles(
                non_null_df, ["key"], "amount", percentiles, bin_bits
            )
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("single", 2), ("absent", 3)], "key string, found int"
    )
    hot_keys = scaling.HotKeys.of(rows, "key", spread_by=["position"])
    assert values(hot_keys.join(rows, lookup_df, how)) == values(
        rows.join(lookup_df, "key", how)
    )


def test_only_frequent_keys_are_hot(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") < 10_000, -1).otherwise(col("id"))
    )
    hot_key_hash = skewed_df.select(xxhash64("key")).first()[0]
    assert scaling.HotKeys.of(skewed_df, "key", spread_by=["id"]).hashes == [
        hot_key_hash
    ]


def test_dedup_within_batches_removes_duplicates_and_preserves_all_keys(rows):
    deduplicated_df = scaling.dedup_within_batches(rows.coalesce(1), "key")
    assert values(deduplicated_df, "key") == values(rows.select("key").distinct())
    assert set(values(deduplicated_df)) <= set(values(rows))


def test_repartition_to_cores_skips_shuffle_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert scaling.repartition_to_cores(df) is df
