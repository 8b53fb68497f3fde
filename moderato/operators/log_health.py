"""Health reports for the message log: record counts, offset gaps and frequent texts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from moderato.functions.clock import HOUR_S, floor_to
from moderato.operators.messages import lookup_by_position, dedup_by_position
from moderato.operators.routing import attribute_source
from moderato.operators.scaling import with_previous
from moderato.schemas import POSITION_COLUMNS
from moderato.scratch import materialize

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
_SKETCH_MERGE_GROUPS = 256


def summarize_topic_partitions(records: DataFrame) -> DataFrame:
    """Return the non-empty partitions and the distinct record count for each topic.

    Offsets are nearly contiguous, so they are counted with bitmaps: up to 64 offsets are shuffled as one long.
    """
    offset_bit = expr("shiftleft(1L, int(record_offset & 63))")
    bitmap_counts = records.groupBy(
        "topic", "partition_no", shiftright("record_offset", 6)
    ).agg(bit_count(bit_or(offset_bit)).alias("records"))
    partitions = sort_array(collect_set("partition_no"))
    return bitmap_counts.groupBy("topic").agg(
        array_join(partitions.cast("array<string>"), ",").alias("partition_list"),
        size(partitions).alias("partition_count"),
        F.sum("records").alias("records"),
    )


def find_offset_gaps(records: DataFrame, block_bits: int = 16) -> DataFrame:
    """Find missing offset ranges between adjacent records, sorting in blocks of 2^`block_bits` offsets."""
    offset = col("record_offset")
    prev_offset = col("previous.record_offset")
    adjacent_records = with_previous(
        records.select(*POSITION_COLUMNS, "record_ts"),
        keys=["topic", "partition_no"],
        order="record_offset",
        block=shiftright(offset, block_bits),
    )
    return adjacent_records.where(offset > prev_offset + 1).select(
        "topic",
        "partition_no",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        col("previous.record_ts").alias("before_ts"),
        col("record_ts").alias("after_ts"),
    )


def build_hourly_text_sketches(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the exact message count and a HyperLogLog `sketch` of the texts for each source and hour."""
    hashed = messages.select(
        *POSITION_COLUMNS,
        floor_to("record_ts", HOUR_S).alias("hour_start"),
        xxhash64("text").alias("text_hash"),
    )
    return (
        attribute_source(dedup_by_position(hashed), routes)
        .groupBy("source_name", "hour_start")
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg("text_hash", _HLL_REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_texts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct texts by source and hour, plus a rollup row with a null hour for each source."""
    return sketches.groupingSets(
        [["source_name", "hour_start"], ["source_name"]], "source_name", "hour_start"
    ).agg(
        F.sum("messages").alias("messages"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_texts"),
    )


def find_frequent_texts(messages: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every text that accounts for at least `min_share` of the messages, and none below half that share.

    Each task builds a fixed-size frequent-items sketch of text hashes, with an error below `min_share` / 4.
    The sketches are merged in two stages, so that no single task receives them all. The only texts shuffled
    are the heavy hitters (at most 2 / `min_share`), which are looked up by position.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(12 / min_share)
    hashed = materialize(
        messages.select(
            *POSITION_COLUMNS, xxhash64("text").alias("text_hash")
        ).distinct(),
        "hashes",
    )
    partial_sketches = hashed.groupBy(
        pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS))
    ).agg(
        count("*").alias("messages"),
        expr(f"approx_top_k_accumulate(text_hash, {max_tracked})").alias("sketch"),
    )
    # Group by a constant so that an empty log yields no rows. A global aggregate would fail on zero sketches.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("messages").alias("total_messages"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
        ).alias("top"),
    )
    candidates = merged.select(
        inline("top").alias("text_hash", "copies"), "total_messages"
    )
    heavy_hitters = candidates.where(
        col("copies") >= 0.75 * min_share * col("total_messages")
    )
    positions = hashed.join(broadcast(heavy_hitters), "text_hash").dropDuplicates(
        ["text_hash"]
    )
    return lookup_by_position(messages, positions).select(
        "text", "copies", "total_messages"
    )
