"""Encode and decode messages: log records whose value is the UTF-8 JSON object {"text": ...}."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    to_json,
    when,
)

from moderato import defaults
from moderato.functions import json_values
from moderato.functions.text import is_blank
from moderato.operators.scaling import prevent_inlining
from moderato.schemas import POSITION_COLUMNS, POSITION_KEY

Topics = str | Iterable[str]

# Fast path for the payload producers write when a text needs no escaping. Most records match and skip JSON parsing.
_PLAIN_MESSAGE_PATTERN = r'\A\{"text": ?"([^"\\\x00-\x1f]++)"\}\z'


def parse_topics(topics: Topics) -> list[str]:
    """Parse topic names from a list or a comma-separated string."""
    raw_names = topics.split(",") if isinstance(topics, str) else topics
    names = [name.strip() for name in raw_names if name.strip()]
    if not names:
        raise ValueError("subscribe to at least one topic")
    return names


def filter_by_topics(
    records: DataFrame, topics: Topics = defaults.SUBSCRIBED_TOPICS
) -> DataFrame:
    return records.where(col("topic").isin(parse_topics(topics)))


def encode_messages(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with a JSON-encoded `record_value`. Non-ASCII characters are not escaped."""
    return texts.withColumn(
        "record_value", to_json(struct("text")).cast("binary")
    ).drop("text")


def extract_text(records: DataFrame) -> DataFrame:
    """Add `text`, which is null unless the value is a JSON object with a non-null member "text"."""
    # The regex functions and the JSON parser already replace invalid bytes.
    value = col("record_value").cast("string")
    plain_text = nullif(regexp_extract(value, _PLAIN_MESSAGE_PATTERN, 1), lit(""))
    parsed_text = when(
        json_values.is_json_object(value), json_values.get_first_member(value, "text")
    )
    return records.withColumn(
        "text", prevent_inlining(coalesce(plain_text, parsed_text))
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Return the records that contain a message, with its `text` and a `blank` flag. Duplicates are retained.

    Requires no shuffle, so callers can reduce each text to what they need before `dedup_by_position`.
    """
    return (
        extract_text(records)
        .where(col("text").isNotNull())
        .select(*POSITION_COLUMNS, "record_ts", "text", is_blank("text").alias("blank"))
    )


def dedup_by_position(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered records. Batch output is partitioned by position, ready for a join on that key.

    For streams, the key also includes `record_ts`, which duplicates share, so that a watermark on it can evict state.
    """
    return df.dropDuplicates(
        [*POSITION_KEY, "record_ts"] if df.isStreaming else POSITION_KEY
    )


def lookup_by_position(log: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join a small, bounded `lookup_df` to the log by position, pushing its offsets down to the log scan."""
    lookup_table = lookup_df.toArrow()
    # Build a single SQL string to avoid one JVM call per offset.
    offsets = ", ".join(
        f"{offset}L"
        for offset in sorted(set(lookup_table["record_offset"].to_pylist()))
    )
    candidates = log.where(f"record_offset IN ({offsets or 'NULL'})")
    return dedup_by_position(
        candidates.join(
            broadcast(lookup_df.sparkSession.createDataFrame(lookup_table)),
            POSITION_KEY,
        )
    )


def filter_by_offset_ranges(
    df: DataFrame, reference_df: DataFrame, max_ranges: int = 64
) -> DataFrame:
    """Filter `df` to the offset range of each topic partition in `reference_df`, allowing predicate pushdown.

    Falls back to a single global range if there are more than `max_ranges` partitions.
    """
    bounds = [F.min("record_offset").alias("low"), F.max("record_offset").alias("high")]
    ranges = (
        reference_df.groupBy("topic", "partition_no").agg(*bounds).take(max_ranges + 1)
    )
    if len(ranges) > max_ranges:
        return df.where(
            col("record_offset").between(*reference_df.agg(*bounds).first())
        )
    range_predicates = (
        (col("topic") == topic)
        & (col("partition_no") == partition_no)
        & col("record_offset").between(low, high)
        for topic, partition_no, low, high in ranges
    )
    return df.where(reduce(operator.or_, range_predicates, lit(False)))


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode and deduplicate records into one row per message. Texts are shuffled only if read downstream."""
    return dedup_by_position(decode_records(records))


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return unclassifiable records unchanged, with the first matching rejection `reason`. Duplicates are retained."""
    value = col("record_value").cast("string")
    reason = (
        when(coalesce(octet_length("record_value"), lit(0)) == 0, "no_value")
        .when(~json_values.is_json(value), "bad_json")
        .when(~json_values.opens_object(value), "not_object")
        .when(col("text").isNull(), "no_text")
        .otherwise("blank")
    )
    rejected = extract_text(records).where(col("text").isNull() | is_blank("text"))
    return rejected.withColumn("reason", reason).drop("text")
