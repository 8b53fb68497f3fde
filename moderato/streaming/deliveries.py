"""Streaming message deduplication with one state entry per offset range.

Offsets within a broker partition are consecutive, so a micro-batch touches few ranges. Each range's state is read and
written once, whereas `dropDuplicates` would do a state lookup and write for every message.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    shiftright,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from moderato.schemas import POSITION_COLUMNS

_RANGE_BITS = 14
_NULL_TIMESTAMP = -(1 << 63)
_DELIVERY_DTYPE = np.dtype([("place", "<i2"), ("micros", "<i8")])


def dedup_deliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate a `decode_records` stream, returning the same rows as `dedup_by_position`. State never expires."""
    micros = coalesce(unix_micros("record_ts"), lit(_NULL_TIMESTAMP)).alias("micros")
    # Encode timestamps as integers and text as binary so they round-trip through pandas unchanged.
    encoded = messages.select(
        *POSITION_COLUMNS, micros, col("text").cast("binary"), "blank"
    )
    columns = encoded.columns

    def dedup_range(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen = np.frombuffer(state.get[0] if state.exists else b"", _DELIVERY_DTYPE)
        for chunk in chunks:
            deliveries = np.append(
                seen,
                np.rec.fromarrays(
                    [chunk["place"], chunk["micros"]], dtype=_DELIVERY_DTYPE
                ),
            )
            is_first = ~pd.DataFrame(deliveries).duplicated().to_numpy()
            yield chunk.loc[is_first[len(seen) :], columns]
            seen = deliveries[is_first]
        state.update((seen.tobytes(),))

    offset_in_range = coalesce(
        pmod("record_offset", lit(1 << _RANGE_BITS)), lit(0)
    ).cast("short")
    with_ranges = encoded.withColumns(
        {"range": shiftright("record_offset", _RANGE_BITS), "place": offset_in_range}
    )
    deduped = with_ranges.groupBy(
        "range", "topic", "partition_no"
    ).applyInPandasWithState(
        dedup_range,
        encoded.schema.toNullable(),
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    record_ts = timestamp_micros(nullif("micros", lit(_NULL_TIMESTAMP))).alias(
        "record_ts"
    )
    return deduped.select(
        *POSITION_COLUMNS, record_ts, col("text").cast("string"), "blank"
    )
