"""Comment deduplication that limits state size by using a TTL or a Bloom filter."""

import logging
import math
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from moderato.functions.clock import (
    clamp_after_epoch,
    seconds_to_micros,
    micros_between,
    add_seconds,
    next_step_boundary,
)
from moderato.functions.text import digest
from moderato.operators.comments import clean_comments, dedup_texts
from moderato.scratch import cached
from moderato.sinks.batches import BatchTable
from moderato.sinks.versioned import VersionedTable
from moderato.streaming.schedule import Schedule, interval

logger = logging.getLogger(__name__)


class ExpiringDedup:
    """Emits a text unless it last occurred within `expiry_s` seconds. Pages must arrive in event-time order.

    `dropDuplicatesWithinWatermark` measures from the first occurrence rather than the last, and a session window
    emits only after it closes, so this uses tumbling windows of `expiry_s`. Only a text's first occurrence in a
    window can be emitted, and only its last occurrence in the previous window can suppress it. The state holds these
    two timestamps for each pair of adjacent windows, and the watermark evicts a pair one window after it ends.
    """

    def __init__(self, pages: DataFrame, output: str, expiry_s: float = 600):
        self.pages, self.expiry_s = pages, expiry_s
        self.sent = BatchTable(pages.sparkSession, output)

    def start(self, schedule: Schedule) -> StreamingQuery:
        window_s = self.expiry_s
        batch_ts = current_timestamp()
        is_later = col("in_later_period")
        window_end = next_step_boundary("fetched_at", window_s)
        window_pairs = (
            clean_comments(self.pages)
            .withColumn("in_later_period", explode(lit([True, False])))
            .withColumn(
                "pair_end",
                when(is_later, window_end).otherwise(add_seconds(window_end, window_s)),
            )
            .withColumns(
                {"event_time": clamp_after_epoch("pair_end"), "read_in": batch_ts}
            )
            # The latest pair ends up to two windows after the latest page.
            .withWatermark("event_time", interval(3 * window_s))
            .groupBy("text", "pair_end", "event_time")
            .agg(
                F.max(when(~is_later, col("fetched_at"))).alias("previous_at"),
                F.min(when(is_later, col("fetched_at"))).alias("sent_at"),
                F.min(when(is_later, col("read_in"))).alias("read_in"),
            )
        )
        has_expired = col("previous_at").isNull() | (
            micros_between("previous_at", "sent_at") > seconds_to_micros(window_s)
        )
        # Update mode re-emits a pair on every later occurrence, so keep it only in the micro-batch that read the first.
        deduplicated = window_pairs.where(has_expired & (col("read_in") == batch_ts))
        return schedule.start(
            deduplicated.select("text", "sent_at"), self.sent.append, "update"
        )


class ApproximateDedup:
    """Emits each text at most once. False positives drop well under 1% of new texts, regardless of volume.

    The state is a blocked Bloom filter: each text sets a few bits in one 64-bit word. Words are stored as table
    rows, so the filter is distributed and a lookup is a join. The first layer has a capacity of `expected_texts`.
    When a micro-batch would exceed the latest layer's capacity, a larger and sparser layer is added.
    """

    BITS_PER_TEXT = 24
    MORE_BITS_PER_LAYER = 8
    HASHES = 7

    def __init__(self, pages: DataFrame, output: str, expected_texts: int = 10_000):
        self.pages = pages
        self.expected_texts = max(expected_texts, 1)
        self.sent = BatchTable(pages.sparkSession, f"{output}/sent")
        self.seen = VersionedTable(
            pages.sparkSession, f"{output}/seen", key=["word_no"]
        )

    def start(self, schedule: Schedule) -> StreamingQuery:
        return schedule.start(clean_comments(self.pages), self._handle_batch)

    def _handle_batch(self, comments: DataFrame, batch_id: int) -> None:
        previous = self.seen.latest(batch_id)
        bloom_df = self.seen.read(previous) if previous else None
        capacities, free_capacity = (
            (previous.note["capacities"], previous.note["room"])
            if previous
            else ([], 0)
        )
        updated_bits = col("bits").bitwiseOR(col("mask"))
        with cached(
            dedup_texts(comments.withColumn("digest", digest("text")))
        ) as texts:
            matches = self._look_up(texts, bloom_df, self._layers(capacities)).where(
                updated_bits == col("bits")
            )
            new_texts = texts.join(matches, "digest", "left_anti")
            sent = self.sent.append(
                new_texts.select("text", "feed", "poll_id"), batch_id
            )

        sent_count = sent.count()
        if sent_count > free_capacity:
            free_capacity = max(sent_count, 2 * sum(capacities), self.expected_texts)
            capacities = [*capacities, free_capacity]
            logger.info("the memory of seen texts now has room for %d", sum(capacities))
        probes = self._look_up(
            sent.select(digest("text").alias("digest")),
            bloom_df,
            self._layers(capacities)[-1:],
        )
        updated_words = probes.groupBy("word_no").agg(
            bit_or(updated_bits).alias("bits")
        )
        self.seen.upsert(
            updated_words,
            batch_id,
            note={"capacities": capacities, "room": free_capacity - sent_count},
        )

    def _layers(self, capacities: list[int]) -> list[tuple[int, int]]:
        """Return the half-open range of word indices for each layer."""
        bits = (
            capacity * (self.BITS_PER_TEXT + i * self.MORE_BITS_PER_LAYER)
            for i, capacity in enumerate(capacities)
        )
        return list(
            pairwise(
                accumulate((math.ceil(num_bits / 64) for num_bits in bits), initial=0)
            )
        )

    def _look_up(
        self,
        texts: DataFrame,
        bloom_df: DataFrame | None,
        layers: list[tuple[int, int]],
    ) -> DataFrame:
        """Probe the Bloom filter, returning `word_no`, `mask` and the word's current `bits` per `digest` and layer."""
        bit_masks = (
            expr(f"shiftleft(1L, int(shiftright(bit_hash, {6 * n}) & 63))")
            for n in range(self.HASHES)
        )
        words = [
            start + pmod(xxhash64("digest", lit(start)), lit(end - start))
            for start, end in layers
        ]
        probes = (
            texts.select(
                "digest", explode(array(*words).cast("array<bigint>")).alias("word_no")
            )
            .withColumn("bit_hash", xxhash64("word_no", "digest"))
            .withColumn(
                "mask", reduce(lambda mask, bit: mask.bitwiseOR(bit), bit_masks)
            )
        )
        if bloom_df is None:
            return probes.withColumn("bits", lit(0))
        return probes.join(bloom_df, "word_no", "left").fillna({"bits": 0})
