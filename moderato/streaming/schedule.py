"""Trigger, checkpoint and state store configuration for streaming jobs."""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moderato import defaults
from moderato.files import Folder
from moderato.scratch import scratch_scope
from moderato.session import with_settings

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_QUERY_START_LOCK = threading.Lock()

# Keep state off-heap in RocksDB and upload only the changelog with each micro-batch. Row count tracking for the
# progress report is disabled because it costs a lookup before every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings sized to the cluster's core count. By default, state is permanently split into 200 partitions, and a
# micro-batch that reads a list of files launches one task per file just for file listing.
_PER_CORE_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


@dataclass(frozen=True)
class Schedule:
    """Run configuration for a streaming job. `checkpoint` is a folder on shared storage, exclusive to one job.

    If `interval_s` is None, the job processes all available data and then stops.

    By default there is no watermark, so late rows are always accepted and state is never evicted. `horizon_s` sets
    a watermark delay to bound state: rows further than this behind the latest are dropped, and their state is evicted.
    """

    checkpoint: str
    interval_s: float | None = defaults.TRIGGER_INTERVAL_S
    horizon_s: float | None = None

    def within_horizon(self, stream: DataFrame, event_time_col: str) -> DataFrame:
        return (
            stream
            if self.horizon_s is None
            else stream.withWatermark(event_time_col, interval(self.horizon_s))
        )

    def start(
        self,
        stream: DataFrame,
        handle_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
        settings: dict[str, str] | None = None,
    ) -> StreamingQuery:
        """Run `handle_batch` on each micro-batch. If it raises, the job stops and the batch is retried on restart."""
        spark = stream.sparkSession
        aqe_settings = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution for stateful streams. Restore it for the downstream batch
            # work, which needs it to split skewed joins and avoid writing many small files.
            with with_settings(batch.sparkSession, aqe_settings), scratch_scope():
                handle_batch(batch, batch_id)

        trigger = (
            {"availableNow": True}
            if self.interval_s is None
            else {"processingTime": interval(self.interval_s)}
        )
        parallelism_settings = dict.fromkeys(
            _PER_CORE_SETTINGS, str(spark.sparkContext.defaultParallelism)
        )
        with _apply_default_settings(
            spark, _STATE_SETTINGS | parallelism_settings | (settings or {})
        ):
            writer = (
                stream.writeStream.foreachBatch(run_batch)
                .outputMode(output_mode)
                .trigger(**trigger)
            )
            return writer.start(checkpointLocation=self.checkpoint)

    def has_state_per_row(self, spark: SparkSession) -> bool:
        """Return whether the checkpoint contains `dropDuplicates` state."""
        if not Folder(spark, self.checkpoint).exists("state"):
            return False
        return (
            not spark.read.format("state-metadata")
            .load(self.checkpoint)
            .where("operatorName = 'dedupe'")
            .isEmpty()
        )

    def delivery(self, spark: SparkSession, batch_id: int) -> str:
        """Return a micro-batch identifier that is stable across restarts and unique across jobs."""
        query_id = json.loads(Folder(spark, self.checkpoint).read_text("metadata"))[
            "id"
        ]
        return f"{query_id}-{batch_id}"


def interval(seconds: float) -> str:
    return f"{round(seconds * 1000)} milliseconds"


@contextmanager
def _apply_default_settings(
    spark: SparkSession, proposed: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the session has not set. A query copies them at startup, so they need not persist."""
    with _QUERY_START_LOCK, with_settings(
        spark,
        {key: proposed[key] for key in proposed if spark.conf.get(key, None) is None},
    ):
        yield
