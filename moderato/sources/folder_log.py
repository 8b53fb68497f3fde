"""A message log for running without a broker: `delivery=*/topic=*/partition_no=*` folders of Parquet files."""

import json
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from moderato import defaults
from moderato.files import ManagedFolder
from moderato.operators.messages import Topics, filter_by_topics
from moderato.schemas import TABLE_SCHEMAS
from moderato.sources.tables import create_file_stream_reader

_DELIVERY_PREFIX = "delivery="
_STAGED = "_staged"
_COMPLETE = "_complete"
_MERGED = "_merged"
_MERGES = "_merges"


@dataclass(frozen=True)
class LogState:
    """A log snapshot: the `merged` folder from the latest compaction and the `deliveries` appended since."""

    merge_no: int
    merged: str | None
    deliveries: list[str]
    superseded: list[str]


@dataclass(frozen=True)
class FolderLog:
    """A file-based log that supports concurrent producers and exactly-once appends for named deliveries.

    A delivery is staged, moved into place, and then marked complete. A retry resumes an interrupted move and is
    otherwise a no-op. Only a broker assigns offsets, so they stay null unless the records already have them.
    Additional columns are stored with each record; declare them in `extra_columns` to read them.

    Streams read only the deliveries, up to `max_files` files per micro-batch, and never the compacted output.
    """

    spark: SparkSession
    path: str
    extra_columns: str = ""
    max_files: int | None = None

    repeats_records = False
    has_positions = False

    def read_all(self) -> DataFrame:
        return self.read_state(self.state())

    def read_message_log(
        self, topics: Topics = defaults.SUBSCRIBED_TOPICS
    ) -> DataFrame:
        return filter_by_topics(self.read_all(), topics)

    def read_message_stream(
        self, topics: Topics = defaults.SUBSCRIBED_TOPICS
    ) -> DataFrame:
        """Stream the topics. A missing folder counts as an empty log, as a consumer may start before any producer."""
        self._folder.create()
        return filter_by_topics(
            create_file_stream_reader(self.spark, self.max_files)
            .schema(self._schema)
            .parquet(self.path),
            topics,
        )

    def write_messages(self, records: DataFrame, delivery: str | None = None) -> None:
        """Append the records, setting `record_ts` to the current timestamp if the column is missing."""
        folder = self._folder
        delivery = delivery or uuid4().hex
        staged_marker = f"{_STAGED}/{delivery}"
        complete_marker = f"{_COMPLETE}/{delivery}"
        if folder.exists(staged_marker) or folder.exists(complete_marker):
            # A replayed micro-batch must still be evaluated to update the stream's state store.
            records.write.format("noop").mode("append").save()
        else:
            if "record_ts" not in records.columns:
                records = records.withColumn("record_ts", current_timestamp())
            folder.create(_STAGED)
            folder.create(_COMPLETE)
            folder.write_text(staged_marker, self._write_aside(records, "_draft"))
        if not folder.exists(complete_marker):
            staging_dir = folder.read_text(staged_marker)
            if folder.exists(staging_dir):
                folder.merge_into(staging_dir, _DELIVERY_PREFIX + delivery)
            folder.move(staged_marker, complete_marker)

    def state(self) -> LogState:
        """Return the current log snapshot, excluding incomplete deliveries."""
        folder = self._folder
        entries = set(folder.names())
        in_progress = {_DELIVERY_PREFIX + name for name in folder.names(_STAGED)}
        manifests = folder.names(_MERGES)
        latest = (
            json.loads(folder.read_text(f"{_MERGES}/{manifests[-1]}"))
            if manifests
            else {}
        )
        stale_merges = {name for name in entries if name.startswith(_MERGED)} - {
            latest.get("merged")
        }
        superseded = entries & set(latest.get("superseded", [])) | stale_merges
        deliveries = (
            {name for name in entries if name.startswith(_DELIVERY_PREFIX)}
            - in_progress
            - superseded
        )
        return LogState(
            len(manifests), latest.get("merged"), sorted(deliveries), sorted(superseded)
        )

    def read_state(self, state: LogState) -> DataFrame:
        paths = [self._folder / name for name in state.deliveries]
        records = self.spark.read.schema(self._schema).option("basePath", self.path)
        records = (
            records.parquet(*paths)
            if paths
            else self.spark.createDataFrame([], self._schema).limit(0)
        )
        if state.merged:
            records = records.unionByName(
                self.spark.read.schema(self._schema).parquet(
                    self._folder / state.merged
                )
            )
        return records

    def replace_state(self, state: LogState, records: DataFrame) -> list[str]:
        """Atomically replace the folders in `state` with `records`. Later deliveries are preserved.

        Delete the superseded folders that this instance wrote and return the paths of the rest. Batch reads
        skip those folders, and they can be deleted once every stream has consumed them.
        """
        superseded = {
            *state.superseded,
            *state.deliveries,
            *filter(None, [state.merged]),
        }
        manifest = {
            "merged": self._write_aside(records, _MERGED),
            "superseded": sorted(superseded),
        }
        self._folder.create(_MERGES)
        self._folder.write_text(
            f"{_MERGES}/{state.merge_no + 1:012d}.json", json.dumps(manifest)
        )
        self._folder.remove_if_own(superseded)
        return [self._folder / name for name in self.state().superseded]

    def _write_aside(self, records: DataFrame, prefix: str) -> str:
        name = self._folder.new_name(prefix)
        records.write.partitionBy("topic", "partition_no").parquet(self._folder / name)
        return name

    @cached_property
    def _folder(self) -> ManagedFolder:
        return ManagedFolder(self.spark, self.path)

    @property
    def _schema(self) -> str:
        return ", ".join(
            filter(
                None,
                [TABLE_SCHEMAS["log_records"], "delivery string", self.extra_columns],
            )
        )
