"""A versioned Parquet table that supports atomic overwrites and upserts with concurrent readers.

Plain Parquet supports neither: an overwrite deletes before it writes. Here every write goes to a new folder and
becomes visible only once a small commit file references it. A crash before the commit leaves the table unchanged.
"""

import dataclasses
import json
import time
from collections import deque
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from moderato.files import ManagedFolder

_VERSION = "_version"


@dataclasses.dataclass(frozen=True)
class Commit:
    """A table snapshot: a base folder followed by its delta folders, oldest first."""

    version: int
    folders: list[str]
    schema: dict
    key: list[str]
    batch_id: int | None = None
    note: dict = dataclasses.field(default_factory=dict)


class VersionedTable:
    """A single-writer table at `path`. Upserts require a `key`, which is compared with null-safe equality.

    Streaming jobs pass their `batch_id` to reads and writes for idempotency. A replayed micro-batch reads the
    snapshot from before its first attempt, and its write supersedes that attempt.

    An upsert writes only the changed rows. When a commit exceeds `max_folders`, the newest folders are compacted.
    A writer deletes only its own files, and only after they have been superseded for `keep_s` seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        max_folders: int = 16,
        keep_s: float = 21_600,
    ):
        self.spark = spark
        self.key = list(key)
        self._max_folders = max_folders
        self._data = ManagedFolder(spark, path)
        self._commits = ManagedFolder(spark, self._data / "_commits")
        self._own_commits: deque[Commit] = deque()
        self._keep_s = keep_s
        self._committed_at: deque[float] = deque()

    def latest(self, before_batch: int | None = None) -> Commit | None:
        """Return the latest commit, skipping earlier attempts of the given micro-batch, or None for a new table."""
        for commit in self._history():
            if (
                before_batch is None
                or commit.batch_id is None
                or commit.batch_id < before_batch
            ):
                return commit
            if commit.batch_id > before_batch:
                raise ValueError(
                    f"{self._data.path} is ahead of this stream; it belongs to another checkpoint"
                )
        return None

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the snapshot at `commit`, defaulting to the latest. Later writes do not affect the result."""
        commit = commit or self.latest()
        if commit is None:
            raise FileNotFoundError(f"nothing has been written to {self._data.path}")
        schema = StructType.fromJson(commit.schema)
        base_path, *delta_paths = (self._data / name for name in commit.folders)
        base_df = self.spark.read.schema(schema).parquet(base_path)
        if not delta_paths:
            return base_df
        delta_df = self.spark.read.schema(
            f"{schema.toDDL()}, {_VERSION} bigint"
        ).parquet(*delta_paths)
        version_rank = row_number().over(
            Window.partitionBy(*commit.key).orderBy(desc(_VERSION))
        )
        latest_df = (
            delta_df.withColumn("_age", version_rank)
            .where(col("_age") == 1)
            .select(*schema.names)
        )
        join_condition = [
            base_df[name].eqNullSafe(delta_df[name]) for name in commit.key
        ]
        return base_df.join(delta_df, join_condition, "left_anti").unionByName(
            latest_df
        )

    def read_if_any(self, before_batch: int | None = None) -> DataFrame | None:
        commit = self.latest(before_batch)
        return self.read(commit) if commit else None

    def replace(
        self, df: DataFrame, batch_id: int | None = None, note: dict | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the new snapshot. `note` is stored as metadata in the commit."""
        return self.read(self._commit(df, [], batch_id, note))

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, note: dict | None = None
    ) -> None:
        """Upsert `df`, which must have at most one row per key. Table columns it lacks are filled with nulls."""
        if not self.key:
            raise ValueError("a table needs a key to be upserted")
        previous = self.latest(batch_id)
        if previous:
            missing_fields = (
                field
                for field in StructType.fromJson(previous.schema)
                if field.name not in df.columns
            )
            df = df.select(
                "*",
                *(
                    lit(None).cast(field.dataType).alias(field.name)
                    for field in missing_fields
                ),
            )
        commit = self._commit(df, previous.folders if previous else [], batch_id, note)
        if len(commit.folders) > self._max_folders:
            self._compact(commit)

    def _compact(self, commit: Commit) -> None:
        """Compact from the oldest folder no larger than all newer ones combined, so large ones are rarely rewritten."""
        sizes = [self._data.size(name) for name in commit.folders]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted_df = self.read(
            dataclasses.replace(commit, folders=commit.folders[start:])
        )
        self._commit(compacted_df, commit.folders[:start], commit.batch_id, commit.note)

    def _commit(
        self,
        df: DataFrame,
        existing_folders: list[str],
        batch_id: int | None,
        note: dict | None,
    ) -> Commit:
        latest_commit = self.latest()
        version = latest_commit.version + 1 if latest_commit else 1
        folder = self._data.new_name(f"v{version}")
        df.withColumn(_VERSION, lit(version).cast("bigint")).write.parquet(
            self._data / folder
        )
        schema = df.schema.toNullable().jsonValue()
        commit = Commit(
            version, [*existing_folders, folder], schema, self.key, batch_id, note or {}
        )
        self._commits.write_new(
            _file_name(version), json.dumps(dataclasses.asdict(commit))
        )
        self._own_commits.append(commit)
        self._committed_at.append(time.monotonic())
        self._remove_expired()
        return commit

    def _remove_expired(self) -> None:
        """Delete expired versions, always retaining the one before the latest micro-batch, which a replay needs."""
        latest_batch_id = self._own_commits[-1].batch_id
        while (
            len(self._own_commits) > 1
            and time.monotonic() - self._committed_at[1] >= self._keep_s
        ):
            if (
                latest_batch_id is not None
                and self._own_commits[1].batch_id == latest_batch_id
            ):
                break
            self._own_commits.popleft()
            self._committed_at.popleft()
        self._commits.remove_own(
            keep={_file_name(commit.version) for commit in self._own_commits}
        )
        self._data.remove_own(
            keep={name for commit in self._own_commits for name in commit.folders}
        )

    def _history(self) -> Iterator[Commit]:
        """Yield commits, newest first. The writer caches its last commit, which usually avoids a directory listing."""
        is_cached = self._own_commits and not self._commits.exists(
            _file_name(self._own_commits[-1].version + 1)
        )
        if is_cached:
            yield self._own_commits[-1]
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        for name in reversed(commit_files[:-1] if is_cached else commit_files):
            yield Commit(**json.loads(self._commits.read_text(name)))


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
