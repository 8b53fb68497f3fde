"""Replay of a stored table through a streaming job, to rebuild its output or test a change on historical data."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
)
from pyspark.sql.streaming import StreamingQuery

from moderato.files import Folder
from moderato.scratch import scratch_folder
from moderato.streaming.schedule import Schedule

_SLICE_COLUMN = "slice_no"

StartJob = Callable[[Schedule], StreamingQuery]


class RehearsedCrash(Exception):
    """An injected failure, raised after a micro-batch is written but before it is committed to the checkpoint."""


def crash(summary: Row) -> None:
    raise RehearsedCrash(f"after storing {summary}")


def _write_parquet(rows: DataFrame, path: str, subfolders: tuple[str, ...]) -> None:
    rows.write.partitionBy(*subfolders).parquet(path)


class Replay:
    """Splits a table into slices without modifying its rows, and moves them into the `inbox` folder one at a time.

    The job is started and stopped for each slice, so every replay also exercises checkpoint recovery.
    With `in_order_of`, slices are ordered ranges of that timestamp or numeric column. Otherwise rows are assigned
    round-robin, which spreads duplicates across slices and makes most rows arrive late.
    """

    def __init__(
        self,
        rows: DataFrame,
        in_order_of: str | None = None,
        slices: int = 3,
        write: Callable[[DataFrame, str, tuple[str, ...]], None] = _write_parquet,
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._work = Folder(self._spark, scratch_folder(self._spark, "replay"))
        self._work.create("inbox")
        self.inbox = self._work / "inbox"
        self.output = self._work / "output"
        self.schedule = Schedule(self._work / "checkpoint", interval_s=None)
        write(
            rows.withColumn(_SLICE_COLUMN, _assign_slice_no(rows, in_order_of, slices)),
            self._work / "waiting",
            (_SLICE_COLUMN,),
        )
        written = self._work.names("waiting")
        self._waiting = [
            f"{_SLICE_COLUMN}={n}"
            for n in range(slices)
            if f"{_SLICE_COLUMN}={n}" in written
        ]
        if not self._waiting:
            # Stage one empty micro-batch so that the job still creates its tables.
            self._waiting = [f"{_SLICE_COLUMN}=0"]
            write(rows, self._work / f"waiting/{_SLICE_COLUMN}=0", ())

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def arrive(self) -> None:
        """Move the next pending slice, if any, into `inbox`."""
        if self._waiting:
            name = self._waiting.pop(0)
            self._work.move(f"waiting/{name}", f"inbox/{name}")

    def run_next(self, start_job: StartJob) -> None:
        """Move the next slice into `inbox` and run the job until all available data is processed."""
        self.arrive()
        start_job(self.schedule).awaitTermination()

    def crash_in_next(self, start_job: StartJob) -> None:
        """Like `run_next`, but suppress the failure of a job that calls `crash` after writing a micro-batch."""
        try:
            self.run_next(start_job)
        except StreamingQueryException as exc:
            if RehearsedCrash.__name__ not in str(exc):
                raise

    def run_to_end(
        self, start_job: StartJob, alongside: "Replay | None" = None
    ) -> None:
        """Run the job on every remaining slice. `alongside` is an optional second input, replayed in lockstep."""
        other_pending = alongside._waiting if alongside else []
        for _ in range(max(len(self._waiting), len(other_pending), 1)):
            if alongside:
                alongside.arrive()
            self.run_next(start_job)


def _assign_slice_no(rows: DataFrame, in_order_of: str | None, slices: int) -> Column:
    if in_order_of is None:
        return pmod(monotonically_increasing_id(), lit(slices))
    sort_key = col(in_order_of).cast("bigint")
    boundaries = rows.agg(
        percentile_approx(sort_key, [n / slices for n in range(1, slices)], 100)
    ).first()[0]
    return sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries or []), lit(0)
    )
