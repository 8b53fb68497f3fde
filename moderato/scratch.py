"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from moderato.files import ManagedFolder

_SCOPE: ContextVar[list[ManagedFolder]] = ContextVar("scratch scope")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder shared by all executors. It lasts until the enclosing `scratch_scope` or the application ends."""
    root = ManagedFolder(spark, _get_shared_root(spark))
    _SCOPE.get([]).append(root)
    return root.create_temporary(purpose)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so that they do not accumulate in streaming jobs."""
    roots: list[ManagedFolder] = []
    token = _SCOPE.set(roots)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for root in roots:
            root.remove_own(keep=set())


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss. It also gives the optimizer accurate size statistics
    for choosing join strategies.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. Partitions lost with an executor are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # In local mode, the system temp folder is shared. This subfolder is deleted when the application exits.
    sc.setCheckpointDir(
        ManagedFolder(spark, f"file:{tempfile.gettempdir()}").create_temporary(
            "moderato"
        )
    )
    return sc.getCheckpointDir()
