"""Readers for the input tables, each stored as a `<name>.parquet` file or folder in a shared data directory."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from moderato.schemas import TABLE_SCHEMAS

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the file footers."""
    return read_rows(spark, table_path(data_dir, name), name)


def read_rows(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at `path` using the named table's schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_rows_stream(
    spark: SparkSession, path: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path` using the named table's schema."""
    return (
        create_file_stream_reader(spark, max_files)
        .schema(TABLE_SCHEMAS[name])
        .parquet(path, recursiveFileLookup=True)
    )


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    """Create a reader limited to `max_files` new files per micro-batch. The rest are read later, regardless of age."""
    # By default Spark ignores files over a week older than the newest, which could skip copied or deferred files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def with_listing_parallelism(
    spark: SparkSession, build_stream: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the file stream from `build_stream`, listing files with one task per core instead of one per file.

    On every micro-batch, a file stream reads this setting from the session that defined it. The stream is therefore
    built in an isolated session and shared through a global temp view, so `spark` runs it with its config unchanged.
    """
    stream_session = spark.newSession()
    view_name = f"files_{uuid4().hex}"
    settings = {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
    } | spark.conf.getAll
    for key, value in settings.items() - stream_session.conf.getAll.items():
        stream_session.conf.set(key, value)
    build_stream(stream_session).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
