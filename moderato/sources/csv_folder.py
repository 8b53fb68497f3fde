"""Reader for a folder or object-store prefix of UTF-8 CSV dumps, each with its own header."""

import logging
import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    timestamp_micros,
    to_json,
    unhex,
    unix_micros,
    url_decode,
)

from moderato import defaults
from moderato.files import Folder, escape_glob
from moderato.operators.csv_cells import filter_cell_rows, parse_blocks, parse_documents
from moderato.operators.scaling import union_all
from moderato.sources.tables import create_file_stream_reader, with_listing_parallelism

logger = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"

# File extensions that Hadoop uses to select a compression codec.
_COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"

# Metadata stored in a restored dump's path as hex-encoded JSON, split into folder names valid on any file system.
_IDENTITY_SCHEMA = "k string, s string, t bigint"
_MAX_NAME_CHARS = 240

# Spark lists a folder's entries in parallel only if there are more than 32.
_MIN_SHARDS = 48


@dataclass(frozen=True)
class CsvFolder:
    """Reads the CSV dumps under `path`. A dump's `object_key` is its relative path; `source_name` is its producer.

    Set `restored` for dumps written by `restore_objects` to recover their archived key, source and modification time.

    Uncompressed files up to `whole_file_bytes` are parsed by one task each, without a shuffle. Larger files and all
    compressed files are read line by line and parsed in blocks of `block_lines`, so no file has to fit in one task.
    """

    spark: SparkSession
    path: str
    column: str = defaults.CSV_TEXT_COLUMN
    source_name: str = defaults.CSV_SOURCE
    restored: bool = False
    whole_file_bytes: int = 32 * 2**20
    block_lines: int = 4096
    skip_hidden: bool = False

    def read_csv_texts(self) -> DataFrame:
        """Return the non-empty cells of all dumps, with columns object_key, source_name, seq and text."""
        self.check_names()
        return filter_cell_rows(self.parse()).select(
            "object_key", "source_name", "seq", "text"
        )

    def parse(self, paths: list[str] | None = None) -> DataFrame:
        """Parse all dumps, or only those at `paths`, into the `csv_cells` row format, with at least one row per dump.

        Spark skips zero-byte files, which loses no data.
        """
        input_paths = [escape_glob(path) for path in paths or [self.path]]
        files = self.spark.read.format("binaryFile").load(
            input_paths, recursiveFileLookup=True
        )
        is_large = col("_metadata.file_size") > self.whole_file_bytes
        use_blocks = is_large | col("_metadata.file_name").rlike(_COMPRESSED)
        documents = files.where(~use_blocks).select(
            _file_metadata(), col("content").cast("string").alias("csv_text")
        )
        parsed_dfs = [parse_documents(self._identify(documents), self.column)]
        block_files = files.where(use_blocks).select(_file_metadata())
        if not block_files.isEmpty():
            lines = self.spark.read.text(input_paths, recursiveFileLookup=True).where(
                use_blocks
            )
            parsed_dfs += [
                self._identify(parse_blocks(self._blocks(lines), self.column)),
                self._identify(block_files),
            ]
        return union_all(parsed_dfs)

    def check_names(self) -> None:
        """Raise on hidden entries (`_` or `.` prefix), which Spark ignores. Only warn if `skip_hidden` is set."""
        hidden = [] if self.restored else Folder(self.spark, self.path).hidden()
        if not hidden:
            return
        message = f"{len(hidden)} hidden entries in {self.path} cannot be read, such as {', '.join(hidden[:10])}"
        if not self.skip_hidden:
            raise ValueError(f"{message}; rename them, or choose to skip them")
        logger.warning(message)

    def watch(self, max_files: int | None = None) -> DataFrame:
        """Return a stream with the `path` of each new dump. Use `parse` to read the contents."""

        def build_stream(spark: SparkSession) -> DataFrame:
            reader = (
                create_file_stream_reader(spark, max_files)
                .format("binaryFile")
                .schema(_FILE_SCHEMA)
            )
            return reader.load(self.path, recursiveFileLookup=True).select("path")

        if max_files not in self._streams:
            self._streams[max_files] = with_listing_parallelism(
                self.spark, build_stream
            )
        return self._streams[max_files]

    @cached_property
    def _streams(self) -> dict[int | None, DataFrame]:
        """Stream definitions cached for job restarts, because defining a stream makes Spark list the whole folder."""
        return {}

    def _blocks(self, lines: DataFrame) -> DataFrame:
        """Group consecutive lines into blocks. Splits are read in order, so line numbers are stable across retries."""
        lines = lines.select(
            _file_metadata(),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("line_no"),
            concat("value", lit("\n")).alias("line"),
        )
        run_start = col("line_no") - pmod("line_no", lit(self.block_lines))
        sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
        return lines.groupBy(
            "file", struct("split_start", run_start.alias("run_start")).alias("block")
        ).agg(array_join(sorted_lines, "").alias("lines"))

    def _identify(self, df: DataFrame) -> DataFrame:
        """Replace the `file` column with `object_key`, `source_name` and `modified_at`."""
        if self.restored:
            encoded = concat_ws(
                "", regexp_extract_all("file.uri", lit(r"/name\d+=x([0-9A-F]*)"))
            )
            metadata = from_json(unhex(encoded).cast("string"), _IDENTITY_SCHEMA)
            cols = metadata["k"], metadata["s"], timestamp_micros(metadata["t"])
        else:
            root = re.sub(_SCHEME_AND_HOST, "", Folder(self.spark, self.path).uri)
            # Escape plus signs first: url_decode assumes form encoding and would decode them as spaces.
            path = url_decode(
                replace(
                    regexp_replace("file.uri", _SCHEME_AND_HOST, ""),
                    lit("+"),
                    lit("%2B"),
                )
            )
            rel_path = nullif(substr(path, lit(len(root.rstrip("/")) + 2)), lit(""))
            cols = (
                coalesce(rel_path, substring_index(path, "/", -1)),
                lit(self.source_name),
                col("file.time"),
            )
        return df.withColumns(
            dict(zip(("object_key", "source_name", "modified_at"), cols))
        ).drop("file")


def restore_objects(
    archive: DataFrame, path: str, subfolders: tuple[str, ...] = ()
) -> None:
    """Write each row of a `csv_objects` table to its own file, partitioned by the `subfolders` columns.

    Object keys are encoded because they may not be valid paths on the target file system. Files are grouped into a
    shard directory per write task, so Spark lists them with one task per shard instead of one per file.
    """
    metadata = struct("object_key", "source_name", unix_micros("modified_at")).cast(
        f"struct<{_IDENTITY_SCHEMA}>"
    )
    encoded = archive.withColumn("name", F.hex(to_json(metadata)))
    starts = range(
        0, encoded.agg(F.max(length("name"))).first()[0] or 1, _MAX_NAME_CHARS
    )
    parts = {
        f"name{start}": concat(lit("x"), substring("name", start + 1, _MAX_NAME_CHARS))
        for start in starts
    }
    # Repartition first: creating a file costs more than shuffling its text, and one input split holds thousands.
    num_partitions = max(
        archive.sparkSession.sparkContext.defaultParallelism,
        archive.rdd.getNumPartitions(),
    )
    shard = pmod(F.hash("object_key"), lit(max(num_partitions, _MIN_SHARDS)))
    files = encoded.repartition(num_partitions, "name").withColumns(
        {"shard": shard} | parts
    )
    files.select(*subfolders, "shard", *parts, "csv_text").write.partitionBy(
        *subfolders, "shard", *parts
    ).text(path)


def _file_metadata() -> Column:
    fields = col("_metadata.file_path").alias("uri"), col(
        "_metadata.file_modification_time"
    ).alias("time")
    return struct(*fields).alias("file")
