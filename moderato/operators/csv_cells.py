"""Parse CSV dumps into numbered text cells.

A dump is read as a single value, or line by line when it is too large for one task. Both paths produce the same
columns: `seq`, the 1-based index of each non-empty cell in file order, and the untrimmed `text`. Both are null in
placeholder rows for dumps or blocks with no cells. `has_column` indicates whether the header contains the column.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    last,
    least,
    left,
    length,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from moderato import defaults
from moderato.functions import csv_text
from moderato.functions.text import digest, strip
from moderato.operators.scaling import with_running_total
from moderato.scratch import materialize

# Each record is assembled in a single task. A record this long almost certainly starts with an unclosed quote.
MAX_RECORD_CHARS = 32 * 2**20


def extract_cells(
    objects: DataFrame, column: str = defaults.CSV_TEXT_COLUMN
) -> DataFrame:
    """Extract the cells from the documents in `csv_text`, preserving the other columns. Requires no shuffle."""
    return filter_cell_rows(parse_documents(objects, column))


def filter_cell_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("seq").isNotNull()).drop("has_column")


def parse_documents(
    objects: DataFrame, column: str = defaults.CSV_TEXT_COLUMN
) -> DataFrame:
    passthrough_cols = [name for name in objects.columns if name != "csv_text"]
    documents = objects.withColumn("document", csv_text.normalize("csv_text"))
    documents = documents.withColumn("index", csv_text.column_index("document", column))
    documents = documents.withColumns(
        {"has_column": col("index").isNotNull(), "cells_before": lit(0)}
    )
    fields = csv_text.fields_at(csv_text.after_first_record("document"), col("index"))
    return _explode_numbered_cells(
        documents, csv_text.drop_empty_cells(fields), passthrough_cols
    )


def parse_blocks(
    blocks: DataFrame, column: str = defaults.CSV_TEXT_COLUMN
) -> DataFrame:
    """Parse cells from rows of `file`, `block` (the sort key) and `lines` (complete, LF-terminated lines).

    File contents stay distributed across tasks. Only a few numbers per block are shuffled to a single task.
    """
    aligned = _align_blocks_to_records(materialize(blocks, "csv-blocks"))
    headers = aligned.where("has_header").select(
        "file", csv_text.column_index("records", column).alias("index")
    )
    records = when(col("has_header"), csv_text.after_first_record("records")).otherwise(
        col("records")
    )
    fields = csv_text.drop_empty_cells(csv_text.fields_at(records, col("index")))
    with_index = aligned.join(materialize(headers, "csv-headers"), "file")
    has_column = col("index").isNotNull().alias("has_column")
    parsed = materialize(
        with_index.select("file", "block", has_column, fields.alias("fields")),
        "csv-fields",
    )
    offsets = parsed.select(
        "file",
        "block",
        coalesce(F.sum(size("fields")).over(_preceding_blocks_window()), lit(0)).alias(
            "cells_before"
        ),
    )
    return _explode_numbered_cells(
        parsed.join(offsets, ["file", "block"]), col("fields"), ["file"]
    )


def assign_chunks(
    cells: DataFrame, chunk_size: int = defaults.CSV_CHUNK_SIZE
) -> DataFrame:
    """Add `chunk_no`: cells are sent in chunks of `chunk_size`, numbered from 1 within a dump."""
    return cells.withColumn("chunk_no", _chunks_needed(col("seq"), chunk_size))


def count_messages_by_chunk(
    cells: DataFrame, chunk_size: int = defaults.CSV_CHUNK_SIZE
) -> DataFrame:
    """Count the messages in each chunk, with a running total per source in upload order."""
    dumps = dump_results(cells.withColumn("has_column", lit(True)))
    return build_chunk_report(dumps, chunk_size).drop("file_result")


def dump_results(parsed: DataFrame) -> DataFrame:
    """Return each dump's cell count (`cells`) and its `file_result`: `sent`, `no_cells` or `no_column`."""
    file_result = (
        when(count("seq") > 0, "sent")
        .when(F.max("has_column"), "no_cells")
        .otherwise("no_column")
    )
    dumps = parsed.groupBy("object_key", "source_name", "modified_at")
    return dumps.agg(count("seq").alias("cells"), file_result.alias("file_result"))


def build_chunk_report(
    dumps: DataFrame, chunk_size: int = defaults.CSV_CHUNK_SIZE
) -> DataFrame:
    """Expand `dump_results` to one row per chunk with a running total per source. Empty dumps get an empty chunk 0.

    The running total is computed at dump level. Per-chunk values are derived arithmetically from the cell count.
    """
    cells = col("cells")
    chunk_no = col("chunk_no")
    dumps = with_running_total(
        dumps,
        "sent_through",
        cells,
        order=["modified_at", "object_key"],
        keys=["source_name"],
    )
    chunk_numbers = sequence(least(cells, lit(1)), _chunks_needed(cells, chunk_size))
    cumulative_cells = least(chunk_no * chunk_size, cells)
    return dumps.withColumn("chunk_no", explode(chunk_numbers)).select(
        *("object_key", "chunk_no", "source_name", "file_result"),
        (cumulative_cells - greatest(chunk_no - 1, lit(0)) * chunk_size).alias(
            "messages"
        ),
        (col("sent_through") - cells + cumulative_cells).alias("total_sent"),
    )


def find_texts_shared_with_comments(cells: DataFrame, comments: DataFrame) -> DataFrame:
    """Find texts present in both CSV dumps and comment feeds, after stripping cells the same way as comments."""
    csv_stats = cells.groupBy(digest(strip("text")).alias("digest")).agg(
        count("*").alias("csv_copies"),
        count_distinct("object_key").alias("csv_files"),
        F.min("modified_at").alias("first_csv_at"),
    )
    feed_stats = comments.groupBy("text").agg(
        count_distinct("feed").alias("feeds"),
        F.min("fetched_at").alias("first_feed_at"),
    )
    shared = feed_stats.withColumn("digest", digest("text")).join(csv_stats, "digest")
    return shared.select(
        "text", "csv_copies", "csv_files", "feeds", "first_csv_at", "first_feed_at"
    )


def _chunks_needed(cells: Column, chunk_size: int) -> Column:
    if chunk_size < 1:
        raise ValueError("the chunk size must be at least 1")
    return ceil(cells / chunk_size)


def _explode_numbered_cells(
    df: DataFrame, fields: Column, keep: list[str]
) -> DataFrame:
    cells = df.select(
        *keep,
        "has_column",
        "cells_before",
        posexplode_outer(fields).alias("field_no", "field"),
    )
    return cells.select(
        *keep,
        "has_column",
        (col("cells_before") + col("field_no") + 1).cast("bigint").alias("seq"),
        csv_text.unquote(col("field")).alias("text"),
    )


def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _starts_inside_quotes(blocks: DataFrame) -> DataFrame:
    """Determine whether each block starts inside a quoted field.

    Each block is evaluated for both initial quote states. It either preserves the state, toggles it, or resets
    it to a fixed value. A block's initial state is therefore the value set by the most recent reset, inverted
    once for each toggling block since then.
    """
    end_states = blocks.select(
        "file",
        "block",
        csv_text.ends_inside_quoted_field(col("lines")).cast("int").alias("if_outside"),
        csv_text.ends_inside_quoted_field(concat(lit('"'), "lines"))
        .cast("int")
        .alias("if_inside"),
    )
    outside = col("if_outside")
    inside = col("if_inside")
    flips = col("flips")
    last_reset = last(when(outside == inside, outside - flips), ignorenulls=True).over(
        _preceding_blocks_window()
    )
    return end_states.withColumn(
        "flips", count_if(outside > inside).over(_preceding_blocks_window())
    ).select(
        "file",
        "block",
        (pmod(coalesce(last_reset, lit(0)) + flips, lit(2)) == 1).alias(
            "starts_inside"
        ),
    )


def _align_blocks_to_records(blocks: DataFrame) -> DataFrame:
    """Align blocks to record boundaries by moving each leading partial record to the block where it starts."""
    continuation_length = length(csv_text.first_record(concat(lit('"'), "lines"))) - 1
    split_offset = when(col("starts_inside"), continuation_length).otherwise(0)
    splits = blocks.join(_starts_inside_quotes(blocks), ["file", "block"]).select(
        "file", "block", length("lines").alias("length"), split_offset.alias("cut")
    )
    block_with_record_start = when(col("cut") < col("length"), col("block"))
    start_block = last(block_with_record_start, ignorenulls=True).over(
        _preceding_blocks_window()
    )
    first_block = F.min("block").over(Window.partitionBy("file"))
    splits = materialize(
        splits.withColumns({"began_in": start_block, "first_block": first_block}),
        "csv-cuts",
    )
    continuations = splits.groupBy("file", "began_in").agg(F.sum("cut").alias("length"))
    if oversized := continuations.where(col("length") > MAX_RECORD_CHARS).first():
        raise ValueError(
            f"{oversized.file} has a record of over {MAX_RECORD_CHARS} characters; is a quote left open?"
        )
    fragments = array(
        struct(col("began_in").alias("owner"), left("lines", "cut").alias("fragment")),
        struct(
            col("block").alias("owner"),
            substr("lines", col("cut") + 1).alias("fragment"),
        ),
    )
    sorted_fragments = sort_array(collect_list(struct("block", "fragment")))["fragment"]
    return (
        blocks.join(splits, ["file", "block"])
        .select("file", "block", "first_block", inline(fragments))
        .where(col("fragment") != "")
        .groupBy(
            "file", "owner", (col("owner") == col("first_block")).alias("has_header")
        )
        .agg(array_join(sorted_fragments, "").alias("records"))
        .withColumnRenamed("owner", "block")
    )
