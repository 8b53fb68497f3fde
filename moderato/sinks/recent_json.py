"""Single-file JSON export of recent predictions, for a dashboard to fetch from a web server or object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, posexplode, struct, to_json

from moderato import defaults
from moderato.files import Folder
from moderato.functions.clock import format_utc

FILE_NAME = "recent.json"

_ELEMENT_SCHEMA = (
    "struct<text: string, source: string, topic: string, partition: int, prediction: int, "
    "prediction_label: string, processing_time_ms: double, timestamp: string, batch_id: bigint>"
)


def export_recent_json(
    predictions: DataFrame, folder: str, limit: int = defaults.RECENT_ROWS
) -> None:
    """Write the top `limit` rows of `get_recent_predictions` as a JSON array, atomically replacing the last export."""
    element = struct(
        "text",
        col("source_name").alias("source"),
        "topic",
        col("partition_no").alias("partition"),
        "prediction",
        "prediction_label",
        "processing_time_ms",
        format_utc("classified_at").alias("timestamp"),
        "batch_id",
    )
    json_rows = (
        predictions.orderBy("place")
        .select(to_json(element, {"ignoreNullFields": "false"}))
        .take(limit)
    )
    document = "[" + ",".join(text for (text,) in json_rows) + "]"
    Folder(predictions.sparkSession, folder).write_text(
        FILE_NAME, document, replace=True
    )


def read_recent_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported predictions, with their 1-based array position as `place`."""
    return (
        spark.read.text(f"{folder}/{FILE_NAME}", wholetext=True)
        .select(
            posexplode(from_json("value", f"array<{_ELEMENT_SCHEMA}>")).alias(
                "index", "element"
            )
        )
        .select((col("index") + 1).alias("place"), "element.*")
    )
