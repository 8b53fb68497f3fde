"""A Parquet table for streaming appends, with one partition per micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from moderato.files import Folder


@dataclass(frozen=True)
class BatchTable:
    spark: SparkSession
    path: str

    def create(self, schema: StructType) -> None:
        """Make a new table readable by writing an empty partition, which the first micro-batch overwrites."""
        if not Folder(self.spark, self.path).names():
            self.append(self.spark.createDataFrame([], schema).limit(0), batch_id=0)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch, overwriting any earlier attempt, and return the stored rows."""
        folder = Folder(self.spark, self.path)
        if batch_id >= 0 and folder.exists(f"batch_id={batch_id + 1}"):
            raise ValueError(
                f"{self.path} is ahead of this stream; it belongs to another checkpoint"
            )
        partition_path = folder / f"batch_id={batch_id}"
        df.write.mode("overwrite").parquet(partition_path)
        stored_batch = self.spark.read.schema(df.schema).parquet(partition_path)
        return stored_batch.withColumn("batch_id", lit(batch_id).cast("bigint"))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).withColumn(
            "batch_id", col("batch_id").cast("bigint")
        )
