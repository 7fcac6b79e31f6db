"""Tables that streams write: plain Parquet, a folder for each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch"


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write the rows of one micro-batch, in place of those of an earlier attempt at it."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/{BATCH}={batch_id}")


def read_newest(spark: SparkSession, path: str, columns: str, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """For each of the keys its rows of the newest micro-batch that has any. `columns` is the table's schema."""
    rows = spark.read.schema(f"{columns}, {BATCH} BIGINT").parquet(path)
    if where is not None:
        rows = rows.where(where)
    newest = F.max(BATCH).over(Window.partitionBy(*keys))
    return rows.withColumn("newest", newest).where(F.col(BATCH) == F.col("newest")).drop(BATCH, "newest")
