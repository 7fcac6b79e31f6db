"""Source tables read as streams, with the same declared types as the batch readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import source_schema
from touchline.sources.readers import _conform


def stream_path(source_dir: str, name: str) -> str:
    """A glob that matches the table whether it is one Parquet file or a folder of part files."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a source table with declared types bound by name; each batch takes all new files, or so many at most."""
    schema = source_schema(name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _conform(reader.parquet(stream_path(source_dir, name)), schema, from_text=False)
