"""Sources and sinks: declared-type readers, raw views, Parquet and CSV writers."""

from touchline.sources.readers import (
    MissingSourceError,
    count_rows,
    load_sources,
    raw_column_counts,
    read_raw,
    read_source,
    register_raw_views,
    run_sql,
    source_path,
)
from touchline.sources.writers import csv_ready, write_csv, write_table

__all__ = [
    "MissingSourceError",
    "count_rows",
    "csv_ready",
    "load_sources",
    "raw_column_counts",
    "read_raw",
    "read_source",
    "register_raw_views",
    "run_sql",
    "source_path",
    "write_csv",
    "write_table",
]
