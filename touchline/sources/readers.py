"""Read the raw sources with declared types, binding columns by name.

Parquet is the native format; CSV is read as text and converted, so a value
that does not parse becomes NULL instead of failing the run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schemas import ALL_SOURCES, OPTIONAL_SOURCES, REQUIRED_SOURCES, source_schema

# Text that means "missing" in CSV input.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


class MissingSourceError(FileNotFoundError):
    """A required source table could not be found."""


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def _from_text(col: Column, dtype: T.DataType) -> Column:
    """Convert a CSV text column to dtype; unreadable text becomes NULL."""
    text = F.when(~col.isin(list(MISSING_TOKENS)), col)
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        # through a decimal, so '1500000.0' reads as 1500000
        return text.try_cast(T.DecimalType(38, 6)).try_cast(dtype)
    if isinstance(dtype, T.BooleanType):
        lowered = F.lower(text)
        return F.when(lowered.isin("true", "1"), F.lit(True)).when(lowered.isin("false", "0"), F.lit(False))
    return text.try_cast(dtype)


def _conform(df: DataFrame, schema: T.StructType, from_text: bool) -> DataFrame:
    """Select the declared columns by name with declared types.

    Extra columns are ignored and a missing column is NULL. Floating NaN is NULL,
    so it cannot poison sums or averages downstream.
    """
    present = {f.name.lower().lstrip("\ufeff"): f for f in df.schema.fields}  # a byte-order mark isn't part of the name
    cols = []
    for field in schema.fields:
        found = present.get(field.name.lower())
        if found is None:
            col = F.lit(None).cast(field.dataType)
        elif from_text:
            col = _from_text(F.col(f"`{found.name}`"), field.dataType)
        elif found.dataType == field.dataType:
            col = F.col(f"`{found.name}`")
        else:
            col = F.col(f"`{found.name}`").try_cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            col = F.nanvl(col, F.lit(None).cast(field.dataType))
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value runs over lines: some line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_raw(
    spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet", multiline: bool | None = None, infer_types: bool = False
) -> DataFrame:
    """The file as it is, without declared types. CSV columns are text, or of the type that all their values fit with infer_types.

    A CSV file whose quoted values hold line breaks has to be read by one task, others by many. With multiline None, a
    first look at the lines tells which it is.
    """
    path = source_path(source_dir, name, fmt)
    try:
        if fmt == "parquet":
            return spark.read.parquet(path)
        if fmt == "csv":
            return (
                spark.read.option("header", True)
                .option("escape", '"')
                .option("multiLine", _has_line_breaks(spark, path) if multiline is None else multiline)
                .option("inferSchema", infer_types)
                .option("enforceSchema", False)
                .csv(path)
            )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise MissingSourceError(f"source table '{name}' not found at {path}") from err
        raise
    raise ValueError(f"unsupported source format {fmt!r}")


def _without_nan(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Floating NaN becomes NULL; other columns pass through untouched."""
    cols = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            col = F.nanvl(col, F.lit(None).cast(field.dataType)).alias(field.name)
        cols.append(col)
    return df.select(*cols)


def read_source(
    spark: SparkSession,
    source_dir: str,
    name: str,
    fmt: str = "parquet",
    multiline: bool | None = None,
    coerce: bool = False,
) -> DataFrame:
    """One source with its declared schema, every declared column bound by name.

    Parquet is read with the declared schema: columns bind by name, extra
    columns are never read and a missing column is NULL, with no schema
    inference. A stored type that Spark cannot widen to the declared one fails
    the read; coerce=True instead infers the stored schema and converts value by
    value, so an unreadable value becomes NULL. CSV is always converted value by value.
    """
    schema = source_schema(name)
    if fmt == "parquet" and not coerce:
        path = source_path(source_dir, name, fmt)
        try:
            raw = spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                raise MissingSourceError(f"source table '{name}' not found at {path}") from err
            raise
        return _without_nan(raw, schema)
    raw = read_raw(spark, source_dir, name, fmt, multiline)
    return _conform(raw, schema, from_text=(fmt == "csv"))


def load_sources(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    names: Iterable[str] = ALL_SOURCES,
    coerce: bool = False,
) -> dict[str, DataFrame]:
    """Lazily open the sources. A missing required source raises; optional ones may be absent."""
    tables: dict[str, DataFrame] = {}
    for name in names:
        try:
            tables[name] = read_source(spark, source_dir, name, fmt, coerce=coerce)
        except MissingSourceError:
            if name in REQUIRED_SOURCES:
                raise
            if name not in OPTIONAL_SOURCES:
                raise
    return tables


def raw_column_counts(spark: SparkSession, source_dir: str, names: Iterable[str], fmt: str = "parquet") -> dict[str, int]:
    """Columns of each file as read (a schema lookup, no data scan for Parquet)."""
    counts = {}
    for name in names:
        try:
            counts[name] = len(read_raw(spark, source_dir, name, fmt).columns)
        except MissingSourceError:
            continue
    return counts


def count_rows(tables: dict[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """One row per table: its name and row count, computed in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def register_raw_views(tables: dict[str, DataFrame], prefix: str = "raw_") -> list[tuple[str, str]]:
    """Publish each source as a temporary view named prefix + table name, replacing older ones."""
    published = []
    for name, df in tables.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        published.append((view, name))
    return published


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], text: str, prefix: str = "raw_") -> DataFrame:
    """Run a SQL query over the sources, published first as prefix + table name views."""
    register_raw_views(tables, prefix)
    return spark.sql(text)
