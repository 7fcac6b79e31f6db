"""Write tables: Parquet for downstream Spark jobs, CSV for dashboard tools."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.workspace import Scratch

BYTE_ORDER_MARK = "﻿"


def _plain_number(number: F.Column) -> F.Column:
    """A double in full precision, as plain digits (110000000, 1000.5) where it has up to 27 before the point and any after 0.00."""
    text = number.cast("string")
    large = F.abs(number).between(1e7, 1e27)  # Spark writes these in the notation 1.1E8
    text = F.when(large, text.cast(T.DecimalType(38, 10)).cast("string")).otherwise(text)
    return F.regexp_replace(text, r"\.0+$|(\.[0-9]*[1-9])0+$", "$1")


def csv_ready(df: DataFrame) -> DataFrame:
    """The same columns with doubles as plain text."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({name: _plain_number(F.col(f"`{name}`")) for name in doubles})


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV file at exactly `path`, in place of an older one: header, UTF-8 with byte-order mark, quotes doubled.

    Tasks write parts side by side. Their bytes are then joined, in order, in a new file beside `path`, which takes
    the place of the older one at once when it is complete. So memory doesn't grow with the table, and readers never see half a file.
    """
    spark = df.sparkSession
    scratch = Scratch(spark, "csv")
    plain = {"escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    csv_ready(df).write.options(**plain).csv(f"{scratch.path}/parts")
    scratch.names.add("parts")

    context = spark.sparkContext
    hadoop, conf = context._jvm.org.apache.hadoop, context._jsc.hadoopConfiguration()
    parts, target = hadoop.fs.Path(f"{scratch.path}/parts"), hadoop.fs.Path(path)
    draft = hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    shared = parts.getFileSystem(conf)
    names = sorted(s.getPath().getName() for s in shared.listStatus(parts) if s.getPath().getName().startswith("part-"))
    out = target.getFileSystem(conf).create(draft)
    header = ",".join('"' + c.replace('"', '""') + '"' if set(c) & set(',"\r\n') else c for c in df.columns)
    out.write(bytearray((BYTE_ORDER_MARK + header + "\n").encode()))
    for name in names:
        part = shared.open(hadoop.fs.Path(parts, name))
        hadoop.io.IOUtils.copyBytes(part, out, conf, False)
        part.close()
    out.close()
    replace = context._gateway.new_array(hadoop.fs.Options.Rename, 1)
    replace[0] = hadoop.fs.Options.Rename.OVERWRITE
    hadoop.fs.FileContext.getFileContext(target.getFileSystem(conf).makeQualified(target).toUri(), conf).rename(draft, target, replace)
    scratch.drop("parts")


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet table folder."""
    df.write.mode("overwrite").parquet(path)
