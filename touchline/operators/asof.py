"""As-of join: to each row the newest earlier event of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_newest(
    rows: DataFrame, day: str, events: DataFrame, event_day: str, keys: Sequence[str], value: Column, name: str, same_day: bool = True
) -> DataFrame:
    """rows with `name`, a struct of the day and value of the newest event up to their `day`.

    Rows and events meet by `keys`. Of several events on one day the largest value counts, and events
    without a day or with a NULL value don't count. Without any event, and for a NULL key or day, `name`
    is NULL. same_day=False takes only events of earlier days.

    Rows never meet all events of their key. Both sides are first reduced to one row per key and day, so
    a key's scan is as long as the calendar, however many rows the key has.
    """
    known = events.select(*keys, F.col(event_day).alias("__day"), value.alias("__value")).dropna()
    known = known.groupBy(*keys, "__day").agg(F.max("__value").alias("__value"))
    asked = rows.select(*keys, F.col(day).alias("__day")).dropna().distinct()
    both = known.withColumn("__asked", F.lit(False)).unionByName(asked.withColumn("__asked", F.lit(True)), allowMissingColumns=True)
    scan = Window.partitionBy(*keys).orderBy("__day", "__asked" if same_day else F.desc("__asked"))
    event = F.when(~F.col("__asked"), F.struct(F.col("__day").alias("day"), F.col("__value").alias("value")))
    newest = both.withColumn(name, F.last(event, ignorenulls=True).over(scan.rowsBetween(Window.unboundedPreceding, 0)))
    found = newest.where(F.col("__asked") & F.col(name).isNotNull()).select(*keys, F.col("__day").alias(day), name)
    return rows.join(found, [*keys, day], "left")
