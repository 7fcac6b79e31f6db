"""Web archives: revisit records that say "not modified" get back the response that they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import Scratch

#: Headers of a 304 answer that describe its own transfer or the body it lacks, so they never replace stored ones.
OWN_HEADERS = (
    "connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer",
    "transfer-encoding", "upgrade", "content-encoding", "content-length", "content-range", "content-type",
)
DEFAULT_PORT = r"^(http://[^/]*):80(?=/|$)|^(https://[^/]*):443(?=/|$)"


def canonical_url(url: Column) -> Column:
    """The url without fragment and default port, scheme and host in lower case, / for an empty path. NULL without ://."""
    parts = r"(?s)^\s*([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)([^?#]*)(\?[^#]*)?.*$"
    site = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), DEFAULT_PORT, "$1$2")
    path, query = F.regexp_extract(url, parts, 2), F.rtrim(F.regexp_extract(url, parts, 3))
    return F.when(site != "", F.concat(site, F.when(path == "", "/").otherwise(F.rtrim(path)), query))


def header_lines(block: Column) -> Column:
    """The `Name: value` lines of an HTTP header block as (name in lower case, line); continued lines are joined."""
    lines = F.split(F.regexp_replace(F.coalesce(block, F.lit("")), r"\r?\n[ \t]+", " "), r"\r?\n")
    named = F.filter(lines, lambda line: line.rlike(r"^[^\s:]+:"))
    return F.transform(named, lambda line: F.struct(F.lower(F.substring_index(line, ":", 1)).alias("name"), F.trim(line).alias("line")))


def _header(lines: Column, name: str) -> Column:
    line = F.try_element_at(F.filter(lines, lambda h: h["name"] == name), F.lit(1))["line"]
    value = F.trim(F.substr(line, F.lit(len(name) + 2)))
    return F.when(value != "", value)


def _latest_before(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Each revisit with `response`, the last one of its url up to its date.

    Records are dealt out in slices of the order by url and date, so one url may fill many slices. The last
    response before a record stands in its slice or is the last of an earlier one, of which a url has one each.
    """
    order = ["url", "date", "is_revisit", "record_id"]
    sliced = scratch.write(records.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), "slices")
    upto = Window.partitionBy("slice", "url").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = sliced.withColumn("response", F.last("response", ignorenulls=True).over(upto)).where("is_revisit")
    last = sliced.where("response is not null").groupBy("url", "slice").agg(F.max_by("response", F.struct("date", "record_id")).alias("before"))
    stops = near.where("response is null").select("url", "slice").distinct().withColumn("before", F.lit(None).cast(last.schema["before"].dataType))
    earlier = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    both = last.unionByName(stops).groupBy("url", "slice").agg(F.first("before", ignorenulls=True).alias("before"))
    carried = both.withColumn("before", F.last("before", ignorenulls=True).over(earlier)).where("before is not null")
    return near.join(carried, ["url", "slice"], "left").withColumn("response", F.coalesce("response", "before")).drop("before", "slice")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, date, outcome, checked_by, response_id and headers.

    `records` are those of an archive: record_id, type (`response`, `revisit`; others are left out), url, date,
    headers (the HTTP header block with its status line) and digest (of the payload). A revisit belongs to the
    latest full response (status 200) to its canonical url that isn't later than itself; of several at one
    time, that with the greatest id. `outcome` is:

    - `resolved`: the first validator that both have (entity tag, then date of change, then digest) agrees,
      or they have none in common; `checked_by` names it. `headers` is the stored block, with the headers
      that the revisit brings in place of stored ones of the same name, except OWN_HEADERS.
    - `changed`: that validator differs, so the response isn't the one the server meant.
    - `missing`: there is no such response, or the revisit has no date or no url with ://.

    response_id stays in every case where a response was found. Repeated revisits give a row each.
    """
    scratch = Scratch(records.sparkSession, "revisits")
    lines = header_lines(F.col("headers"))
    own = records.where(F.col("type").isin("response", "revisit")).select(
        "record_id",
        (F.col("type") == "revisit").alias("is_revisit"),
        canonical_url(F.col("url")).alias("url"),
        "date",
        F.struct(
            F.col("record_id").alias("id"),
            F.regexp_extract(F.coalesce("headers", F.lit("")), r"^(HTTP/\S+ 200\b[^\r\n]*)", 1).alias("status"),
            lines.alias("lines"),
            F.regexp_replace(_header(lines, "etag"), "^W/", "").alias("etag"),
            _header(lines, "last-modified").alias("changed"),
            "digest",
        ).alias("own"),
    )
    is_full = ~F.col("is_revisit") & (F.col("own.status") != "") & F.col("url").isNotNull() & F.col("date").isNotNull()
    wanted = own.where(F.col("is_revisit") | is_full)
    found = _latest_before(wanted.select("*", F.when(is_full, F.col("own")).alias("response")), scratch)

    agree, checked_by = F.lit(True), F.lit(None).cast("string")
    for name, label in (("digest", "digest"), ("changed", "last-modified"), ("etag", "etag")):
        left, right = F.col(f"own.{name}"), F.col(f"response.{name}")
        both = left.isNotNull() & right.isNotNull()
        agree, checked_by = F.when(both, left == right).otherwise(agree), F.when(both, F.lit(label)).otherwise(checked_by)
    brought = F.filter("own.lines", lambda h: ~h["name"].isin(*OWN_HEADERS))
    stored = F.filter("response.lines", lambda h: ~F.array_contains(F.transform(brought, lambda b: b["name"]), h["name"]))
    block = F.concat(F.array("response.status"), F.transform(F.concat(stored, brought), lambda h: h["line"]))
    outcome = F.when(F.col("response").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    return found.select("record_id", "url", "date", outcome.alias("outcome"), checked_by.alias("checked_by"), "response", "own").select(
        "record_id", "url", "date", "outcome", "checked_by", F.col("response.id").alias("response_id"), F.when(F.col("outcome") == "resolved", F.array_join(block, "\r\n")).alias("headers")
    )
