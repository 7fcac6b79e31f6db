"""Care of the transfer records: one tidy row per move, rows that can't be repaired set aside, and moves that are missing."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from touchline.operators.asof import join_newest
from touchline.operators.latest import pick_first
from touchline.plans.club_accounts import accounts_season
from touchline.workspace import Scratch

ROLES = ("from", "to")
MOVE = ("player_id", "transfer_date", "from_club_id", "to_club_id")


@F.arrow_udf(StringType())
def composed(names: pa.Array) -> pa.Array:
    """Unicode form C, in which each accented letter is one character. Spark has no function for it."""
    return pa.array([n and unicodedata.normalize("NFC", n) for n in names.to_pylist()], pa.string())


def tidy_name(name: Column) -> Column:
    """The name composed and without outer white space; NULL if nothing is left.

    Only names with a character from U+0300 on can change, so no others are sent to Python.
    """
    name = F.coalesce(composed(F.when(name.rlike(r"[^\x{0}-\x{2FF}]"), name)), name)
    name = F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")
    return F.nullif(name, F.lit(""))


def known_clubs(transfers: DataFrame, clubs: DataFrame) -> DataFrame:
    """(name, id) for each club name that stands with one id only, in the clubs and in both roles of the transfers."""
    sides = F.array(*[F.struct(F.col(f"{r}_club_name").alias("name"), F.col(f"{r}_club_id").alias("id")) for r in ROLES])
    seen = transfers.select(F.inline(sides)).unionAll(clubs.select("name", "club_id")).dropna()
    return seen.groupBy("name").agg(F.min("id").alias("id"), F.max("id").alias("other")).where("id = other").drop("other")


def judge_records(transfers: DataFrame, clubs: DataFrame, scratch: Scratch) -> DataFrame:
    """The transfers with tidy_ names, found_ club ids, and a reason for those that can't be repaired (else NULL).

    clubs have tidy names already. The dictionary of names is written first, so Spark knows its size when it joins.
    """
    names = {c: tidy_name(F.col(c)) for c in ("from_club_name", "to_club_name")}
    known = scratch.write(known_clubs(transfers.withColumns(names), clubs), "known-clubs")
    rows = transfers.withColumns({f"tidy_{c}": name for c, name in (names | {"player_name": tidy_name(F.col("player_name"))}).items()})
    for role in ROLES:
        found = known.select(F.col("name").alias(f"tidy_{role}_club_name"), F.col("id").alias("named"))
        rows = rows.join(found, f"tidy_{role}_club_name", "left")
        rows = rows.withColumn(f"found_{role}_club_id", F.coalesce(f"{role}_club_id", "named")).drop("named")
    reason = F.concat_ws(
        ", ",
        *[F.when(F.col(f"found_{role}_club_id").isNull(), F.lit(f"no {role}_club_id")) for role in ROLES],
        F.when(F.col("transfer_fee") < 0, F.lit("negative transfer_fee")),
    )
    return rows.withColumn("reason", F.nullif(reason, F.lit("")))


def season_text(date: Column) -> Column:
    """A move's season as the records write it: 25/26 from 1 July 2025 on."""
    year = accounts_season(date)
    return F.concat_ws("/", *[F.lpad((y % 100).cast("string"), 2, "0") for y in (year, year + 1)])


def one_row_per_move(judged: DataFrame, clubs: DataFrame, players: DataFrame) -> DataFrame:
    """The repaired rows, those of one move as one row. Names come from clubs and players, else from the rows."""
    good = judged.where("reason is null").select(
        "player_id",
        "transfer_date",
        *[F.col(f"found_{role}_club_id").alias(f"{role}_club_id") for role in ROLES],
        *[F.col(f"tidy_{c}").alias(f"given_{c}") for c in ("from_club_name", "to_club_name", "player_name")],
        "transfer_fee",
        "market_value_in_eur",
    )
    moves = good.groupBy(*MOVE).agg(
        *[F.min(c).alias(c) for c in good.columns if c.startswith("given_")],
        F.max("transfer_fee").alias("transfer_fee"),
        F.max("market_value_in_eur").alias("market_value_in_eur"),
        F.count("*").alias("source_rows"),
    )
    for id_col, own_id, kind, table in (
        ("player_id", "player_id", "player", players), ("from_club_id", "club_id", "from_club", clubs), ("to_club_id", "club_id", "to_club", clubs)
    ):
        official = table.groupBy(F.col(own_id).alias(id_col)).agg(F.min("name").alias("official"))
        moves = moves.join(official, id_col, "left")
        moves = moves.withColumn(f"{kind}_name", F.coalesce("official", f"given_{kind}_name")).drop("official")
    return moves.select(
        *MOVE,
        season_text(F.col("transfer_date")).alias("transfer_season"),
        "player_name",
        "from_club_name",
        "to_club_name",
        "transfer_fee",
        "market_value_in_eur",
        "source_rows",
    )


def clean_transfers(transfers: DataFrame, clubs: DataFrame, players: DataFrame, output_dir: str) -> DataFrame:
    """Write clean_transfers and quarantined_transfers under output_dir, replacing older ones; returns the clean moves.

    Quarantined rows are as in the source, with the reason beside them. source_rows of the clean moves and the
    quarantined rows add up to the rows of the source.
    """
    spark = transfers.sparkSession
    scratch = Scratch(spark, "clean-transfers")
    clubs, players = (df.withColumn("name", tidy_name(F.col("name"))) for df in (clubs, players))
    judged = judge_records(transfers, clubs, scratch)
    clean, set_aside = f"{output_dir}/clean_transfers", f"{output_dir}/quarantined_transfers"
    judged.where("reason is not null").select(*transfers.columns, "reason").write.mode("overwrite").parquet(set_aside)
    one_row_per_move(judged, clubs, players).write.mode("overwrite").parquet(clean)
    scratch.drop("known-clubs")
    return spark.read.parquet(clean)


def unrecorded_moves(valuations: DataFrame, transfers: DataFrame) -> DataFrame:
    """Moves that a player's valuations show and the transfers lack: the club differs from that of the day before with a valuation.

    A move is on record if the transfers have one of the player to the new club between the two days, both included.
    """
    order = [("market_value_in_eur", True), ("current_club_id", False)]
    dated = valuations.where(F.col("date").isNotNull() & F.col("player_id").isNotNull())
    days = pick_first(dated, ["player_id", "date"], order, ["current_club_id", "market_value_in_eur"])
    before = Window.partitionBy("player_id").orderBy("date")
    moved = days.select(
        "player_id",
        F.lag("current_club_id").over(before).alias("from_club_id"),
        F.col("current_club_id").alias("to_club_id"),
        F.lag("date").over(before).alias("last_seen_date"),
        F.col("date").alias("first_seen_date"),
        F.col("market_value_in_eur").alias("market_value_eur"),
    ).where("last_seen_date is not null and not (from_club_id <=> to_club_id)")
    recorded = join_newest(moved, "first_seen_date", transfers, "transfer_date", ["player_id", "to_club_id"], F.lit(True), "record")
    return recorded.where("record is null or record.day < last_seen_date").select(*moved.columns)
