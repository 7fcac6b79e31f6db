"""Tables kept current as source rows stream in.

Each maintainer is a Structured Streaming query. Stateful work (the newest
row per key, running sums per club-season) lives in Spark's checkpointed state
store, so a restart resumes where the last committed micro-batch ended; the
sinks are idempotent per batch id, so a replayed batch is never counted twice.
No watermark is set: a late row, with an older date, is applied like any other.
A micro-batch writes the new rows of the keys that it changed, and readers take
the newest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import ClubScope
from touchline.functions import fee_or_zero, negate, season_start_year
from touchline.operators.flows import involving_club, transfer_legs
from touchline.operators.joins import league_club_ids
from touchline.operators.latest import newest_valuations
from touchline.operators.rollups import squad_rollup
from touchline.plans.facts import TRANSFER_PASS_THROUGH
from touchline.sources.readers import read_source
from touchline.streaming.batches import read_newest, write_batch
from touchline.streaming.sources import read_stream

LATEST_VALUE_DDL = (
    "player_id BIGINT, valuation_date DATE, market_value_in_eur DOUBLE, current_club_id BIGINT, "
    "current_club_name STRING, player_club_domestic_competition_id STRING"
)
SNAPSHOT_DDL = (
    "player_id BIGINT, season_start_year INT, club_id BIGINT, valuation_date DATE, market_value_in_eur DOUBLE"
)
SQUAD_DDL = (
    "club_id BIGINT, season_start_year INT, player_count BIGINT, total_squad_value_eur DOUBLE, "
    "avg_player_value_eur DOUBLE, max_player_value_eur DOUBLE"
)
LEDGER_DDL = (
    "club_id BIGINT, transfer_season STRING, spend_eur DOUBLE, income_eur DOUBLE, net_spend_eur DOUBLE, "
    "signings BIGINT, departures BIGINT"
)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    """Start the query with its checkpoint; with available_now, process what is there and stop."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Newest valuation per player

def maintain_latest_valuations(spark: SparkSession, source_dir: str, work_dir: str, available_now: bool = True):
    """Upsert each player's newest valuation into the latest-value table as valuation rows arrive."""
    newest = newest_valuations(read_stream(spark, source_dir, "player_valuations"), ["player_id"], method="aggregate")
    changes = newest.select(
        "player_id",
        F.col("date").alias("valuation_date"),
        "market_value_in_eur",
        "current_club_id",
        "current_club_name",
        "player_club_domestic_competition_id",
    )
    writer = changes.writeStream.outputMode("update").foreachBatch(lambda batch, n: write_batch(batch, f"{work_dir}/latest_value", n))
    return _run(writer, f"{work_dir}/checkpoints/latest_value", available_now)


def read_latest_valuations(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_newest(spark, f"{work_dir}/latest_value", LATEST_VALUE_DDL, ["player_id"])


# Squad value per league club and season

def maintain_squad_values(spark: SparkSession, source_dir: str, work_dir: str, scope: ClubScope, available_now: bool = True):
    """Keep squad value per league club and season current, revising past seasons on late rows.

    The stream keeps each player's newest in-league row per season as state. Every micro-batch
    stores the changed ones by season and rolls up again the seasons that it touched, and only
    those are read. A season is written whole, so a club left without players disappears from it.
    """
    clubs = read_source(spark, source_dir, "clubs")
    league_ids = league_club_ids(clubs, scope).withColumnRenamed("club_id", "current_club_id")
    valuations = read_stream(spark, source_dir, "player_valuations")
    in_league = valuations.join(league_ids, "current_club_id", "left_semi")
    with_year = in_league.withColumn("season_start_year", season_start_year(F.col("date"), scope.season_start_month))
    newest = newest_valuations(with_year, ["player_id", "season_start_year"], method="aggregate")
    changes = newest.select(
        "player_id",
        "season_start_year",
        F.col("current_club_id").alias("club_id"),
        F.col("date").alias("valuation_date"),
        "market_value_in_eur",
    )
    snapshots, season = f"{work_dir}/snapshots", F.col("season_start_year")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, snapshots, batch_id, ["season_start_year"])
        written = read_newest(spark, snapshots, SNAPSHOT_DDL, ["player_id", "season_start_year"], F.col("batch") == batch_id)
        seasons = [row[0] for row in written.select(season).distinct().collect()]  # as many as the calendar has
        touched = season.isin([y for y in seasons if y is not None]) | (season.isNull() if None in seasons else F.lit(False))
        current = read_newest(spark, snapshots, SNAPSHOT_DDL, ["player_id", "season_start_year"], touched)
        write_batch(squad_rollup(current, ["club_id", "season_start_year"]), f"{work_dir}/squad_values", batch_id)

    writer = changes.writeStream.outputMode("update").foreachBatch(apply)
    return _run(writer, f"{work_dir}/checkpoints/squad_values", available_now)


def read_squad_values(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_newest(spark, f"{work_dir}/squad_values", SQUAD_DDL, ["season_start_year"])


# Transfer ledger per club and season

def maintain_club_season_ledger(spark: SparkSession, source_dir: str, work_dir: str, available_now: bool = True):
    """Upsert club-season spend, income, signings and departures as transfer rows arrive.

    The sums are streaming aggregation state, so each source row is counted once
    across restarts; every micro-batch upserts the club-seasons it changed.
    """
    legs = transfer_legs(read_stream(spark, source_dir, "transfers"))
    totals = legs.groupBy("club_id", "transfer_season").agg(
        F.sum("spend").alias("spend_eur"),
        F.sum("income").alias("income_eur"),
        F.sum("is_buy").cast("bigint").alias("signings"),
        F.sum("is_sell").cast("bigint").alias("departures"),
    )
    changes = totals.withColumn("net_spend_eur", F.col("spend_eur") - F.col("income_eur"))
    writer = changes.writeStream.outputMode("update").foreachBatch(lambda batch, n: write_batch(batch, f"{work_dir}/ledger", n))
    return _run(writer, f"{work_dir}/checkpoints/ledger", available_now)


def read_club_season_ledger(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_newest(spark, f"{work_dir}/ledger", LEDGER_DDL, ["club_id", "transfer_season"])


# Focus club transfer feed

def maintain_focus_feed(spark: SparkSession, source_dir: str, work_dir: str, scope: ClubScope, available_now: bool = True):
    """Append the focus club's moves, with direction and signed fee, to a Parquet feed.

    The file sink records committed files in its own log, so a restart neither
    loses nor repeats rows.
    """
    moves = involving_club(read_stream(spark, source_dir, "transfers"), scope.focus_club_id)
    buys = F.col("to_club_id") == F.lit(scope.focus_club_id)
    fee0 = fee_or_zero(F.col("transfer_fee"))
    feed = moves.select(
        *TRANSFER_PASS_THROUGH,
        F.col("market_value_in_eur").alias("player_market_value_at_transfer"),
        F.when(buys, F.lit("IN")).otherwise(F.lit("OUT")).alias("transfer_direction"),
        F.when(buys, fee0).otherwise(negate(fee0)).alias("net_fee_eur"),
    )
    writer = feed.writeStream.outputMode("append").format("parquet").option("path", f"{work_dir}/focus_feed")
    return _run(writer, f"{work_dir}/checkpoints/focus_feed", available_now)


def read_focus_feed(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/focus_feed")

