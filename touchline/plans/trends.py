"""Figures over time: running net spend against the peer group, and squad value changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import ClubScope
from touchline.functions import gap_pct, parse_season_start, season_label
from touchline.operators.flows import club_season_ledger
from touchline.plans.club_accounts import accounts_season


def ledger_by_year(transfers: DataFrame, club_ids) -> DataFrame:
    """Net spend per club and parsed season start year for the given clubs (buyer and seller legs)."""
    ledger = club_season_ledger(transfers.where(
        F.col("to_club_id").isin(list(club_ids)) | F.col("from_club_id").isin(list(club_ids))
    ))
    year = parse_season_start(F.col("transfer_season"))
    return (
        ledger.where(F.col("club_id").isin(list(club_ids)))
        .withColumn("season_start_year", year)
        .where(F.col("season_start_year").isNotNull())
        .groupBy("club_id", "season_start_year")
        .agg(F.sum("net_spend_eur").alias("net_spend_eur"))
    )


def focus_cumulative_net_spend(transfers: DataFrame, scope: ClubScope) -> DataFrame:
    """Per season: the focus club's net spend, its running total, and the peer mean of running totals.

    A peer counts in the mean from its first season with a move on, carrying
    its running total through seasons without moves; the focus club is a peer.
    The running sums are windows over one row per season, never over moves.
    """
    peers = list(scope.peer_club_ids)
    per_club = ledger_by_year(transfers, peers)
    first_seen = per_club.groupBy("club_id").agg(F.min("season_start_year").alias("season_start_year"))
    newcomers = first_seen.groupBy("season_start_year").agg(F.count(F.lit(1)).alias("new_peers"))
    per_year = per_club.groupBy("season_start_year").agg(
        F.sum("net_spend_eur").alias("peer_net"),
        F.max(F.when(F.col("club_id") == F.lit(scope.focus_club_id), F.col("net_spend_eur"))).alias("focus_net_spend_eur"),
    )
    seasons = Window.orderBy("season_start_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (
        per_year.join(newcomers, "season_start_year", "left")
        .withColumn("peer_total", F.sum("peer_net").over(seasons))
        .withColumn("active_peers", F.sum(F.coalesce(F.col("new_peers"), F.lit(0))).over(seasons))
        .withColumn("focus_cumulative_net_spend_eur", F.sum(F.coalesce(F.col("focus_net_spend_eur"), F.lit(0.0))).over(seasons))
        .withColumn("focus_seen", F.max(F.col("focus_net_spend_eur").isNotNull()).over(seasons))
    )
    peer_avg = F.try_divide(F.col("peer_total"), F.col("active_peers").cast("double"))
    focus_cum = F.when(F.col("focus_seen"), F.col("focus_cumulative_net_spend_eur"))
    return running.select(
        "season_start_year",
        season_label(F.col("season_start_year")).alias("season_label"),
        F.coalesce(F.col("focus_net_spend_eur"), F.lit(0.0)).alias("focus_net_spend_eur"),
        focus_cum.alias("focus_cumulative_net_spend_eur"),
        peer_avg.alias("peer_avg_cumulative_net_spend_eur"),
        gap_pct(focus_cum, peer_avg).alias("gap_pct"),
    ).orderBy("season_start_year")


def squad_value_change(fact_squad_valuations: DataFrame) -> DataFrame:
    """Per league club and season: squad value beside the previous season's and the change.

    The previous season is the one starting a year earlier; after a gap it is
    NULL. The window runs per club over its squad rows (one per season).
    """
    rows = fact_squad_valuations.where(F.col("season_start_year").isNotNull()).select(
        "club_id", "club_name", "season_start_year", "total_squad_value_eur", "is_focus", "is_peer"
    )
    by_club = Window.partitionBy("club_id").orderBy("season_start_year")
    prev_year = F.lag("season_start_year").over(by_club)
    prev_value = F.lag("total_squad_value_eur").over(by_club)
    previous = F.when(prev_year == F.col("season_start_year") - 1, prev_value)
    out = rows.withColumn("previous_squad_value_eur", previous)
    return out.select(
        "club_id",
        "club_name",
        "season_start_year",
        "total_squad_value_eur",
        "previous_squad_value_eur",
        (F.col("total_squad_value_eur") - F.col("previous_squad_value_eur")).alias("change_eur"),
        gap_pct(F.col("total_squad_value_eur"), F.col("previous_squad_value_eur")).alias("change_pct"),
        "is_focus",
        "is_peer",
    )


def inflation_adjusted_spend(transfers: DataFrame) -> DataFrame:
    """Per buying club: number of paid signings, fees paid, and the same fees in the prices of the latest season.

    A season's price level is the mean fee of all its paid moves, those to unknown clubs included.
    """
    paid = transfers.where("transfer_fee > 0").groupBy("to_club_id", accounts_season(F.col("transfer_date")).alias("season"))
    spent = paid.agg(F.count("*").alias("signings"), F.sum("transfer_fee").alias("fees"))
    levels = spent.groupBy("season").agg((F.sum("fees") / F.sum("signings")).alias("level"))
    today = levels.select(F.max_by("level", "season")).scalar()
    return spent.where("to_club_id is not null").join(levels, "season").groupBy(F.col("to_club_id").alias("club_id")).agg(
        F.sum("signings").alias("paid_signings"),
        F.sum("fees").alias("spend_eur"),
        F.sum(F.col("fees") * today / F.col("level")).alias("adjusted_spend_eur"),
    )
