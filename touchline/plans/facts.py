"""Fact tables: newest valuations, league and focus transfers, squad values per season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import ClubScope
from touchline.functions import club_flag, fee_or_zero, negate, peer_flag, season_label, season_start_year, signed_fee
from touchline.operators.flows import involving_club
from touchline.operators.joins import league_club_ids, league_club_names, mark_membership
from touchline.operators.latest import newest_valuations
from touchline.operators.rollups import squad_rollup

TRANSFER_PASS_THROUGH = (
    "player_id",
    "player_name",
    "transfer_date",
    "transfer_season",
    "from_club_id",
    "from_club_name",
    "to_club_id",
    "to_club_name",
    "transfer_fee",
)


def latest_valuations(valuations: DataFrame) -> DataFrame:
    """Each player's newest valuation over all clubs and dates (one row per player_id)."""
    return newest_valuations(valuations, ["player_id"])


def fact_player_valuations(valuations: DataFrame, players: DataFrame, scope: ClubScope) -> DataFrame:
    """Newest valuation of every valued player at any club, with the player's name.

    The pick aggregates valuations to one row per player before the join, so the
    join sees one row per player on each side and reuses the aggregate's
    partitioning by player_id; players absent from the player table keep a NULL name.
    """
    latest = latest_valuations(valuations)
    names = players.select("player_id", F.col("name").alias("player_name")).where(F.col("player_id").isNotNull())
    club = F.col("current_club_id")
    return latest.join(names, "player_id", "left").select(
        "player_id",
        "player_name",
        F.col("date").alias("valuation_date"),
        "market_value_in_eur",
        "current_club_name",
        "current_club_id",
        "player_club_domestic_competition_id",
        club_flag(club, scope.focus_club_id).alias("is_focus_player"),
        peer_flag(club, scope.peer_club_ids).alias("is_peer_player"),
    )


def mark_league_moves(transfers: DataFrame, clubs: DataFrame, scope: ClubScope) -> DataFrame:
    """Add buyer_in_league / seller_in_league flags through two broadcast lookups."""
    ids = league_club_ids(clubs, scope)
    marked = mark_membership(transfers, "to_club_id", ids, "buyer_in_league")
    return mark_membership(marked, "from_club_id", ids, "seller_in_league")


def league_transfers(transfers: DataFrame, clubs: DataFrame, scope: ClubScope) -> DataFrame:
    """Moves with a league club at either end; a move inside the league appears once."""
    marked = mark_league_moves(transfers, clubs, scope)
    return marked.where(F.col("buyer_in_league") | F.col("seller_in_league"))


# Newest move first; the trailing keys only break ties, so that the range
# partitioner can split a busy transfer-deadline day across tasks.
TRANSFER_ORDER = (
    ("transfer_date", True),
    ("player_id", False),
    ("from_club_id", False),
    ("to_club_id", False),
    ("transfer_fee", False),
)


def order_transfers(df: DataFrame) -> DataFrame:
    return df.orderBy(*[F.desc_nulls_last(c) if desc else F.asc_nulls_first(c) for c, desc in TRANSFER_ORDER])


def fact_transfers_league(transfers: DataFrame, clubs: DataFrame, scope: ClubScope, ordered: bool = True) -> DataFrame:
    """League moves with focus/peer signing and departure flags and the focus club's signed fee."""
    src, dst = F.col("from_club_id"), F.col("to_club_id")
    out = league_transfers(transfers, clubs, scope).select(
        *TRANSFER_PASS_THROUGH,
        F.col("market_value_in_eur").alias("player_market_value_at_transfer"),
        club_flag(dst, scope.focus_club_id).alias("focus_signing"),
        club_flag(src, scope.focus_club_id).alias("focus_departure"),
        peer_flag(dst, scope.peer_club_ids).alias("peer_signing"),
        peer_flag(src, scope.peer_club_ids).alias("peer_departure"),
        signed_fee(src, dst, F.col("transfer_fee"), scope.focus_club_id).alias("focus_net_fee"),
    )
    return order_transfers(out) if ordered else out


def fact_transfers_focus(transfers: DataFrame, scope: ClubScope, ordered: bool = True) -> DataFrame:
    """Every move of the focus club, in or out, with direction and signed fee; no league filter.

    A move from the focus club to itself is 'IN' with +fee.
    """
    buys = F.col("to_club_id") == F.lit(scope.focus_club_id)
    fee0 = fee_or_zero(F.col("transfer_fee"))
    out = involving_club(transfers, scope.focus_club_id).select(
        *TRANSFER_PASS_THROUGH,
        F.col("market_value_in_eur").alias("player_market_value_at_transfer"),
        F.when(buys, F.lit("IN")).otherwise(F.lit("OUT")).alias("transfer_direction"),
        F.when(buys, fee0).otherwise(negate(fee0)).alias("net_fee_eur"),
    )
    return order_transfers(out) if ordered else out


def with_season(valuations: DataFrame, scope: ClubScope) -> DataFrame:
    return valuations.withColumn("season_start_year", season_start_year(F.col("date"), scope.season_start_month))


def player_season_snapshots(valuations: DataFrame, clubs: DataFrame, scope: ClubScope) -> DataFrame:
    """Each player's newest in-league valuation per season (NULL season included).

    The league filter runs before the pick: a player who left the league still
    counts at their last league club, and one who moved within the league counts
    at the club of their newest in-league row.
    """
    in_league = valuations.join(
        league_club_ids(clubs, scope).withColumnRenamed("club_id", "current_club_id"), "current_club_id", "left_semi"
    )
    newest = newest_valuations(with_season(in_league, scope), ["player_id", "season_start_year"])
    return newest.select(
        "player_id",
        "season_start_year",
        F.col("current_club_id").alias("club_id"),
        F.col("date").alias("valuation_date"),
        "market_value_in_eur",
    )


def squad_values_by_club(
    valuations: DataFrame | None, clubs: DataFrame, scope: ClubScope, snapshots: DataFrame | None = None
) -> DataFrame:
    """Squad rollup per league club and season, before names, labels and flags.

    snapshots may pass in an already built player_season_snapshots result.
    """
    if snapshots is None:
        snapshots = player_season_snapshots(valuations, clubs, scope)
    return squad_rollup(snapshots, ["club_id", "season_start_year"])


def fact_squad_valuations(
    valuations: DataFrame,
    clubs: DataFrame,
    scope: ClubScope,
    ordered: bool = True,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Squad value per league club and season, each player counted once per season.

    The club name is joined after aggregating (one name per club id), so a
    repeated clubs row cannot inflate the totals. rollup may pass in an already
    built squad_values_by_club result.
    """
    if rollup is None:
        rollup = squad_values_by_club(valuations, clubs, scope)
    club = F.col("club_id")
    out = rollup.join(league_club_names(clubs, scope), "club_id", "inner").select(
        "club_id",
        "club_name",
        "season_start_year",
        season_label(F.col("season_start_year")).alias("season_label"),
        "player_count",
        "total_squad_value_eur",
        "avg_player_value_eur",
        "max_player_value_eur",
        club_flag(club, scope.focus_club_id).alias("is_focus"),
        peer_flag(club, scope.peer_club_ids).alias("is_peer"),
    )
    if ordered:
        out = out.orderBy(F.desc_nulls_last("season_start_year"), F.desc_nulls_last("total_squad_value_eur"), F.asc("club_id"))
    return out


def focus_snapshots(valuations: DataFrame, scope: ClubScope) -> DataFrame:
    """Each player's newest focus-club valuation per season (same columns as player_season_snapshots).

    The club filter comes first and reaches the Parquet scan.
    """
    focus_rows = valuations.where(F.col("current_club_id") == F.lit(scope.focus_club_id))
    newest = newest_valuations(with_season(focus_rows, scope), ["player_id", "season_start_year"])
    return newest.select(
        "player_id",
        "season_start_year",
        F.col("current_club_id").alias("club_id"),
        F.col("date").alias("valuation_date"),
        "market_value_in_eur",
    )


def focus_squad_by_season(valuations: DataFrame | None, scope: ClubScope, snapshots: DataFrame | None = None) -> DataFrame:
    """Focus club squad value per valuation season, at each player's newest focus-club row.

    A player valued later that season at another club still counts here.
    snapshots may pass in an already built focus_snapshots result.
    """
    if snapshots is None:
        snapshots = focus_snapshots(valuations, scope)
    rollup = squad_rollup(snapshots, ["season_start_year"])
    return rollup.select(
        "season_start_year",
        season_label(F.col("season_start_year")).alias("season_label"),
        "total_squad_value_eur",
        "avg_player_value_eur",
        "max_player_value_eur",
        F.col("player_count").alias("squad_size_valued"),
    )
