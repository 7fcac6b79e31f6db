"""Dimension tables of the dashboard: clubs, competitions and players of the league."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import ClubScope
from touchline.functions import club_flag, peer_flag
from touchline.operators.joins import league_club_ids, mark_membership


def dim_clubs(clubs: DataFrame, scope: ClubScope, ordered: bool = True) -> DataFrame:
    """League clubs with their attributes and focus/peer flags, by name.

    Membership has no time dimension: former league clubs are kept, and a
    repeated clubs row stays repeated (the club_ids_unique check reports it).
    """
    club = F.col("club_id")
    out = clubs.where(F.col("domestic_competition_id") == F.lit(scope.league_id)).select(
        "club_id",
        F.col("name").alias("club_name"),
        "domestic_competition_id",
        "squad_size",
        "average_age",
        "foreigners_number",
        "foreigners_percentage",
        "national_team_players",
        "stadium_name",
        "stadium_seats",
        "net_transfer_record",
        "coach_name",
        "last_season",
        club_flag(club, scope.focus_club_id).alias("is_focus"),
        peer_flag(club, scope.peer_club_ids).alias("is_peer"),
    )
    return out.orderBy(F.asc_nulls_first("club_name"), F.asc_nulls_first("club_id")) if ordered else out


def dim_competitions(competitions: DataFrame) -> DataFrame:
    """Every competition; no filter and no order."""
    return competitions.select(
        "competition_id",
        F.col("name").alias("competition_name"),
        "sub_type",
        "type",
        "country_name",
        "confederation",
    )


def dim_players(players: DataFrame, clubs: DataFrame, scope: ClubScope, ordered: bool = True) -> DataFrame:
    """Players whose league code is the league or whose current club is a league club.

    The current value is the players table's own figure, not the newest valuation.
    The league ids are a size-checked broadcast, so the player table is never shuffled.
    """
    marked = mark_membership(players, "current_club_id", league_club_ids(clubs, scope), "_club_in_league")
    club = F.col("current_club_id")
    out = marked.where(
        (F.col("current_club_domestic_competition_id") == F.lit(scope.league_id)) | F.col("_club_in_league")
    ).select(
        "player_id",
        F.col("name").alias("player_name"),
        "first_name",
        "last_name",
        "date_of_birth",
        "country_of_birth",
        "country_of_citizenship",
        "position",
        "sub_position",
        "foot",
        "height_in_cm",
        "contract_expiration_date",
        "current_club_id",
        "current_club_name",
        "current_club_domestic_competition_id",
        F.col("market_value_in_eur").alias("current_market_value_eur"),
        "highest_market_value_in_eur",
        "last_season",
        club_flag(club, scope.focus_club_id).alias("is_focus_player"),
        peer_flag(club, scope.peer_club_ids).alias("is_peer_player"),
    )
    return out.orderBy(F.asc_nulls_first("player_name"), F.asc_nulls_first("player_id")) if ordered else out
