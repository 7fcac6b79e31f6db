"""Declared schemas of the sources and the nine dashboard tables.

Sources are bound by column name: a file may hold more columns, in any order.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_DDL = {
    "competitions": (
        "competition_id STRING, competition_code STRING, name STRING, sub_type STRING, type STRING, "
        "country_name STRING, confederation STRING, is_major_national_league BOOLEAN"
    ),
    "clubs": (
        "club_id BIGINT, club_code STRING, name STRING, domestic_competition_id STRING, "
        "total_market_value DOUBLE, squad_size INT, average_age DOUBLE, foreigners_number INT, "
        "foreigners_percentage DOUBLE, national_team_players INT, stadium_name STRING, stadium_seats INT, "
        "net_transfer_record STRING, coach_name STRING, last_season INT"
    ),
    "players": (
        "player_id BIGINT, first_name STRING, last_name STRING, name STRING, last_season INT, "
        "current_club_id BIGINT, player_code STRING, country_of_birth STRING, city_of_birth STRING, "
        "country_of_citizenship STRING, date_of_birth DATE, sub_position STRING, position STRING, "
        "foot STRING, height_in_cm INT, contract_expiration_date DATE, agent_name STRING, "
        "current_club_domestic_competition_id STRING, current_club_name STRING, "
        "market_value_in_eur DOUBLE, highest_market_value_in_eur DOUBLE"
    ),
    "player_valuations": (
        "player_id BIGINT, date DATE, market_value_in_eur DOUBLE, current_club_name STRING, "
        "current_club_id BIGINT, player_club_domestic_competition_id STRING"
    ),
    "transfers": (
        "player_id BIGINT, transfer_date DATE, transfer_season STRING, from_club_id BIGINT, "
        "to_club_id BIGINT, from_club_name STRING, to_club_name STRING, transfer_fee DOUBLE, "
        "market_value_in_eur DOUBLE, player_name STRING"
    ),
    "games": (
        "game_id BIGINT, competition_id STRING, season INT, round STRING, date DATE, "
        "home_club_id BIGINT, away_club_id BIGINT, home_club_goals INT, away_club_goals INT, "
        "home_club_position INT, away_club_position INT, stadium STRING, attendance BIGINT, "
        "referee STRING, competition_type STRING"
    ),
    "club_games": (
        "game_id BIGINT, club_id BIGINT, own_goals INT, own_position INT, own_manager_name STRING, "
        "opponent_id BIGINT, opponent_goals INT, opponent_position INT, opponent_manager_name STRING, "
        "hosting STRING, is_win INT"
    ),
    "transfer_terms": "player_id BIGINT, transfer_date DATE, to_club_id BIGINT, is_loan BOOLEAN, contract_until DATE",
    "club_accounts": "club_id BIGINT, season INT, revenue_eur DOUBLE, wages_eur DOUBLE, other_costs_eur DOUBLE",
}

REQUIRED_SOURCES = ("competitions", "clubs", "players", "player_valuations", "transfers")
OPTIONAL_SOURCES = ("games", "club_games")
ALL_SOURCES = REQUIRED_SOURCES + OPTIONAL_SOURCES  # what the dashboard reads
FINANCE_SOURCES = ("transfer_terms", "club_accounts")  # for club accounts only

OUTPUT_DDL = {
    "dim_clubs": (
        "club_id BIGINT, club_name STRING, domestic_competition_id STRING, squad_size INT, "
        "average_age DOUBLE, foreigners_number INT, foreigners_percentage DOUBLE, "
        "national_team_players INT, stadium_name STRING, stadium_seats INT, net_transfer_record STRING, "
        "coach_name STRING, last_season INT, is_focus INT, is_peer INT"
    ),
    "dim_competitions": (
        "competition_id STRING, competition_name STRING, sub_type STRING, type STRING, "
        "country_name STRING, confederation STRING"
    ),
    "fact_player_valuations": (
        "player_id BIGINT, player_name STRING, valuation_date DATE, market_value_in_eur DOUBLE, "
        "current_club_name STRING, current_club_id BIGINT, player_club_domestic_competition_id STRING, "
        "is_focus_player INT, is_peer_player INT"
    ),
    "dim_players": (
        "player_id BIGINT, player_name STRING, first_name STRING, last_name STRING, date_of_birth DATE, "
        "country_of_birth STRING, country_of_citizenship STRING, position STRING, sub_position STRING, "
        "foot STRING, height_in_cm INT, contract_expiration_date DATE, current_club_id BIGINT, "
        "current_club_name STRING, current_club_domestic_competition_id STRING, "
        "current_market_value_eur DOUBLE, highest_market_value_in_eur DOUBLE, last_season INT, "
        "is_focus_player INT, is_peer_player INT"
    ),
    "fact_transfers_league": (
        "player_id BIGINT, player_name STRING, transfer_date DATE, transfer_season STRING, "
        "from_club_id BIGINT, from_club_name STRING, to_club_id BIGINT, to_club_name STRING, "
        "transfer_fee DOUBLE, player_market_value_at_transfer DOUBLE, focus_signing INT, "
        "focus_departure INT, peer_signing INT, peer_departure INT, focus_net_fee DOUBLE"
    ),
    "fact_transfers_focus": (
        "player_id BIGINT, player_name STRING, transfer_date DATE, transfer_season STRING, "
        "from_club_id BIGINT, from_club_name STRING, to_club_id BIGINT, to_club_name STRING, "
        "transfer_fee DOUBLE, player_market_value_at_transfer DOUBLE, transfer_direction STRING, "
        "net_fee_eur DOUBLE"
    ),
    "fact_squad_valuations": (
        "club_id BIGINT, club_name STRING, season_start_year INT, season_label STRING, "
        "player_count BIGINT, total_squad_value_eur DOUBLE, avg_player_value_eur DOUBLE, "
        "max_player_value_eur DOUBLE, is_focus INT, is_peer INT"
    ),
    "kpi_focus_finances": (
        "transfer_season STRING, total_spend_eur DOUBLE, total_income_eur DOUBLE, net_spend_eur DOUBLE, "
        "signings BIGINT, departures BIGINT, total_squad_value_eur DOUBLE, avg_player_value_eur DOUBLE, "
        "max_player_value_eur DOUBLE, squad_size_valued BIGINT"
    ),
    "kpi_league_averages": (
        "transfer_season STRING, group_label STRING, avg_spend_eur DOUBLE, avg_income_eur DOUBLE, "
        "avg_net_spend_eur DOUBLE, avg_squad_value_eur DOUBLE, total_spend_eur DOUBLE, club_count BIGINT"
    ),
}

DASHBOARD_TABLES = tuple(OUTPUT_DDL)


def source_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(SOURCE_DDL[name])


def output_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(OUTPUT_DDL[name])
