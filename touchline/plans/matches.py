"""Match results beside club finances: what a club's transfer spending bought on the pitch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import ClubScope
from touchline.functions import parse_season_start, season_label
from touchline.operators.flows import club_season_ledger
from touchline.operators.joins import league_club_ids, league_club_names
from touchline.operators.latest import newest_valuations
from touchline.operators.rollups import squad_rollup
from touchline.plans.facts import with_season


def match_sides(games: DataFrame) -> DataFrame:
    """Each game as two rows, one from each club's side: goals for and against, result points.

    The sides come from one pass over games through an inline array, not a union.
    """
    sides = F.array(
        F.struct(
            F.col("home_club_id").alias("club_id"),
            F.col("home_club_goals").alias("goals_for"),
            F.col("away_club_goals").alias("goals_against"),
            F.lit("Home").alias("hosting"),
        ),
        F.struct(
            F.col("away_club_id").alias("club_id"),
            F.col("away_club_goals").alias("goals_for"),
            F.col("home_club_goals").alias("goals_against"),
            F.lit("Away").alias("hosting"),
        ),
    )
    rows = games.select("game_id", "season", "competition_id", F.inline(sides)).where(F.col("club_id").isNotNull())
    result = F.when(F.col("goals_for") > F.col("goals_against"), F.lit("W")).when(
        F.col("goals_for") == F.col("goals_against"), F.lit("D")
    ).when(F.col("goals_for") < F.col("goals_against"), F.lit("L"))
    points = F.when(result == "W", F.lit(3)).when(result == "D", F.lit(1)).when(result == "L", F.lit(0))
    return rows.withColumn("result", result).withColumn("points", points)


def club_season_results(games: DataFrame) -> DataFrame:
    """Matches, wins, draws, losses, goals and points per club and season."""
    sides = match_sides(games)
    return sides.groupBy("club_id", F.col("season").alias("season_start_year")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.sum("points").cast("bigint").alias("points"),
    )


def recorded_sides(club_games: DataFrame, games: DataFrame) -> DataFrame:
    """club_games rows per club and season, copies of the same club and game counted once."""
    one_per_side = club_games.select("club_id", "game_id").where(F.col("club_id").isNotNull()).dropDuplicates()
    seasons = games.select("game_id", F.col("season").alias("season_start_year"))
    return one_per_side.join(seasons, "game_id", "inner").groupBy("club_id", "season_start_year").agg(
        F.count(F.lit(1)).alias("recorded_sides")
    )


def ledger_by_start_year(transfers: DataFrame) -> DataFrame:
    """Club transfer flows per parsed season start year; labels naming the same year are added."""
    ledger = club_season_ledger(transfers).withColumn(
        "season_start_year", parse_season_start(F.col("transfer_season"))
    )
    return (
        ledger.where(F.col("season_start_year").isNotNull())
        .groupBy("club_id", "season_start_year")
        .agg(
            F.sum("spend_eur").alias("spend_eur"),
            F.sum("income_eur").alias("income_eur"),
            F.sum("signings").alias("signings"),
            F.sum("departures").alias("departures"),
        )
    )


def match_performance(
    games: DataFrame, club_games: DataFrame | None, clubs: DataFrame, transfers: DataFrame, scope: ClubScope
) -> DataFrame:
    """Per league club and match season: results, points and the club's transfer flows that season.

    The match season (games.season, its start year) joins the transfer season
    whose label parses to the same start year. Flows are 0 when the club made
    no move that season. net_spend_per_point_eur relates net spend to points
    won, NULL when no points were won. recorded_sides counts the club's rows in
    club_games, which may miss sides that games records.
    """
    ids = league_club_ids(clubs, scope)
    results = club_season_results(games).join(ids, "club_id", "left_semi")
    flows = ledger_by_start_year(transfers).join(ids, "club_id", "left_semi")
    joined = results.join(flows, ["club_id", "season_start_year"], "left")
    if club_games is not None:
        joined = joined.join(recorded_sides(club_games, games), ["club_id", "season_start_year"], "left")
    else:
        joined = joined.withColumn("recorded_sides", F.lit(None).cast("bigint"))
    spend = F.coalesce(F.col("spend_eur"), F.lit(0.0))
    income = F.coalesce(F.col("income_eur"), F.lit(0.0))
    net = spend - income
    return joined.join(league_club_names(clubs, scope), "club_id", "inner").select(
        "club_id",
        "club_name",
        "season_start_year",
        season_label(F.col("season_start_year")).alias("season_label"),
        "matches",
        "wins",
        "draws",
        "losses",
        "goals_for",
        "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        "points",
        F.try_divide(F.col("points").cast("double"), F.col("matches").cast("double")).alias("points_per_match"),
        spend.alias("spend_eur"),
        income.alias("income_eur"),
        net.alias("net_spend_eur"),
        F.coalesce(F.col("signings"), F.lit(0)).cast("bigint").alias("signings"),
        F.coalesce(F.col("departures"), F.lit(0)).cast("bigint").alias("departures"),
        F.try_divide(net, F.when(F.col("points") > 0, F.col("points").cast("double"))).alias("net_spend_per_point_eur"),
        F.coalesce(F.col("recorded_sides"), F.lit(0)).cast("bigint").alias("recorded_sides"),
    )


def squad_values_of_all_leagues(valuations: DataFrame, clubs: DataFrame, scope: ClubScope) -> DataFrame:
    """Squad value per league, club and season, each player at the club of their newest valuation in that league.

    One pass serves all leagues: the league is part of the key, so a player who changed leagues within a season
    counts in both.
    """
    leagues = clubs.select(F.col("club_id").alias("current_club_id"), F.col("domestic_competition_id").alias("competition_id")).dropna().distinct()
    newest = newest_valuations(with_season(valuations, scope).join(leagues, "current_club_id"), ["player_id", "season_start_year", "competition_id"])
    return squad_rollup(newest, ["competition_id", F.col("season_start_year").alias("season"), F.col("current_club_id").alias("club_id")])


def status_and_results(games: DataFrame, valuations: DataFrame, clubs: DataFrame, scope: ClubScope) -> DataFrame:
    """Per competition, season and club that played: rank by points won beside rank by squad value.

    A negative rank_gap says that the results fall short of the squad's worth.
    """
    keys = ["competition_id", "season", "club_id"]
    played = match_sides(games).groupBy(*keys).agg(F.count("*").alias("played"), F.sum("points").alias("points"))
    squads = squad_values_of_all_leagues(valuations, clubs, scope).select(*keys, F.col("total_squad_value_eur").alias("squad_value_eur"))
    table = Window.partitionBy("competition_id", "season")
    rank = lambda c: F.rank().over(table.orderBy(F.desc_nulls_last(c)))
    both = played.withColumn("points_per_game", F.col("points") / F.col("played")).join(squads, keys, "left")
    ranked = both.withColumn("points_rank", rank("points_per_game")).withColumn(
        "value_rank", F.when(F.col("squad_value_eur").isNotNull(), rank("squad_value_eur"))
    )
    return ranked.select(
        *keys, "played", "points", "points_per_game", "squad_value_eur", "points_rank", "value_rank",
        (F.col("value_rank") - F.col("points_rank")).alias("rank_gap"),
    )
