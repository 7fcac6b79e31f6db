"""What each player will be worth a year on, learned from how the values of earlier seasons went on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.latest import pick_first
from touchline.operators.yearly_fit import fit_by_year, predicted
from touchline.plans.club_accounts import accounts_season
from touchline.workspace import cut_lineage

TYPICAL_LOG_VALUE, TYPICAL_AGE = 13.0, 26.0
#: Ages at which the course of a value may bend.
TURNS = (20, 23, 26, 29, 32)


def season_end_values(valuations: DataFrame) -> DataFrame:
    """(player_id, season, value_eur, club_id): each player's newest value above 0 of each season, and where it was given."""
    dated = valuations.where("market_value_in_eur > 0 and date is not null and player_id is not null")
    dated = dated.withColumn("season", accounts_season(F.col("date")))
    order = [("date", True), ("market_value_in_eur", True), ("current_club_id", False)]
    newest = pick_first(dated, ["player_id", "season"], order, ["date", "market_value_in_eur", "current_club_id"])
    return newest.select("player_id", "season", F.col("market_value_in_eur").alias("value_eur"), F.col("current_club_id").alias("club_id"))


def _features() -> list[Column]:
    """Known at the season's end: value, its change since the season before, age."""
    log = (F.ln("value_eur") - TYPICAL_LOG_VALUE) / 3
    known = F.col("earlier_eur").isNotNull()
    change = F.when(known, F.ln(F.col("value_eur") / F.col("earlier_eur"))).otherwise(0.0)
    dated = F.col("date_of_birth").isNotNull()
    age = F.months_between(F.make_date(F.col("season") + 1, F.lit(6), F.lit(30)), "date_of_birth") / 12
    bends = [F.when(dated, F.greatest(age - turn, F.lit(0.0))).otherwise(0.0) / 5 for turn in TURNS]
    return [F.lit(1.0), log, log * log, known.cast("double"), change, dated.cast("double"), F.when(dated, age - TYPICAL_AGE).otherwise(0.0) / 5, *bends]


def value_forecasts(valuations: DataFrame, players: DataFrame) -> DataFrame:
    """Each player and season with a value, from the second season on, with the forecast for a year later.

    It holds for players who stay at their club, and is learned from those who did. A season's forecasts use only
    seasons that had ended by then. Seasons that end after the last valuation have none.
    """
    last_day = valuations.select(F.max("date").alias("last_day")).scalar()
    career = Window.partitionBy("player_id").orderBy("season")
    at = lambda column, step: F.when(F.lag("season", step).over(career) == F.col("season") - step, F.lag(column, step).over(career))
    births = players.groupBy("player_id").agg(F.min("date_of_birth").alias("date_of_birth"))
    seasons = season_end_values(valuations).withColumns(
        {"earlier_eur": at("value_eur", 1), "later_eur": at("value_eur", -1), "later_club_id": at("club_id", -1)}
    )
    seasons = seasons.where(F.make_date(F.col("season") + 1, F.lit(6), F.lit(30)) <= last_day)
    seasons = cut_lineage(seasons.join(births, "player_id", "left"))  # read twice

    features = _features()
    stayed = seasons.where("club_id = later_club_id")
    fits = fit_by_year(stayed, "season", features, F.ln(F.col("later_eur") / F.col("value_eur")), [0.0] * len(features))
    first = seasons.select(F.min("season")).scalar()
    forecast = F.col("value_eur") * F.exp(F.coalesce(predicted(features), F.lit(0.0)))
    return seasons.where(F.col("season") > first).join(F.broadcast(fits), "season", "left").select("player_id", "season", "value_eur", forecast.alias("forecast_eur"))
