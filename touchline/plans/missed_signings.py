"""What the same money would have bought: the best signing of a season and position up to each fee."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.club_accounts import accounts_season
from touchline.plans.retention import paid_signings, values_after

#: Fees of one step are compared within one task, each about 5 % of the fee wide.
STEPS_PER_E = 20


def best_up_to(rows: DataFrame, keys: list[str], amount: str, best: str) -> DataFrame:
    """(keys, amount, best): for each amount the largest `best` struct of any row with no higher amount.

    A group may hold a large part of all rows. So amounts are first reduced to one row each, then scanned in
    steps of like amounts, and what lower steps offer is brought in from one row for each step.
    """
    one = rows.groupBy(*keys, amount).agg(F.max(best).alias(best)).withColumn("step", F.floor(F.ln(amount) * STEPS_PER_E))
    within = Window.partitionBy(*keys, "step").orderBy(amount).rowsBetween(Window.unboundedPreceding, 0)
    below = Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = one.groupBy(*keys, "step").agg(F.max(best).alias("top")).select(*keys, "step", F.max("top").over(below).alias("lower"))
    scanned = one.select(*keys, amount, "step", F.max(best).over(within).alias("own"))
    return scanned.join(steps, [*keys, "step"]).select(*keys, amount, F.greatest("own", "lower").alias(best))


def missed_signings(transfers: DataFrame, valuations: DataFrame, players: DataFrame, years: int = 2) -> DataFrame:
    """Each paid signing beside the best of its season and position for no more money, by value `years` later.

    Signings count if they have such a value and their player is in players. Ties go to the lower fee, then
    the lower player_id.
    """
    places = players.groupBy("player_id").agg(F.min("position").alias("position"))
    signings = paid_signings(transfers).select("player_id", "transfer_date", "to_club_id", "transfer_fee")
    valued = values_after(signings, valuations, years).where(F.col("years_after") == years).join(places, "player_id")
    valued = valued.withColumn("season", accounts_season(F.col("transfer_date"))).withColumn("position", F.coalesce("position", F.lit("")))
    offer = F.struct(F.col("value_eur").alias("value"), (-F.col("transfer_fee")).alias("fee"), (-F.col("player_id")).alias("player"))
    best = best_up_to(valued.withColumn("best", offer), ["season", "position"], "transfer_fee", "best")
    return valued.join(best, ["season", "position", "transfer_fee"]).select(
        "player_id",
        "transfer_date",
        "to_club_id",
        "transfer_fee",
        F.nullif("position", F.lit("")).alias("position"),
        "value_eur",
        (-F.col("best.player")).alias("best_player_id"),
        (-F.col("best.fee")).alias("best_fee_eur"),
        F.col("best.value").alias("best_value_eur"),
        (F.col("best.value") - F.col("value_eur")).alias("missed_value_eur"),
    )
