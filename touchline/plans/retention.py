"""Whether transfer fees hold their worth: what the market says of paid signings years later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import share_pct
from touchline.operators.asof import join_newest

YEARS = 5


def paid_signings(transfers: DataFrame) -> DataFrame:
    """Moves for a fee to a known club."""
    return transfers.where((F.col("transfer_fee") > 0) & F.col("to_club_id").isNotNull())


def values_after(signings: DataFrame, valuations: DataFrame, years: int = YEARS) -> DataFrame:
    """Each signing once for each of the next `years` anniversaries by which it has been valued anew.

    Adds years_after and value_eur. Only the newest valuation of the year up to the anniversary counts, at
    whatever club. An anniversary after the last date of the valuations hasn't come yet and gives no row.
    signings need player_id and transfer_date.
    """
    last_day = valuations.select(F.max("date").alias("last_day")).scalar()
    due = signings.select("*", F.explode(F.sequence(F.lit(1), F.lit(years))).alias("years_after"))
    due = due.withColumn("anniversary", F.add_months("transfer_date", F.col("years_after") * 12)).where(F.col("anniversary") <= last_day)
    valued = join_newest(due, "anniversary", valuations, "date", ["player_id"], F.col("market_value_in_eur"), "newest")
    in_year = F.col("newest.day") > F.add_months("transfer_date", (F.col("years_after") - 1) * 12)
    return valued.where(in_year).withColumn("value_eur", F.col("newest.value")).drop("newest", "anniversary")


def value_retention(transfers: DataFrame, valuations: DataFrame) -> DataFrame:
    """Per club and years since the signing: fees paid, and what the market made of the players."""
    signings = paid_signings(transfers).groupBy("player_id", "transfer_date", "to_club_id").agg(
        F.count("*").alias("signings"), F.sum("transfer_fee").alias("fees_eur")
    )
    totals = values_after(signings, valuations).groupBy(F.col("to_club_id").alias("club_id"), "years_after").agg(
        F.sum("signings").alias("signings"),
        F.sum("fees_eur").alias("fees_eur"),
        F.sum(F.col("value_eur") * F.col("signings")).alias("value_eur"),
    )
    return totals.withColumn("retained_pct", share_pct(F.col("value_eur"), F.col("fees_eur")))
