"""Transfer money flows: per club and season spend, income, signings and departures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import fee_or_zero


def involving_club(transfers: DataFrame, club_id: int) -> DataFrame:
    """Moves in which the club buys or sells; pushed down to the scan as an OR filter."""
    return transfers.where((F.col("to_club_id") == F.lit(club_id)) | (F.col("from_club_id") == F.lit(club_id)))


def focus_season_flows(transfers: DataFrame, club_id: int) -> DataFrame:
    """Spend, income, signings and departures of one club per transfer season label.

    A NULL fee adds 0 and still counts as a move; a move from the club to itself
    counts as both a signing and a departure.
    """
    fee0 = fee_or_zero(F.col("transfer_fee"))
    buys = F.col("to_club_id") == F.lit(club_id)
    sells = F.col("from_club_id") == F.lit(club_id)
    return (
        involving_club(transfers, club_id)
        .groupBy("transfer_season")
        .agg(
            F.sum(F.when(buys, fee0).otherwise(F.lit(0.0))).alias("total_spend_eur"),
            F.sum(F.when(sells, fee0).otherwise(F.lit(0.0))).alias("total_income_eur"),
            F.count_if(F.coalesce(buys, F.lit(False))).alias("signings"),
            F.count_if(F.coalesce(sells, F.lit(False))).alias("departures"),
        )
        .withColumn("net_spend_eur", F.col("total_spend_eur") - F.col("total_income_eur"))
    )


def transfer_legs(transfers: DataFrame) -> DataFrame:
    """Split each move into a buying leg for to_club_id and a selling leg for from_club_id.

    Columns: club_id, transfer_season, spend, income, is_buy, is_sell. Legs of a
    NULL club are dropped. One pass over the input: the two legs are produced by
    an inline array, not by a union that would scan twice.
    """
    fee0 = fee_or_zero(F.col("transfer_fee"))
    legs = F.array(
        F.struct(
            F.col("to_club_id").alias("club_id"),
            fee0.alias("spend"),
            F.lit(0.0).alias("income"),
            F.lit(1).alias("is_buy"),
            F.lit(0).alias("is_sell"),
        ),
        F.struct(
            F.col("from_club_id").alias("club_id"),
            F.lit(0.0).alias("spend"),
            fee0.alias("income"),
            F.lit(0).alias("is_buy"),
            F.lit(1).alias("is_sell"),
        ),
    )
    return (
        transfers.select("transfer_season", F.inline(legs))
        .where(F.col("club_id").isNotNull())
    )


def club_season_ledger(transfers: DataFrame) -> DataFrame:
    """Per club and transfer season: spend, income, net spend, signings and departures."""
    return (
        transfer_legs(transfers)
        .groupBy("club_id", "transfer_season")
        .agg(
            F.sum("spend").alias("spend_eur"),
            F.sum("income").alias("income_eur"),
            F.sum("is_buy").cast("bigint").alias("signings"),
            F.sum("is_sell").cast("bigint").alias("departures"),
        )
        .withColumn("net_spend_eur", F.col("spend_eur") - F.col("income_eur"))
        .select("club_id", "transfer_season", "spend_eur", "income_eur", "net_spend_eur", "signings", "departures")
    )
