"""Accounts of all clubs: transfer fees charged over contracts, pre-tax results and profits on players who left.

A season here runs from 1 July, as clubs' accounts do. A fee is an asset of the buying club, charged in
equal shares to the seasons of the contract. When the player moves on, what is still due is charged at
once, so each fee is charged exactly once. Moves on loan, and the returns from them, play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import fee_or_zero, season_start_year
from touchline.operators.asof import join_newest

ACCOUNTS_START_MONTH = 7
AMOUNTS = ("revenue_eur", "wages_eur", "other_costs_eur")


def accounts_season(date: Column) -> Column:
    return season_start_year(date, ACCOUNTS_START_MONTH)


def permanent_moves(transfers: DataFrame, terms: DataFrame) -> DataFrame:
    """Moves that aren't loans, equal ones as one row: their number, fees, highest fee and contract_until.

    A move whose terms are missing, or don't say whether it is a loan, is permanent.
    """
    moves = transfers.groupBy("player_id", "transfer_date", "from_club_id", "to_club_id").agg(
        F.count("*").alias("moves"),
        F.sum(fee_or_zero(F.col("transfer_fee"))).alias("fees"),
        F.max(fee_or_zero(F.col("transfer_fee"))).alias("highest_fee"),
    )
    keys = ["player_id", "transfer_date", "to_club_id"]
    agreed = terms.groupBy(*keys).agg(F.max("is_loan").alias("is_loan"), F.max("contract_until").alias("contract_until"))
    joined = moves.join(agreed, keys, "left").where(~F.coalesce("is_loan", F.lit(False)))
    return joined.drop("is_loan").withColumn("season", accounts_season(F.col("transfer_date")))


def fee_charges(moves: DataFrame, *keys: str) -> DataFrame:
    """The charges of all fees: a row per `keys`, terms of charging and season, with charged and still_due.

    `keys` are columns of the moves, such as the buying club. Fees with the same keys and seasons are added
    up before they are spread, so the rows don't grow with the moves of a club.
    """
    following = Window.partitionBy("player_id").orderBy("transfer_date")
    days = moves.select("player_id", "transfer_date").distinct()
    days = days.withColumn("left_in", accounts_season(F.lead("transfer_date").over(following)))
    last = F.greatest("season", accounts_season(F.col("contract_until")))  # a missing contract_until is left out
    spread = moves.where("fees > 0").join(days, ["player_id", "transfer_date"], "left").withColumn("last", last)
    spread = spread.groupBy(*keys, F.col("season").alias("first"), "last", F.least("last", "left_in").alias("end")).agg(F.sum("fees").alias("fees"))
    share = F.col("fees") / (F.col("last") - F.col("first") + 1)
    before = share * (F.col("season") - F.col("first"))
    is_end = F.col("season") == F.col("end")
    return spread.withColumn("season", F.explode(F.sequence("first", "end"))).select(
        *keys,
        "season",
        F.when(is_end, F.col("fees") - before).otherwise(share).alias("charged"),
        F.when(is_end, F.lit(0.0)).otherwise(F.col("fees") - before - share).alias("still_due"),
    )


def pretax_results(accounts: DataFrame, transfers: DataFrame, terms: DataFrame) -> DataFrame:
    """Each statement of the clubs' accounts with amortisation, player sales and the result before tax.

    The result is NULL when one of the statement's amounts is. Repeated statements count once.
    """
    moves = permanent_moves(transfers, terms)
    charges = fee_charges(moves, "to_club_id").groupBy(F.col("to_club_id").alias("club_id"), "season").agg(
        F.sum("charged").alias("amortisation_eur")
    )
    sales = moves.groupBy(F.col("from_club_id").alias("club_id"), "season").agg(F.sum("fees").alias("player_sales_eur"))
    statements = accounts.select("club_id", "season", *AMOUNTS).distinct()
    joined = statements.join(charges, ["club_id", "season"], "left").join(sales, ["club_id", "season"], "left")
    joined = joined.fillna(0.0, ["amortisation_eur", "player_sales_eur"])
    result = F.expr("revenue_eur + player_sales_eur - wages_eur - other_costs_eur - amortisation_eur")
    return joined.select("club_id", "season", *AMOUNTS, "amortisation_eur", "player_sales_eur", result.alias("pretax_result_eur"))


def sale_profits(transfers: DataFrame, terms: DataFrame) -> DataFrame:
    """Per selling club and season: income from players who left, what they had cost, and the profit.

    A player's cost is the fee of the club's latest earlier signing of that player. Players whom the
    club never signed are homegrown and cost nothing.
    """
    moves = permanent_moves(transfers, terms)
    left = moves.where(F.col("from_club_id").isNotNull()).withColumnRenamed("from_club_id", "club_id").drop("to_club_id")
    signed = moves.select("player_id", F.col("to_club_id").alias("club_id"), "transfer_date", "highest_fee")
    sold = join_newest(
        left, "transfer_date", signed, "transfer_date", ["player_id", "club_id"], F.col("highest_fee"), "signing", same_day=False
    )
    totals = sold.groupBy("club_id", "season").agg(
        F.sum("moves").alias("departures"),
        F.sum("fees").alias("income_eur"),
        F.sum(F.coalesce("signing.value", F.lit(0.0)) * F.col("moves")).alias("cost_eur"),
        F.sum(F.when(F.col("signing").isNull(), F.col("fees")).otherwise(0.0)).alias("homegrown_income_eur"),
    )
    profit = (F.col("income_eur") - F.col("cost_eur")).alias("profit_eur")
    return totals.select("club_id", "season", "departures", "income_eur", "cost_eur", profit, "homegrown_income_eur")


def squad_book_values(transfers: DataFrame, terms: DataFrame, valuations: DataFrame) -> DataFrame:
    """Per club and season's end: what the signings still stand at in the books, against their market value.

    Only seasons that ended by the last date of the valuations. A player whom nobody has valued has no
    market value and nothing to write down.
    """
    last_day = valuations.select(F.max("date").alias("last_day")).scalar()
    charges = fee_charges(permanent_moves(transfers, terms), "to_club_id", "player_id").where(F.col("to_club_id").isNotNull())
    ends = F.make_date(F.col("season") + 1, F.lit(6), F.lit(30))
    books = charges.where("still_due > 0").groupBy("to_club_id", "player_id", "season").agg(F.sum("still_due").alias("book"))
    books = books.withColumn("ends", ends).where(F.col("ends") <= last_day)
    valued = join_newest(books, "ends", valuations, "date", ["player_id"], F.col("market_value_in_eur"), "newest")
    value = F.col("newest.value")
    return valued.groupBy(F.col("to_club_id").alias("club_id"), "season").agg(
        F.count("*").alias("players"),
        F.sum("book").alias("book_value_eur"),
        F.sum(value).alias("market_value_eur"),
        F.sum(F.greatest(F.lit(0.0), F.when(value.isNotNull(), F.col("book") - value))).alias("write_down_eur"),
    )
