"""Transfer accounting for the focus club: amortised signing costs and the transfer result.

Football clubs book a transfer fee as an asset and spread it evenly over the
player's contract (straight-line amortisation). When the player is sold, the
remaining book value is written off against the sale fee. Per season this
gives the amortisation charge and the profit on disposals; their difference
is the part of the club's pre-tax result that player trading drives.

Rules used here, as data permits:
  * an asset is a paid signing (fee > 0) of the focus club;
  * its life in seasons is the contract length when the player's recorded
    contract ends after the signing (whole years, rounded up), else
    default_years, and never less than 1; signings from CAPPED_FROM on get
    max_years at most, as European competition rules have it since then;
  * the charge is fee / life for each season from the signing season on,
    up to the season before the player leaves;
  * a departure disposes of every paid signing of that player made up to that
    day and not yet disposed of; what the charges have left of their fees is
    written off. A player without such a signing (from the academy) has no book
    value. So for every player who left, charges and write-offs add up to the
    fees paid, also when a signing is listed twice;
  * a free move out followed by a free return from the same club within
    LOAN_MONTHS is a loan: the asset stays, and it is no departure.
Wages, revenue and other costs are not in the sources, so the result is the
transfer component of the pre-tax result, not the whole of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import ClubScope
from touchline.functions import fee_or_zero, parse_season_start, season_label, season_start_year
from touchline.operators.flows import involving_club
from touchline.workspace import cut_lineage

# Transfer seasons change on 1 July, so a move date maps to a season from July.
TRANSFER_SEASON_START_MONTH = 7

#: Signings from this day on are amortised over max_years at most.
CAPPED_FROM = dt.date(2023, 7, 1)

#: A player who is back for free within so many months was on loan.
LOAN_MONTHS = 24


def _move_season(df: DataFrame) -> F.Column:
    parsed = parse_season_start(F.col("transfer_season"))
    return F.coalesce(parsed, season_start_year(F.col("transfer_date"), TRANSFER_SEASON_START_MONTH))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys where NULL matches NULL (a move with no player or date is still a group)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])


def next_on_or_after(days: DataFrame, keys: list[str], value: str, name: str, later_only: bool = False) -> DataFrame:
    """days (one row per keys and transfer_date) with the nearest non-NULL `value` from that day on.

    later_only leaves out the day itself. Days with no date come first. The scan
    runs in two bounded levels, so that no task holds all days of a busy key: a
    window over the days of one year (at most 366 rows), and one over a key's
    years, which brings in the first value of later years.
    """
    days = days.withColumn("year", F.year("transfer_date"))
    in_year = Window.partitionBy(*keys, "year").orderBy(F.asc_nulls_first("transfer_date")).rowsBetween(
        int(later_only), Window.unboundedFollowing
    )
    days = days.withColumn("in_year", F.first(value, ignorenulls=True).over(in_year))
    years = days.groupBy(*keys, "year").agg(
        F.min(F.when(F.col(value).isNotNull(), F.struct("transfer_date", value))).alias("year_first")
    )
    later = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("year")).rowsBetween(1, Window.unboundedFollowing)
    years = years.select(*keys, "year", F.first(f"year_first.{value}", ignorenulls=True).over(later).alias("later_year"))
    joined = _join_null_safe(days, years, [*keys, "year"])
    return joined.select(*keys, "transfer_date", F.coalesce("in_year", "later_year").alias(name))


def _without_loans(moves: DataFrame) -> DataFrame:
    """The moves but for free ones out that a free return from the same club follows within LOAN_MONTHS."""
    keys = ["player_id", "other_club_id"]
    free = moves.where(fee_or_zero(F.col("transfer_fee")) == 0)
    days = free.groupBy(*keys, "transfer_date").agg(F.max(F.when(F.col("buys"), F.col("transfer_date"))).alias("return_date"))
    returns = next_on_or_after(days, keys, "return_date", "back_on", later_only=True).where(F.col("back_on").isNotNull())
    on_loan = (
        ~F.col("buys")
        & (fee_or_zero(F.col("transfer_fee")) == 0)
        & (F.months_between("back_on", "transfer_date") <= LOAN_MONTHS)
    )
    joined = moves.join(returns, [*keys, "transfer_date"], "left")
    return joined.where(~F.coalesce(on_loan, F.lit(False))).drop("back_on")


def focus_events(transfers: DataFrame, scope: ClubScope) -> DataFrame:
    """The focus club's paid signings (signing_fee) and departures (sale_fee), loans left out.

    They are a small slice of the transfers that later steps read several times,
    so they are written once to the shared checkpoint folder.
    """
    focus = F.lit(scope.focus_club_id)
    buys = F.coalesce(F.col("to_club_id") == focus, F.lit(False))
    moves = involving_club(transfers, scope.focus_club_id).select(
        "player_id",
        "transfer_date",
        _move_season(transfers).alias("season_start_year"),
        "transfer_fee",
        buys.alias("buys"),
        F.when(buys, F.col("from_club_id")).otherwise(F.col("to_club_id")).alias("other_club_id"),
    )
    events = _without_loans(moves).select(
        "player_id",
        "transfer_date",
        "season_start_year",
        F.when(F.col("buys") & (F.col("transfer_fee") > 0), F.col("transfer_fee")).alias("signing_fee"),
        F.when(~F.col("buys"), fee_or_zero(F.col("transfer_fee"))).alias("sale_fee"),
    )
    return cut_lineage(events.where(F.col("signing_fee").isNotNull() | F.col("sale_fee").isNotNull()))


def signed_assets(events: DataFrame, players: DataFrame, max_years: int = 5, default_years: int = 5) -> DataFrame:
    """One row per paid signing: player, date, season, fee, life in seasons, and exit_season.

    exit_season is that of the player's first departure from the day of the
    signing on, NULL while the player stays.
    """
    days = events.groupBy("player_id", "transfer_date").agg(F.min(F.when(F.col("sale_fee").isNotNull(), F.col("season_start_year"))).alias("exit"))
    exits = next_on_or_after(days, ["player_id"], "exit", "exit_season")
    contracts = players.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.max("contract_expiration_date").alias("contract_expiration_date")
    )
    signings = events.where(F.col("signing_fee").isNotNull()).join(contracts, "player_id", "left")
    months = F.months_between(F.col("contract_expiration_date"), F.col("transfer_date"))
    life = F.greatest(F.lit(1), F.when(months > 0, F.ceil(months / 12)).otherwise(F.lit(default_years)))
    life = F.when(F.col("transfer_date") >= F.lit(CAPPED_FROM), F.least(F.lit(max_years), life)).otherwise(life)
    return _join_null_safe(signings, exits, ["player_id", "transfer_date"]).select(
        "player_id",
        "transfer_date",
        F.col("season_start_year").alias("signed_season"),
        F.col("signing_fee").alias("fee"),
        life.cast("int").alias("life"),
        "exit_season",
    )


def focus_transfer_accounts(
    transfers: DataFrame, players: DataFrame, scope: ClubScope, max_years: int = 5, default_years: int = 5
) -> DataFrame:
    """Per season: amortisation charge, disposal proceeds, book value written off and transfer result."""
    events = focus_events(transfers, scope)
    assets = signed_assets(events, players, max_years, default_years).where(F.col("signed_season").isNotNull())
    held = F.when(F.col("exit_season").isNotNull(), F.greatest(F.lit(0), F.col("exit_season") - F.col("signed_season")))
    assets = assets.withColumn("charged", F.least("life", held))  # the whole life while the player stays: NULL is left out
    charge = F.col("fee") / F.col("life")

    def booked(rows: DataFrame, season: F.Column, **values: F.Column) -> DataFrame:
        columns = {"assets": F.lit(0), "amortisation": F.lit(0.0), "sales": F.lit(0), "proceeds": F.lit(0.0), "book_value": F.lit(0.0)}
        return rows.select(season.alias("season_start_year"), *[v.alias(name) for name, v in (columns | values).items()])

    seasons = F.explode(F.sequence(F.col("signed_season"), F.col("signed_season") + F.col("charged") - 1))
    charges = booked(assets.where("charged > 0"), seasons, assets=F.lit(1), amortisation=charge)
    write_offs = booked(
        assets.where("exit_season is not null"), F.greatest("exit_season", "signed_season"), book_value=F.col("fee") - charge * F.col("charged")
    )
    sales = booked(events.where("sale_fee is not null"), F.col("season_start_year"), sales=F.lit(1), proceeds=F.col("sale_fee"))
    totals = charges.unionByName(write_offs).unionByName(sales).groupBy("season_start_year").agg(
        F.sum("assets").alias("assets_amortised"),
        F.sum("amortisation").alias("amortisation_eur"),
        F.sum("sales").alias("departures"),
        F.sum("proceeds").alias("disposal_proceeds_eur"),
        F.sum("book_value").alias("book_value_disposed_eur"),
    )
    profit = F.col("disposal_proceeds_eur") - F.col("book_value_disposed_eur")
    return totals.select(
        "season_start_year",
        season_label(F.col("season_start_year")).alias("season_label"),
        "assets_amortised",
        "amortisation_eur",
        "departures",
        "disposal_proceeds_eur",
        "book_value_disposed_eur",
        profit.alias("profit_on_disposal_eur"),
        (profit - F.col("amortisation_eur")).alias("pretax_transfer_result_eur"),
    ).orderBy(F.desc_nulls_last("season_start_year"))
