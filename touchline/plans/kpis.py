"""Seasonal KPI tables: the focus club's finances and the league and peer averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import ClubScope
from touchline.functions import fee_or_zero, literal_join_key, parse_season_start, year_join_key
from touchline.operators.flows import focus_season_flows, transfer_legs
from touchline.operators.joins import league_club_ids
from touchline.plans.facts import focus_squad_by_season, league_transfers, squad_values_by_club

FOCUS_KPI_COLUMNS = (
    "transfer_season",
    "total_spend_eur",
    "total_income_eur",
    "net_spend_eur",
    "signings",
    "departures",
    "total_squad_value_eur",
    "avg_player_value_eur",
    "max_player_value_eur",
    "squad_size_valued",
)
LEAGUE_KPI_COLUMNS = (
    "transfer_season",
    "group_label",
    "avg_spend_eur",
    "avg_income_eur",
    "avg_net_spend_eur",
    "avg_squad_value_eur",
    "total_spend_eur",
    "club_count",
)


def kpi_focus_finances(
    transfers: DataFrame,
    valuations: DataFrame | None,
    scope: ClubScope,
    ordered: bool = True,
    focus_squads: DataFrame | None = None,
) -> DataFrame:
    """The focus club's flows per transfer season, with its squad value where seasons join.

    Only seasons in which the club has a move appear. Under 'literal' matching a
    squad year Y attaches to a season whose first four characters are Y, so
    two-digit labels such as '25/26' never get squad figures; 'normalized'
    parses the label to a start year first and adds season_start_year.
    focus_squads may pass in an already built focus_squad_by_season result.
    """
    flows = focus_season_flows(transfers, scope.focus_club_id)
    if focus_squads is None:
        focus_squads = focus_squad_by_season(valuations, scope)
    squads = focus_squads.where(F.col("season_start_year").isNotNull())
    squad_cols = ["total_squad_value_eur", "avg_player_value_eur", "max_player_value_eur", "squad_size_valued"]
    if scope.season_match == "literal":
        right = squads.select(year_join_key(F.col("season_start_year")).alias("_season_key"), *squad_cols)
        joined = flows.withColumn("_season_key", literal_join_key(F.col("transfer_season"))).join(
            right, "_season_key", "left"
        )
        out = joined.select(*FOCUS_KPI_COLUMNS)
        return out.orderBy(F.desc_nulls_last("transfer_season")) if ordered else out
    right = squads.select("season_start_year", *squad_cols)
    joined = flows.withColumn("season_start_year", parse_season_start(F.col("transfer_season"))).join(
        right, "season_start_year", "left"
    )
    out = joined.select(*FOCUS_KPI_COLUMNS, "season_start_year")
    if ordered:
        out = out.orderBy(F.desc_nulls_last("season_start_year"), F.desc_nulls_last("transfer_season"))
    return out


def club_season_flows_buyer(transfers: DataFrame, clubs: DataFrame, scope: ClubScope) -> DataFrame:
    """Spend and so-called income per buying club and season, over moves touching the league.

    Both sums are credited to to_club_id: spend adds fees where the buyer is a
    league club, income adds fees where the seller is one. Buyers outside the
    league appear with spend 0, and a club that only sold has no row.
    """
    fee0 = fee_or_zero(F.col("transfer_fee"))
    return (
        league_transfers(transfers, clubs, scope)
        .groupBy(F.col("to_club_id").alias("club_id"), "transfer_season")
        .agg(
            F.sum(F.when(F.col("buyer_in_league"), fee0).otherwise(F.lit(0.0))).alias("spend_eur"),
            F.sum(F.when(F.col("seller_in_league"), fee0).otherwise(F.lit(0.0))).alias("income_eur"),
        )
        .withColumn("net_spend_eur", F.col("spend_eur") - F.col("income_eur"))
    )


def club_season_flows_ledger(transfers: DataFrame, clubs: DataFrame, scope: ClubScope) -> DataFrame:
    """Spend booked to league buyers and income to league sellers, per club and season."""
    legs = transfer_legs(transfers)
    in_league = legs.join(league_club_ids(clubs, scope), "club_id", "left_semi")
    return (
        in_league.groupBy("club_id", "transfer_season")
        .agg(F.sum("spend").alias("spend_eur"), F.sum("income").alias("income_eur"))
        .withColumn("net_spend_eur", F.col("spend_eur") - F.col("income_eur"))
    )


def _with_squad_value(flows: DataFrame, squads: DataFrame, scope: ClubScope) -> DataFrame:
    """Attach each club-season's squad total.

    Literal: the squad row whose 'YYYY/YYYY' label equals the transfer season
    text. Normalized: the squad row of the parsed start year.
    """
    if scope.season_match == "literal":
        right = squads.select(
            "club_id",
            F.concat(
                F.col("season_start_year").cast("string"), F.lit("/"), (F.col("season_start_year") + 1).cast("string")
            ).alias("transfer_season"),
            F.col("total_squad_value_eur").alias("squad_value_eur"),
        ).where(F.col("transfer_season").isNotNull())
        return flows.join(right, ["club_id", "transfer_season"], "left")
    right = squads.where(F.col("season_start_year").isNotNull()).select(
        "club_id", F.col("season_start_year").alias("_year"), F.col("total_squad_value_eur").alias("squad_value_eur")
    )
    keyed = flows.withColumn("_year", parse_season_start(F.col("transfer_season")))
    return keyed.join(right, ["club_id", "_year"], "left").drop("_year")


def cohort_averages(club_seasons: DataFrame, scope: ClubScope) -> DataFrame:
    """League and peer averages per season in one aggregation.

    Every club-season row belongs to the 'league' cohort, and peer rows also to
    'peer'; exploding the labels lets one shuffle serve both cohorts instead of
    scanning the input twice. Means are unweighted over club-season rows; a NULL
    buyer counts in the means but not in club_count.
    """
    labels = F.when(
        F.col("club_id").isin(list(scope.peer_club_ids)), F.array(F.lit("league"), F.lit("peer"))
    ).otherwise(F.array(F.lit("league")))
    return (
        club_seasons.withColumn("group_label", F.explode(labels))
        .groupBy("transfer_season", "group_label")
        .agg(
            F.avg("spend_eur").alias("avg_spend_eur"),
            F.avg("income_eur").alias("avg_income_eur"),
            F.avg("net_spend_eur").alias("avg_net_spend_eur"),
            F.avg("squad_value_eur").alias("avg_squad_value_eur"),
            F.sum("spend_eur").alias("total_spend_eur"),
            F.count("club_id").alias("club_count"),
        )
        .select(*LEAGUE_KPI_COLUMNS)
    )


def kpi_league_averages(
    transfers: DataFrame,
    clubs: DataFrame,
    valuations: DataFrame,
    scope: ClubScope,
    squads: DataFrame | None = None,
    ordered: bool = True,
) -> DataFrame:
    """League and peer-group averages of spend, income, net spend and squad value per season.

    scope.attribution picks the flows ('buyer' credits both to the buying club,
    'ledger' books income to the seller); scope.season_match picks the squad join.
    squads may pass in an already built squad rollup per club and season.
    """
    if scope.attribution == "buyer":
        flows = club_season_flows_buyer(transfers, clubs, scope)
    else:
        flows = club_season_flows_ledger(transfers, clubs, scope)
    if squads is None:
        squads = squad_values_by_club(valuations, clubs, scope)
    out = cohort_averages(_with_squad_value(flows, squads, scope), scope)
    if not ordered:
        return out
    if scope.season_match == "literal":
        return out.orderBy(F.desc_nulls_last("transfer_season"), F.asc("group_label"))
    return out.orderBy(
        F.desc_nulls_last(parse_season_start(F.col("transfer_season"))),
        F.desc_nulls_last("transfer_season"),
        F.asc("group_label"),
    )
