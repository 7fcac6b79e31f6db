"""Dashboard analytics over the built tables: peer gaps, trends, returns on signings.

Shared definitions:
  gap_pct(x, base)  100 * (x - base) / base, NULL when base is 0 or NULL.
  peer mean         unweighted mean over peer rows with a figure, focus club included.
  current squad     dim_players rows whose current club is the focus club,
                    valued at current_market_value_eur.
  paid signing      a fact_transfers_focus 'IN' row with a fee above 0.
  cost              the fee of a player's latest paid signing (higher fee on a
                    tie), so a later free return does not erase it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import ClubScope
from touchline.functions import fee_or_zero, gap_pct, parse_season_start, share_pct
from touchline.operators.latest import pick_first


def _vs_peers(fact_squad_valuations: DataFrame, scope: ClubScope, figure: str, focus_name: str, peer_name: str) -> DataFrame:
    peer = F.col("is_peer") == F.lit(1)
    focus = F.col("club_id") == F.lit(scope.focus_club_id)
    per_year = (
        fact_squad_valuations.where(F.col("season_start_year").isNotNull())
        .groupBy("season_start_year")
        .agg(
            F.max(F.when(focus, F.col(figure))).alias(focus_name),
            F.avg(F.when(peer, F.col(figure))).alias(peer_name),
            F.count_if(peer).alias("_peer_rows"),
        )
        .where(F.col("_peer_rows") > 0)
    )
    return per_year.select(
        "season_start_year", focus_name, peer_name, gap_pct(F.col(focus_name), F.col(peer_name)).alias("gap_pct")
    ).orderBy(F.desc("season_start_year"))


def squad_value_vs_peers(fact_squad_valuations: DataFrame, scope: ClubScope) -> DataFrame:
    """Per season: the focus club's squad value, the peer mean and the percentage gap."""
    return _vs_peers(fact_squad_valuations, scope, "total_squad_value_eur", "focus_squad_value_eur", "peer_avg_squad_value_eur")


def player_value_vs_peers(fact_squad_valuations: DataFrame, scope: ClubScope) -> DataFrame:
    """Per season: the focus club's mean player value, the peer mean and the percentage gap."""
    return _vs_peers(
        fact_squad_valuations, scope, "avg_player_value_eur", "focus_avg_player_value_eur", "peer_avg_player_value_eur"
    )


def _ranked_top(df: DataFrame, order: list, k: int, rank_name: str) -> DataFrame:
    """The first k rows by order, numbered 1..k; the sort is a distributed top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def current_squad(dim_players: DataFrame, scope: ClubScope) -> DataFrame:
    return dim_players.where(F.col("current_club_id") == F.lit(scope.focus_club_id))


def top_valued_players(dim_players: DataFrame, scope: ClubScope, k: int = 10) -> DataFrame:
    """The current squad's k most valuable players; NULL values are left out."""
    valued = current_squad(dim_players, scope).where(F.col("current_market_value_eur").isNotNull())
    ranked = _ranked_top(valued, [F.desc("current_market_value_eur"), F.asc("player_id")], k, "value_rank")
    return ranked.select(
        F.col("value_rank").cast("int"), "player_id", "player_name", "current_market_value_eur"
    ).orderBy("value_rank")


def income_trend(kpi_focus_finances: DataFrame) -> DataFrame:
    """Income per transfer season with a least-squares line over the parsed start year.

    The fit is one aggregate row over the KPI table, attached to every row as
    scalar subqueries; no window gathers the table into one task.
    """
    year = parse_season_start(F.col("transfer_season"))
    rows = kpi_focus_finances.select("transfer_season", year.alias("season_start_year"), "total_income_eur")
    fit = rows.agg(
        F.regr_slope("total_income_eur", "season_start_year").alias("slope"),
        F.regr_intercept("total_income_eur", "season_start_year").alias("intercept"),
        F.count_distinct("season_start_year").alias("years"),
    )
    slope = fit.select("slope").scalar()
    intercept = fit.select("intercept").scalar()
    years = fit.select("years").scalar()
    trend = F.when(
        (years >= 2) & F.col("season_start_year").isNotNull(),
        intercept + slope * F.col("season_start_year"),
    )
    return rows.select(
        "transfer_season", "season_start_year", "total_income_eur", trend.alias("trend_income_eur")
    ).orderBy(F.desc_nulls_last("season_start_year"), F.desc("transfer_season"))


def income_share(kpi_focus_finances: DataFrame) -> DataFrame:
    """Per season: income as a percentage of income plus spend, beside net spend."""
    income, spend = F.col("total_income_eur"), F.col("total_spend_eur")
    return kpi_focus_finances.select(
        "transfer_season",
        "total_income_eur",
        "total_spend_eur",
        "net_spend_eur",
        share_pct(income, income + spend).alias("income_share_pct"),
    ).orderBy(F.desc_nulls_last("transfer_season"))


def spend_vs_peers(fact_transfers_league: DataFrame, scope: ClubScope) -> DataFrame:
    """All-time spend of the focus club against the mean over peers that bought anyone."""
    per_peer = (
        fact_transfers_league.where(F.col("to_club_id").isin(list(scope.peer_club_ids)))
        .groupBy("to_club_id")
        .agg(F.sum(fee_or_zero(F.col("transfer_fee"))).alias("spend"))
    )
    focus = F.col("to_club_id") == F.lit(scope.focus_club_id)
    summary = per_peer.agg(
        F.max(F.when(focus, F.col("spend"))).alias("focus_spend_eur"),
        F.avg("spend").alias("peer_avg_spend_eur"),
    )
    return summary.select(
        "focus_spend_eur", "peer_avg_spend_eur", gap_pct(F.col("focus_spend_eur"), F.col("peer_avg_spend_eur")).alias("gap_pct")
    )


def paid_signings(fact_transfers_focus: DataFrame) -> DataFrame:
    return fact_transfers_focus.where((F.col("transfer_direction") == F.lit("IN")) & (F.col("transfer_fee") > F.lit(0.0)))


def signing_costs(fact_transfers_focus: DataFrame) -> DataFrame:
    """Each player's cost: the fee of the latest paid signing, the higher fee on a same-day tie."""
    return pick_first(
        paid_signings(fact_transfers_focus),
        ["player_id"],
        [("transfer_date", True), ("transfer_fee", True)],
        ["transfer_fee"],
    ).select("player_id", F.col("transfer_fee").alias("cost_eur"))


def squad_with_costs(dim_players: DataFrame, fact_transfers_focus: DataFrame, scope: ClubScope) -> DataFrame:
    """Current squad players with a cost; players never signed for a fee are left out."""
    squad = current_squad(dim_players, scope).select(
        "player_id", "player_name", F.col("current_market_value_eur").alias("current_value_eur")
    )
    return squad.join(signing_costs(fact_transfers_focus), "player_id", "inner")


def unrealised_value_gap(dim_players: DataFrame, fact_transfers_focus: DataFrame, scope: ClubScope) -> DataFrame:
    """Current value minus cost per current squad player; negative is a loss."""
    rows = squad_with_costs(dim_players, fact_transfers_focus, scope)
    return rows.select(
        "player_id",
        "player_name",
        "cost_eur",
        "current_value_eur",
        (F.col("current_value_eur") - F.col("cost_eur")).alias("value_gap_eur"),
    )


def price_vs_value(fact_transfers_focus: DataFrame) -> DataFrame:
    """Per paid signing: fee, value at the move, overpayment (fee - value) and an overpaid flag."""
    over = F.col("transfer_fee") - F.col("player_market_value_at_transfer")
    return paid_signings(fact_transfers_focus).select(
        "player_id",
        "player_name",
        "transfer_date",
        "transfer_fee",
        F.col("player_market_value_at_transfer").alias("value_at_transfer"),
        over.alias("overpayment_eur"),
        F.when(over > 0, F.lit(1)).when(over <= 0, F.lit(0)).alias("overpaid"),
    )


def average_overpayment(fact_transfers_focus: DataFrame) -> DataFrame:
    """Mean signed overpayment over paid signings with a known value at the move."""
    rows = price_vs_value(fact_transfers_focus).where(F.col("overpayment_eur").isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("signings"), F.avg("overpayment_eur").alias("avg_overpayment_eur"))


def player_devaluation(dim_players: DataFrame, fact_transfers_focus: DataFrame, scope: ClubScope, k: int = 10) -> DataFrame:
    """The k squad players whose value fell most relative to their cost."""
    rows = squad_with_costs(dim_players, fact_transfers_focus, scope).where(F.col("current_value_eur").isNotNull())
    rows = rows.withColumn(
        "change_pct", F.try_divide(F.lit(100.0) * (F.col("current_value_eur") - F.col("cost_eur")), F.col("cost_eur"))
    )
    ranked = _ranked_top(rows, [F.asc("change_pct"), F.asc("player_id")], k, "devaluation_rank")
    return ranked.select(
        F.col("devaluation_rank").cast("int"), "player_id", "player_name", "cost_eur", "current_value_eur", "change_pct"
    ).orderBy("devaluation_rank")


def signing_roi(dim_players: DataFrame, fact_transfers_focus: DataFrame, scope: ClubScope, k: int = 10) -> DataFrame:
    """Value change relative to fee for the k most expensive current squad signings."""
    rows = squad_with_costs(dim_players, fact_transfers_focus, scope)
    ranked = _ranked_top(rows, [F.desc("cost_eur"), F.asc("player_id")], k, "cost_rank")
    roi = F.try_divide(F.lit(100.0) * (F.col("current_value_eur") - F.col("cost_eur")), F.col("cost_eur"))
    return ranked.select(
        F.col("cost_rank").cast("int"), "player_id", "player_name", "cost_eur", "current_value_eur", roi.alias("roi_pct")
    ).orderBy("cost_rank")


def fee_value_correlation(fact_transfers_focus: DataFrame) -> DataFrame:
    """Pearson correlation of fee and value at the move, and the fitted line value = a + b * fee.

    Written with try_divide so a constant column gives NULL instead of an error.
    """
    rows = price_vs_value(fact_transfers_focus).where(F.col("value_at_transfer").isNotNull())
    fee, value = F.col("transfer_fee"), F.col("value_at_transfer")
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(fee, value).alias("_cov"),
        F.var_samp(fee).alias("_var_fee"),
        F.var_samp(value).alias("_var_value"),
        F.avg(fee).alias("_mean_fee"),
        F.avg(value).alias("_mean_value"),
    )
    enough = F.col("n") >= 2
    var_fee = F.when(F.col("_var_fee") > 0, F.col("_var_fee"))
    var_value = F.when(F.col("_var_value") > 0, F.col("_var_value"))
    pearson = F.when(enough, F.try_divide(F.col("_cov"), F.sqrt(var_fee) * F.sqrt(var_value)))
    slope = F.when(enough, F.try_divide(F.col("_cov"), var_fee))
    return stats.select(
        "n",
        pearson.alias("pearson_r"),
        slope.alias("slope"),
        (F.col("_mean_value") - slope * F.col("_mean_fee")).alias("intercept"),
    )


def dashboard_headline_figures(
    squad_vs_peers: DataFrame,
    spend_gap: DataFrame,
    value_gaps: DataFrame,
    overpayment: DataFrame,
    shares: DataFrame,
) -> DataFrame:
    """One row of headline figures, each a one-row aggregate attached as a scalar subquery."""
    latest = (
        squad_vs_peers.where(F.col("focus_squad_value_eur").isNotNull())
        .agg(F.max_by(F.struct("season_start_year", "focus_squad_value_eur", "gap_pct"), F.col("season_start_year")).alias("s"))
        .select(
            F.col("s.season_start_year").alias("latest_season_year"),
            F.col("s.focus_squad_value_eur").alias("focus_squad_value_eur"),
            F.col("s.gap_pct").alias("squad_value_gap_pct"),
        )
    )
    parsed = shares.withColumn("_year", parse_season_start(F.col("transfer_season"))).where(F.col("_year").isNotNull())
    latest_share = parsed.agg(
        F.max_by(F.col("income_share_pct"), F.struct(F.col("_year"), F.col("transfer_season"))).alias("v")
    )
    out = latest.select(
        "*",
        spend_gap.agg(F.max("gap_pct").alias("v")).select("v").scalar().alias("spend_gap_pct"),
        value_gaps.agg(F.sum("value_gap_eur").alias("v")).select("v").scalar().alias("unrealised_value_gap_eur"),
        overpayment.agg(F.max("avg_overpayment_eur").alias("v")).select("v").scalar().alias("avg_overpayment_eur"),
        latest_share.select("v").scalar().alias("income_share_pct"),
    )
    return out.select(
        "latest_season_year",
        "focus_squad_value_eur",
        "squad_value_gap_pct",
        "spend_gap_pct",
        "unrealised_value_gap_eur",
        "avg_overpayment_eur",
        "income_share_pct",
    )
