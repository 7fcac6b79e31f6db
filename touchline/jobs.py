"""Runnable jobs: each takes a Spark session and the folder holding the source tables.

Every job reads the sources it needs (lazily, with declared types) and returns
the DataFrame of its result; nothing is collected. Jobs that publish tables
write under the session's shared checkpoint folder unless given an output folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import DEFAULT_SCOPE, ClubScope
from touchline.operators.flows import club_season_ledger as ledger_of
from touchline.plans import accounting, analytics, audits, build, club_accounts, dimensions, facts, fair_fees, kpis, matches, measures
from touchline.plans import missed_signings as missed
from touchline.plans import quality, retention, transfer_records, trends, value_forecast
from touchline.schemas import DASHBOARD_TABLES
from touchline.sources import count_rows, load_sources, raw_column_counts, register_raw_views
from touchline.streaming import maintained
from touchline.workspace import job_dir


def _load(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return load_sources(spark, source_dir, names=names)


def _dashboard(spark: SparkSession, source_dir: str, scope: ClubScope) -> build.Dashboard:
    return build.Dashboard(spark, load_sources(spark, source_dir), scope)


def _flows_only(spark: SparkSession, source_dir: str, scope: ClubScope) -> build.Dashboard:
    """The dashboard tables without squad values, for figures on money alone: no valuation is read."""
    sources = load_sources(spark, source_dir)
    return build.Dashboard(spark, sources | {"player_valuations": sources["player_valuations"].where(F.lit(False))}, scope)


def _run_key(source_dir: str, scope: ClubScope) -> str:
    return hashlib.sha1(f"{source_dir}|{scope}".encode()).hexdigest()[:16]


# Sources, views and the whole run

def load_sources_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read per source; a missing required source raises, optional ones may be absent.

    Values are converted one by one, so a value that cannot take its declared type is NULL.
    """
    return count_rows(load_sources(spark, source_dir, coerce=True))


def register_raw_views_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish raw_<name> views of every source and report the rows each view returns."""
    tables = load_sources(spark, source_dir, coerce=True)
    published = register_raw_views(tables)
    parts = [
        spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(view).alias("view_name"), F.lit(name).alias("table_name"), "row_count"
        )
        for view, name in published
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard_build(
    spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE, output_dir: str | None = None
) -> DataFrame:
    """Build, check and publish the nine dashboard tables; one row per written table."""
    out = output_dir or job_dir(spark, "dashboard", _run_key(source_dir, scope))
    return build.build_and_export(spark, load_sources(spark, source_dir), scope, out)


def dashboard_from_csv_folder(
    spark: SparkSession, csv_dir: str, scope: ClubScope = DEFAULT_SCOPE, output_dir: str | None = None
) -> DataFrame:
    """From a folder of source CSV files to one checked CSV file per dashboard table; one row per written file."""
    out = output_dir or job_dir(spark, "dashboard-files", _run_key(csv_dir, scope))
    return build.dashboard_files(spark, load_sources(spark, csv_dir, fmt="csv"), scope, out)


def table_stats(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    """Row and column counts of every source (as read) and every dashboard table (as built)."""
    sources = load_sources(spark, source_dir, coerce=True)
    columns = raw_column_counts(spark, source_dir, sources)
    inputs = count_rows(sources)
    input_cols = spark.createDataFrame(list(columns.items()), "table_name string, column_count int")
    inputs = inputs.join(input_cols, "table_name").select(
        "table_name", F.lit("input").alias("kind"), "row_count", "column_count"
    )
    dashboard = build.Dashboard(spark, sources, scope)
    outputs = count_rows({name: dashboard[name] for name in DASHBOARD_TABLES})
    output_cols = spark.createDataFrame(
        [(name, len(dashboard[name].columns)) for name in DASHBOARD_TABLES], "table_name string, column_count int"
    )
    outputs = outputs.join(output_cols, "table_name").select(
        "table_name", F.lit("output").alias("kind"), "row_count", "column_count"
    )
    return inputs.unionByName(outputs)


# Dashboard tables

def dim_clubs(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return dimensions.dim_clubs(_load(spark, source_dir, "clubs")["clubs"], scope)


def dim_competitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_competitions(_load(spark, source_dir, "competitions")["competitions"])


def fact_player_valuations(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "player_valuations", "players")
    return facts.fact_player_valuations(t["player_valuations"], t["players"], scope)


def dim_players(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "players", "clubs")
    return dimensions.dim_players(t["players"], t["clubs"], scope)


def fact_transfers_league(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "transfers", "clubs")
    return facts.fact_transfers_league(t["transfers"], t["clubs"], scope)


def fact_transfers_focus(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return facts.fact_transfers_focus(_load(spark, source_dir, "transfers")["transfers"], scope)


def fact_squad_valuations(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "player_valuations", "clubs")
    return facts.fact_squad_valuations(t["player_valuations"], t["clubs"], scope)


def kpi_focus_finances(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "transfers", "player_valuations")
    return kpis.kpi_focus_finances(t["transfers"], t["player_valuations"], scope)


def kpi_focus_finances_normalized(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return kpi_focus_finances(spark, source_dir, scope.with_options(season_match="normalized"))


def kpi_league_averages(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "transfers", "clubs", "player_valuations")
    return kpis.kpi_league_averages(t["transfers"], t["clubs"], t["player_valuations"], scope)


def kpi_league_averages_ledger(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return kpi_league_averages(spark, source_dir, scope.with_options(attribution="ledger"))


def kpi_league_averages_normalized(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return kpi_league_averages(spark, source_dir, scope.with_options(season_match="normalized"))


# Building blocks exposed as tables

def player_season_snapshots(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "player_valuations", "clubs")
    return facts.player_season_snapshots(t["player_valuations"], t["clubs"], scope)


def focus_squad_by_season(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "player_valuations")
    return facts.focus_squad_by_season(t["player_valuations"], scope).orderBy(F.desc_nulls_last("season_start_year"))


def club_season_flows_buyer(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "transfers", "clubs")
    return kpis.club_season_flows_buyer(t["transfers"], t["clubs"], scope).select(
        "club_id", "transfer_season", "spend_eur", "income_eur", "net_spend_eur"
    )


def club_season_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_of(_load(spark, source_dir, "transfers")["transfers"])


def season_label_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.season_label_parse(_load(spark, source_dir, "transfers")["transfers"])


# Checks

def check_latest_valuation_unique(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return quality.check_latest_valuation_unique(fact_player_valuations(spark, source_dir, scope))


def check_recent_focus_squad(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "player_valuations", "clubs")
    squads = facts.fact_squad_valuations(t["player_valuations"], t["clubs"], scope, ordered=False)
    return quality.check_recent_focus_squad(squads, scope)


def check_league_fees_non_negative(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "transfers", "clubs")
    return quality.check_league_fees_non_negative(facts.fact_transfers_league(t["transfers"], t["clubs"], scope, ordered=False))


def check_dim_clubs_league_only(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    clubs = _load(spark, source_dir, "clubs")["clubs"]
    return quality.check_dim_clubs_league_only(dimensions.dim_clubs(clubs, scope, ordered=False), scope)


def check_peers_present(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    clubs = _load(spark, source_dir, "clubs")["clubs"]
    return quality.check_peers_present(spark, dimensions.dim_clubs(clubs, scope, ordered=False), scope)


def check_club_ids_unique(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    clubs = _load(spark, source_dir, "clubs")["clubs"]
    return quality.check_club_ids_unique(dimensions.dim_clubs(clubs, scope, ordered=False))


def validate_outputs(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return quality.validate_outputs(spark, _dashboard(spark, source_dir, scope).tables(), scope)


# Measures

def measure_net_spend(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return measures.measure_net_spend(_dashboard(spark, source_dir, scope).fact_transfers_focus)


def measure_squad_value(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return measures.measure_squad_value(_dashboard(spark, source_dir, scope).fact_squad_valuations)


def measure_league_avg_spend(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return measures.measure_league_avg_spend(_flows_only(spark, source_dir, scope).kpi_league_averages)


# Dashboard analytics

def squad_value_vs_peers(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return analytics.squad_value_vs_peers(_dashboard(spark, source_dir, scope).fact_squad_valuations, scope)


def player_value_vs_peers(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return analytics.player_value_vs_peers(_dashboard(spark, source_dir, scope).fact_squad_valuations, scope)


def top_valued_players(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE, k: int = 10) -> DataFrame:
    return analytics.top_valued_players(_dashboard(spark, source_dir, scope).dim_players, scope, k)


def income_trend(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return analytics.income_trend(_flows_only(spark, source_dir, scope).kpi_focus_finances)


def income_share(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return analytics.income_share(_flows_only(spark, source_dir, scope).kpi_focus_finances)


def spend_vs_peers(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return analytics.spend_vs_peers(_dashboard(spark, source_dir, scope).fact_transfers_league, scope)


def unrealised_value_gap(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return analytics.unrealised_value_gap(
        _dashboard(spark, source_dir, scope).dim_players, _dashboard(spark, source_dir, scope).fact_transfers_focus, scope
    )


def price_vs_value(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return analytics.price_vs_value(_dashboard(spark, source_dir, scope).fact_transfers_focus)


def average_overpayment(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return analytics.average_overpayment(_dashboard(spark, source_dir, scope).fact_transfers_focus)


def player_devaluation(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE, k: int = 10) -> DataFrame:
    return analytics.player_devaluation(
        _dashboard(spark, source_dir, scope).dim_players, _dashboard(spark, source_dir, scope).fact_transfers_focus, scope, k
    )


def signing_roi(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE, k: int = 10) -> DataFrame:
    return analytics.signing_roi(
        _dashboard(spark, source_dir, scope).dim_players, _dashboard(spark, source_dir, scope).fact_transfers_focus, scope, k
    )


def fee_value_correlation(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return analytics.fee_value_correlation(_dashboard(spark, source_dir, scope).fact_transfers_focus)


def dashboard_headline_figures(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    d = _dashboard(spark, source_dir, scope)
    return analytics.dashboard_headline_figures(
        analytics.squad_value_vs_peers(d.fact_squad_valuations, scope),
        analytics.spend_vs_peers(d.fact_transfers_league, scope),
        analytics.unrealised_value_gap(d.dim_players, d.fact_transfers_focus, scope),
        analytics.average_overpayment(d.fact_transfers_focus),
        analytics.income_share(_flows_only(spark, source_dir, scope).kpi_focus_finances),
    )


def net_spend_vs_cohorts(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    d = _flows_only(spark, source_dir, scope)
    return audits.net_spend_vs_cohorts(d.kpi_focus_finances, d.kpi_league_averages)


def recent_squad_preview(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE, n: int = 5) -> DataFrame:
    """The focus club's n newest recent squad seasons (a top-n by season)."""
    t = _load(spark, source_dir, "player_valuations", "clubs")
    squads = facts.fact_squad_valuations(t["player_valuations"], t["clubs"], scope, ordered=False)
    recent = squads.where(
        (F.col("club_id") == F.lit(scope.focus_club_id)) & (F.col("season_start_year") >= F.lit(scope.recent_season_min))
    )
    return (
        recent.orderBy(F.desc("season_start_year"))
        .limit(n)
        .select("season_label", "player_count", "total_squad_value_eur")
    )


# Audits, rankings and cross-table views

def orphan_valuations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _load(spark, source_dir, "player_valuations", "players")
    return audits.orphan_valuations(t["player_valuations"], t["players"])


def orphan_transfer_clubs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _load(spark, source_dir, "transfers", "clubs")
    return audits.orphan_transfer_clubs(t["transfers"], t["clubs"])


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_source_rows(_load(spark, source_dir, "player_valuations", "transfers", "club_games"))


def same_day_valuation_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.same_day_valuation_ties(_load(spark, source_dir, "player_valuations")["player_valuations"])


def player_value_disagreement(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "players", "clubs", "player_valuations")
    return audits.player_value_disagreement(
        dimensions.dim_players(t["players"], t["clubs"], scope, ordered=False),
        facts.fact_player_valuations(t["player_valuations"], t["players"], scope),
    )


def focus_transfers_with_latest_value(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "transfers", "player_valuations", "players")
    return audits.focus_transfers_with_latest_value(
        facts.fact_transfers_focus(t["transfers"], scope, ordered=False),
        facts.fact_player_valuations(t["player_valuations"], t["players"], scope),
    )


def league_transfers_star_view(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "transfers", "clubs")
    return audits.league_transfers_star_view(
        facts.fact_transfers_league(t["transfers"], t["clubs"], scope, ordered=False),
        dimensions.dim_clubs(t["clubs"], scope, ordered=False),
    )


def current_squad_values(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "players", "clubs")
    return audits.current_squad_values(
        dimensions.dim_clubs(t["clubs"], scope, ordered=False),
        dimensions.dim_players(t["players"], t["clubs"], scope, ordered=False),
    )


def club_squad_value_ranking(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "player_valuations", "clubs")
    return audits.club_squad_value_ranking(facts.fact_squad_valuations(t["player_valuations"], t["clubs"], scope, ordered=False))


def club_net_spend_ranking(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "transfers", "clubs")
    return audits.club_net_spend_ranking(ledger_of(t["transfers"]), t["clubs"], scope)


def kpi_missing_seasons(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "player_valuations", "transfers")
    return audits.kpi_missing_seasons(facts.focus_squad_by_season(t["player_valuations"], scope), t["transfers"], scope)


def peer_club_season_comparison(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "transfers", "player_valuations", "clubs")
    return audits.peer_club_season_comparison(
        facts.fact_squad_valuations(t["player_valuations"], t["clubs"], scope, ordered=False),
        ledger_of(t["transfers"]),
        scope,
    )


def fee_quantiles_by_season_approx(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    t = _load(spark, source_dir, "transfers", "clubs")
    return audits.fee_quantiles_by_season_approx(facts.fact_transfers_league(t["transfers"], t["clubs"], scope, ordered=False))


def distinct_valued_players_approx(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    return audits.distinct_valued_players_approx(_load(spark, source_dir, "player_valuations")["player_valuations"], scope)



# Streaming maintainers, run over everything the source folder holds

def latest_valuation_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream valuations into the latest-value table, then return the table."""
    work = work_dir or job_dir(spark, "streams", "latest_valuation", fresh=True)
    maintained.maintain_latest_valuations(spark, source_dir, work)
    return maintained.read_latest_valuations(spark, work)


def squad_value_stream(
    spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE, work_dir: str | None = None
) -> DataFrame:
    """Stream valuations into the squad-value table, then return the table."""
    work = work_dir or job_dir(spark, "streams", "squad_value", fresh=True)
    maintained.maintain_squad_values(spark, source_dir, work, scope)
    return maintained.read_squad_values(spark, work)


def club_season_ledger_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream transfers into the club-season ledger, then return the ledger."""
    work = work_dir or job_dir(spark, "streams", "ledger", fresh=True)
    maintained.maintain_club_season_ledger(spark, source_dir, work)
    return maintained.read_club_season_ledger(spark, work)


def focus_transfer_feed_stream(
    spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE, work_dir: str | None = None
) -> DataFrame:
    """Stream transfers into the focus club's feed, then return the feed."""
    work = work_dir or job_dir(spark, "streams", "focus_feed", fresh=True)
    maintained.maintain_focus_feed(spark, source_dir, work, scope)
    return maintained.read_focus_feed(spark, work)


# Match results and transfer accounting

def match_performance_join(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    """Per league club and season: match results beside the club's transfer flows."""
    t = _load(spark, source_dir, "games", "club_games", "clubs", "transfers")
    if "games" not in t:
        raise FileNotFoundError(f"games not found under {source_dir}")
    return matches.match_performance(t["games"], t.get("club_games"), t["clubs"], t["transfers"], scope)


def amortised_cost_and_pretax_loss(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    """Per season: the focus club's amortisation charge, disposal profit and transfer result."""
    t = _load(spark, source_dir, "transfers", "players")
    return accounting.focus_transfer_accounts(t["transfers"], t["players"], scope)


# Figures over time

def focus_cumulative_net_spend(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    """Running net spend of the focus club against the peer-group mean of running totals."""
    return trends.focus_cumulative_net_spend(_load(spark, source_dir, "transfers")["transfers"], scope)


def squad_value_change(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    """Season-over-season squad value change per league club."""
    t = _load(spark, source_dir, "player_valuations", "clubs")
    return trends.squad_value_change(facts.fact_squad_valuations(t["player_valuations"], t["clubs"], scope, ordered=False))


# Fees, values and accounts of all clubs

def fair_fee_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the market would have paid for each signing, learned from the deals of earlier seasons."""
    t = _load(spark, source_dir, "transfers", "player_valuations", "players")
    return fair_fees.fair_fees(t["transfers"], t["player_valuations"], t["players"])


def clean_transfer_records(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return one tidy row per move; rows that can't be repaired are written beside them with a reason."""
    t = _load(spark, source_dir, "transfers", "clubs", "players")
    out = output_dir or job_dir(spark, "transfer_records", fresh=True)
    return transfer_records.clean_transfers(t["transfers"], t["clubs"], t["players"], out)


def moves_missing_from_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves that the players' valuations show and the transfer records lack."""
    t = _load(spark, source_dir, "player_valuations", "transfers")
    return transfer_records.unrecorded_moves(t["player_valuations"], t["transfers"])


def value_retention_after_signing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per club: what its paid signings were worth one to five years on, against the fees."""
    t = _load(spark, source_dir, "transfers", "player_valuations")
    return retention.value_retention(t["transfers"], t["player_valuations"])


def missed_signings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each paid signing beside the best one that the same money bought that season for the position."""
    t = _load(spark, source_dir, "transfers", "player_valuations", "players")
    return missed.missed_signings(t["transfers"], t["player_valuations"], t["players"])


def club_revenue_and_wages_pretax(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per club and season: the full result before tax, with transfer fees charged over contracts."""
    t = _load(spark, source_dir, "club_accounts", "transfers", "transfer_terms")
    return club_accounts.pretax_results(t["club_accounts"], t["transfers"], t["transfer_terms"])


def realised_transfer_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per club and season: income from players who left, less what they had cost."""
    t = _load(spark, source_dir, "transfers", "transfer_terms")
    return club_accounts.sale_profits(t["transfers"], t["transfer_terms"])


def squad_book_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per club and season's end: book value of the signings against their market value."""
    t = _load(spark, source_dir, "transfers", "transfer_terms", "player_valuations")
    return club_accounts.squad_book_values(t["transfers"], t["transfer_terms"], t["player_valuations"])


def inflation_adjusted_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per club: all fees paid, as given and in the prices of the latest season."""
    return trends.inflation_adjusted_spend(_load(spark, source_dir, "transfers")["transfers"])


def club_status_vs_results(spark: SparkSession, source_dir: str, scope: ClubScope = DEFAULT_SCOPE) -> DataFrame:
    """Per competition, season and club: rank by squad value beside rank by points."""
    t = _load(spark, source_dir, "games", "player_valuations", "clubs")
    if "games" not in t:
        raise FileNotFoundError(f"games not found under {source_dir}")
    return matches.status_and_results(t["games"], t["player_valuations"], t["clubs"], scope)


def player_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's value at every season's end, and the forecast for a year later."""
    t = _load(spark, source_dir, "player_valuations", "players")
    return value_forecast.value_forecasts(t["player_valuations"], t["players"])
