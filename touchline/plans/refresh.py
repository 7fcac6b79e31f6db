"""Refresh a published dashboard with source rows added since it was built.

The refresh reads the published tables and state, the added valuation and
transfer rows, and the (small) dimension sources, and replaces the tables.
Only what the added rows can change is recomputed:

* latest values: the affected players' stored row competes with their new rows;
* squad values: the affected player-seasons are re-picked from their stored
  snapshot and new rows, then only the club-seasons they left or joined are
  rolled up again;
* transfer facts: new moves are appended;
* league averages: only transfer seasons with new moves or changed squad
  values are averaged again;
* the focus club's KPIs are recomputed from its own stored moves and snapshots.

Dimensions are rebuilt from their sources, and club names are joined anew. When
clubs enter or leave the league, as they do once a year, players' newest
in-league rows and all league averages can change far back, so the refresh then
builds the tables from the whole sources. Checks gate a refresh exactly as they
gate a build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import ClubScope
from touchline.functions import parse_season_start, season_label, season_start_year
from touchline.operators.joins import league_club_ids
from touchline.operators.latest import VALUATION_COLUMNS, newest_valuations
from touchline.operators.rollups import squad_rollup
from touchline.plans import dimensions, facts, kpis
from touchline.plans.build import build_and_export, finish_stopped_run, last_run, publish, read_dashboard, stage_tables, written_table_stats
from touchline.plans.quality import raise_on_failure
from touchline.schemas import source_schema
from touchline.workspace import job_dir

SNAPSHOT_KEYS = ["player_id", "season_start_year"]
CLUB_SEASON = ["club_id", "season_start_year"]


class LeagueChangedError(RuntimeError):
    """The league's clubs changed since the last build, and the whole sources weren't given."""


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi- or anti-join on keys where NULL matches NULL (a NULL season is a real group)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how)


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], source_schema(name))


def league_changed(old_dim: DataFrame, new_dim: DataFrame) -> bool:
    """Whether clubs entered or left the league between two states of dim_clubs."""
    sides = old_dim.select("club_id", F.lit(1).alias("side")).unionByName(new_dim.select("club_id", F.lit(2).alias("side")))
    return not sides.groupBy("club_id").agg(F.count_distinct("side").alias("n")).where("n < 2").isEmpty()


def _snapshot_candidates(snapshots: DataFrame) -> DataFrame:
    """Stored snapshots as valuation rows, so they compete with new rows under the same order."""
    return snapshots.select(
        "player_id",
        F.col("valuation_date").alias("date"),
        "market_value_in_eur",
        F.lit(None).cast("string").alias("current_club_name"),
        F.col("club_id").alias("current_club_id"),
        F.lit(None).cast("string").alias("player_club_domestic_competition_id"),
        "season_start_year",
    )


def merge_snapshots(old: DataFrame, new_rows: DataFrame, scope: ClubScope) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Re-pick the player-seasons touched by new rows.

    Returns (all snapshots after the merge, the changed snapshots, the
    club-seasons whose membership or values may have changed).
    """
    rows = new_rows.withColumn("season_start_year", season_start_year(F.col("date"), scope.season_start_month)).select(
        *VALUATION_COLUMNS, "player_id", "season_start_year"
    )
    touched = rows.select(*SNAPSHOT_KEYS).distinct()
    previous = null_safe_join(old, touched, SNAPSHOT_KEYS, "left_semi")
    candidates = _snapshot_candidates(previous).unionByName(rows)
    picked = newest_valuations(candidates, SNAPSHOT_KEYS).select(
        "player_id",
        "season_start_year",
        F.col("current_club_id").alias("club_id"),
        F.col("date").alias("valuation_date"),
        "market_value_in_eur",
    )
    merged = null_safe_join(old, touched, SNAPSHOT_KEYS, "left_anti").unionByName(picked)
    affected = previous.select(*CLUB_SEASON).unionByName(picked.select(*CLUB_SEASON)).distinct()
    return merged, picked, affected


def _added(spark: SparkSession, added: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    vals = added.get("player_valuations")
    moves = added.get("transfers")
    return (
        vals if vals is not None else _empty(spark, "player_valuations"),
        moves if moves is not None else _empty(spark, "transfers"),
    )


def refresh_state(
    spark: SparkSession, old: dict[str, DataFrame], dims: dict[str, DataFrame], added: dict[str, DataFrame], scope: ClubScope
) -> dict[str, DataFrame]:
    """Merged league and focus snapshots, and the league club-seasons the added rows touch."""
    vals, _ = _added(spark, added)
    league_ids = league_club_ids(dims["clubs"], scope).withColumnRenamed("club_id", "current_club_id")
    league_rows = vals.join(league_ids, "current_club_id", "left_semi")
    snapshots, _, affected = merge_snapshots(old["state/player_season_snapshots"], league_rows, scope)
    focus_rows = vals.where(F.col("current_club_id") == F.lit(scope.focus_club_id))
    focus_snapshots, _, _ = merge_snapshots(old["state/focus_snapshots"], focus_rows, scope)
    return {"player_season_snapshots": snapshots, "focus_snapshots": focus_snapshots, "affected_club_seasons": affected}


def refresh_tables(
    spark: SparkSession,
    old: dict[str, DataFrame],
    dims: dict[str, DataFrame],
    added: dict[str, DataFrame],
    scope: ClubScope,
    state: dict[str, DataFrame],
) -> dict[str, DataFrame]:
    """The refreshed nine tables, as lazy DataFrames over the old ones, the state and the added rows."""
    clubs, players = dims["clubs"], dims["players"]
    vals, moves = _added(spark, added)

    new: dict[str, DataFrame] = {
        "dim_clubs": dimensions.dim_clubs(clubs, scope, ordered=False),
        "dim_competitions": dimensions.dim_competitions(dims["competitions"]),
        "dim_players": dimensions.dim_players(players, clubs, scope, ordered=False),
    }

    # Transfer facts grow by the added moves.
    new_league_moves = facts.fact_transfers_league(moves, clubs, scope, ordered=False)
    league_moves = old["fact_transfers_league"].unionByName(new_league_moves)
    focus_moves = old["fact_transfers_focus"].unionByName(facts.fact_transfers_focus(moves, scope, ordered=False))
    new["fact_transfers_league"] = league_moves
    new["fact_transfers_focus"] = focus_moves

    # Latest value per player: stored rows of affected players compete with their new rows.
    old_latest = old["fact_player_valuations"].select(
        "player_id",
        F.col("valuation_date").alias("date"),
        "market_value_in_eur",
        "current_club_name",
        "current_club_id",
        "player_club_domestic_competition_id",
    )
    touched_players = vals.select("player_id").distinct()
    candidates = old_latest.join(touched_players, "player_id", "left_semi").unionByName(vals.select(*old_latest.columns))
    latest_rows = old_latest.join(touched_players, "player_id", "left_anti").unionByName(
        newest_valuations(candidates, ["player_id"]).select(*old_latest.columns)
    )
    new["fact_player_valuations"] = facts.fact_player_valuations(latest_rows, players, scope)

    # League squad values: roll up again only the club-seasons touched by the added rows.
    snapshots, affected = state["player_season_snapshots"], state["affected_club_seasons"]
    revised = squad_rollup(null_safe_join(snapshots, affected, CLUB_SEASON, "left_semi"), CLUB_SEASON)
    kept = null_safe_join(old["fact_squad_valuations"], affected, CLUB_SEASON, "left_anti").select(*revised.columns)
    squads = facts.fact_squad_valuations(None, clubs, scope, ordered=False, rollup=kept.unionByName(revised))
    new["fact_squad_valuations"] = squads

    # Focus KPIs from the focus club's own moves and snapshots (both small).
    focus_squads = facts.focus_squad_by_season(None, scope, snapshots=state["focus_snapshots"])
    new["kpi_focus_finances"] = kpis.kpi_focus_finances(focus_moves, None, scope, ordered=False, focus_squads=focus_squads)

    # League averages: only seasons with new league moves or changed squad values.
    changed_years = affected.where(F.col("season_start_year").isNotNull()).select("season_start_year").distinct()
    if scope.season_match == "literal":
        keyed = changed_years.select(season_label(F.col("season_start_year")).alias("transfer_season"))
        by_squad = league_moves.select("transfer_season").distinct().join(keyed, "transfer_season", "left_semi")
    else:
        seasons = league_moves.select("transfer_season").distinct()
        by_squad = seasons.withColumn("season_start_year", parse_season_start(F.col("transfer_season"))).join(
            changed_years, "season_start_year", "left_semi"
        ).select("transfer_season")
    affected_seasons = new_league_moves.select("transfer_season").unionByName(by_squad).distinct()
    moves_of_seasons = null_safe_join(league_moves, affected_seasons, ["transfer_season"], "left_semi")
    revised_averages = kpis.kpi_league_averages(moves_of_seasons, clubs, None, scope, squads=squads, ordered=False)
    new["kpi_league_averages"] = null_safe_join(
        old["kpi_league_averages"], affected_seasons, ["transfer_season"], "left_anti"
    ).unionByName(revised_averages)

    return new


def rows_digest(tables: dict[str, DataFrame]) -> str:
    """A text that tells these rows from others, whatever their order."""
    total = F.sum(F.xxhash64("*").cast("decimal(38,0)"))
    return " ".join(f"{name}:{df.agg(F.concat_ws('/', F.count('*'), total)).first()[0]}" for name, df in sorted(tables.items()))


def refresh_dashboard(
    spark: SparkSession,
    output_dir: str,
    dims: dict[str, DataFrame],
    added: dict[str, DataFrame],
    scope: ClubScope,
    csv: bool = True,
) -> DataFrame:
    """Merge added rows into the published tables, which are replaced if every check passes.

    dims holds the current clubs, competitions and players sources; added holds
    the new player_valuations and transfers rows. If dims also holds those two
    whole, they are read only when the league's clubs changed; without them such
    a change is an error. A refresh that stopped while replacing tables is finished
    first; if it had the same rows to add, that is all. Returns one row per table.
    """
    if last_run(spark, output_dir) is None:
        raise FileNotFoundError(f"no dashboard under {output_dir}; run dashboard_build first")
    digest = rows_digest(added)
    if finish_stopped_run(spark, output_dir, csv) == digest:
        return written_table_stats(spark, output_dir)
    old = read_dashboard(spark, output_dir)
    if league_changed(old["dim_clubs"], dimensions.dim_clubs(dims["clubs"], scope, ordered=False)):
        if not {"player_valuations", "transfers"} <= dims.keys():
            raise LeagueChangedError("clubs entered or left the league; give the whole player_valuations and transfers too")
        return build_and_export(spark, dims, scope, output_dir, csv)
    staging = job_dir(spark, "staging", fresh=True)
    state = stage_tables(spark, refresh_state(spark, old, dims, added, scope), f"{staging}/state")
    staged = stage_tables(spark, refresh_tables(spark, old, dims, added, scope, state), staging)
    raise_on_failure(spark, staged, scope)
    return publish(spark, staging, output_dir, csv, digest)

