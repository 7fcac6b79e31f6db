"""The whole run: sources -> nine dashboard tables -> checks -> Parquet and CSV export.

Each table is computed once, into a staging folder; the checks then read the staged
tables, and only when every check passes do the tables replace the older ones.

Published tables always have the same places: ``<output>/<table>`` holds Parquet,
``<output>/csv/<table>.csv`` one CSV file, and ``<output>/state`` the snapshots per
player and season that an incremental refresh needs. ``<output>/runs`` notes when a
run's tables were ready and when all of them were in place. A run that stopped
between the two is finished by the next one from its staging folder, so the
tables never stay a mix of two runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from touchline.config import ClubScope
from touchline.plans import dimensions, facts, kpis
from touchline.plans.quality import raise_on_failure
from touchline.schemas import DASHBOARD_TABLES, REQUIRED_SOURCES
from touchline.sources.writers import write_csv, write_table
from touchline.workspace import Scratch, job_dir

# Published row order of each table as (column, descending); NULLs sort last when
# descending and first when ascending. Tables not listed have no order.
TABLE_ORDER = {
    "dim_clubs": [("club_name", False), ("club_id", False)],
    "dim_players": [("player_name", False), ("player_id", False)],
    "fact_transfers_league": list(facts.TRANSFER_ORDER),
    "fact_transfers_focus": list(facts.TRANSFER_ORDER),
    "fact_squad_valuations": [("season_start_year", True), ("total_squad_value_eur", True), ("club_id", False)],
    "kpi_focus_finances": [("transfer_season", True)],
    "kpi_league_averages": [("transfer_season", True), ("group_label", False)],
}


class Dashboard:
    """Builds the nine dashboard tables from loaded sources, sharing work between them.

    The league squad rollup serves both fact_squad_valuations and the league
    averages. Tables come unsorted; order_table() applies the published order.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: dict[str, DataFrame],
        scope: ClubScope,
        snapshots: DataFrame | None = None,
        focus_snapshots: DataFrame | None = None,
    ):
        self.spark = spark
        self.sources = sources
        self.scope = scope
        self._snapshots = snapshots
        self._focus_snapshots = focus_snapshots

    def __getitem__(self, name: str) -> DataFrame:
        if name not in DASHBOARD_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    @cached_property
    def dim_clubs(self) -> DataFrame:
        return dimensions.dim_clubs(self.sources["clubs"], self.scope, ordered=False)

    @cached_property
    def dim_competitions(self) -> DataFrame:
        return dimensions.dim_competitions(self.sources["competitions"])

    @cached_property
    def fact_player_valuations(self) -> DataFrame:
        return facts.fact_player_valuations(self.sources["player_valuations"], self.sources["players"], self.scope)

    @cached_property
    def dim_players(self) -> DataFrame:
        return dimensions.dim_players(self.sources["players"], self.sources["clubs"], self.scope, ordered=False)

    @cached_property
    def fact_transfers_league(self) -> DataFrame:
        return facts.fact_transfers_league(self.sources["transfers"], self.sources["clubs"], self.scope, ordered=False)

    @cached_property
    def fact_transfers_focus(self) -> DataFrame:
        return facts.fact_transfers_focus(self.sources["transfers"], self.scope, ordered=False)

    @cached_property
    def snapshots(self) -> DataFrame:
        """Newest in-league valuation per player and season."""
        if self._snapshots is not None:
            return self._snapshots
        return facts.player_season_snapshots(self.sources["player_valuations"], self.sources["clubs"], self.scope)

    @cached_property
    def focus_snapshots(self) -> DataFrame:
        """Newest focus-club valuation per player and season."""
        if self._focus_snapshots is not None:
            return self._focus_snapshots
        return facts.focus_snapshots(self.sources["player_valuations"], self.scope)

    @cached_property
    def squad_rollup(self) -> DataFrame:
        return facts.squad_values_by_club(None, self.sources["clubs"], self.scope, snapshots=self.snapshots)

    @cached_property
    def fact_squad_valuations(self) -> DataFrame:
        return facts.fact_squad_valuations(
            self.sources["player_valuations"], self.sources["clubs"], self.scope, ordered=False, rollup=self.squad_rollup
        )

    @cached_property
    def kpi_focus_finances(self) -> DataFrame:
        squads = facts.focus_squad_by_season(None, self.scope, snapshots=self.focus_snapshots)
        return kpis.kpi_focus_finances(self.sources["transfers"], None, self.scope, ordered=False, focus_squads=squads)

    @cached_property
    def kpi_league_averages(self) -> DataFrame:
        return kpis.kpi_league_averages(
            self.sources["transfers"],
            self.sources["clubs"],
            self.sources["player_valuations"],
            self.scope,
            squads=self.squad_rollup,
            ordered=False,
        )

    def tables(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in DASHBOARD_TABLES}

    def state(self) -> dict[str, DataFrame]:
        return {"player_season_snapshots": self.snapshots, "focus_snapshots": self.focus_snapshots}


def order_table(name: str, df: DataFrame) -> DataFrame:
    order = [F.desc_nulls_last(c) if desc else F.asc_nulls_first(c) for c, desc in TABLE_ORDER.get(name, [])]
    return df.orderBy(*order) if order else df


def stage_tables(spark: SparkSession, tables: dict[str, DataFrame], staging_dir: str) -> dict[str, DataFrame]:
    """Compute each table once into staging_dir and return readers of the staged copies."""
    for name, df in tables.items():
        write_table(df, f"{staging_dir}/{name}")
    return {name: spark.read.parquet(f"{staging_dir}/{name}") for name in tables}


STATE_TABLES = ("player_season_snapshots", "focus_snapshots")
RUNS_DDL = "run long, staging string, added string, in_place boolean"


def last_run(spark: SparkSession, output_dir: str) -> Row | None:
    """The newest note on a run (run, staging, added, in_place), or None before the first build."""
    try:
        notes = spark.read.schema(RUNS_DDL).parquet(f"{output_dir}/runs")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    return notes.orderBy(F.desc("run"), F.desc("in_place")).first()


def read_dashboard(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """The nine published tables, and the refresh state as state/<name>."""
    return {name: spark.read.parquet(f"{output_dir}/{name}") for name in (*DASHBOARD_TABLES, *[f"state/{s}" for s in STATE_TABLES])}


def _put_in_place(spark: SparkSession, staging: str, output_dir: str, csv: bool) -> None:
    for name in DASHBOARD_TABLES:
        ordered = order_table(name, spark.read.parquet(f"{staging}/{name}"))
        write_table(ordered, f"{output_dir}/{name}")
        if csv:
            write_csv(ordered, f"{output_dir}/csv/{name}.csv")
    for name in STATE_TABLES:
        write_table(spark.read.parquet(f"{staging}/state/{name}"), f"{output_dir}/state/{name}")


def _note(spark: SparkSession, output_dir: str, *values) -> None:
    spark.createDataFrame([values], RUNS_DDL).write.mode("append").parquet(f"{output_dir}/runs")


def finish_stopped_run(spark: SparkSession, output_dir: str, csv: bool = True) -> str | None:
    """Put the tables of a run in place that stopped while doing so; returns what it had added."""
    last = last_run(spark, output_dir)
    if last is None or last.in_place:
        return None
    _put_in_place(spark, last.staging, output_dir, csv)
    _note(spark, output_dir, last.run, last.staging, last.added, True)
    return last.added


def publish(spark: SparkSession, staging: str, output_dir: str, csv: bool = True, added: str = "") -> DataFrame:
    """Replace the published tables by checked ones from the staging folder, sorted, with CSV files and state.

    `added` names the rows that a refresh merged.
    """
    last = last_run(spark, output_dir)
    run = last.run + 1 if last else 1
    _note(spark, output_dir, run, staging, added, False)
    _put_in_place(spark, staging, output_dir, csv)
    _note(spark, output_dir, run, staging, added, True)
    return written_table_stats(spark, output_dir)


def stage_dashboard(spark: SparkSession, sources: dict[str, DataFrame], scope: ClubScope) -> str:
    """Compute the nine tables and the refresh state into a new staging folder and check them; returns the folder."""
    staging = job_dir(spark, "staging", fresh=True)
    first = Dashboard(spark, sources, scope)
    state = stage_tables(spark, first.state(), f"{staging}/state")
    dashboard = Dashboard(
        spark, sources, scope, snapshots=state["player_season_snapshots"], focus_snapshots=state["focus_snapshots"]
    )
    raise_on_failure(spark, stage_tables(spark, dashboard.tables(), staging), scope)
    return staging


def build_and_export(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    scope: ClubScope,
    output_dir: str,
    csv: bool = True,
) -> DataFrame:
    """Build, check and publish the nine tables; returns (table_name, row_count, column_count)."""
    return publish(spark, stage_dashboard(spark, sources, scope), output_dir, csv)


def dashboard_files(spark: SparkSession, sources: dict[str, DataFrame], scope: ClubScope, output_dir: str) -> DataFrame:
    """Build and check the nine tables, then write each as the one file <output>/<table>.csv, replacing the older one.

    Sources may be slow to read, as text is, so those that the tables need are written once as Parquet first.
    Returns (table_name, file_name, row_count, column_count).
    """
    scratch = Scratch(spark, "sources")
    staging = stage_dashboard(spark, {name: scratch.write(sources[name], name) for name in REQUIRED_SOURCES}, scope)
    for name in REQUIRED_SOURCES:
        scratch.drop(name)
    for name in DASHBOARD_TABLES:
        write_csv(order_table(name, spark.read.parquet(f"{staging}/{name}")), f"{output_dir}/{name}.csv")
    stats = written_table_stats(spark, staging)
    return stats.select("table_name", F.concat("table_name", F.lit(".csv")).alias("file_name"), "row_count", "column_count")


def written_table_stats(spark: SparkSession, output_dir: str, names=DASHBOARD_TABLES) -> DataFrame:
    """Row and column counts of published tables, read back from the written files."""
    parts = []
    for name in names:
        df = spark.read.parquet(f"{output_dir}/{name}")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
