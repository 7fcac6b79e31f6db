"""Plan shape: no Python in the hot path, no nested-loop joins, filters reach the scan."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.functions import parse_season_start
from touchline.plans.audits import duplicate_source_rows
from touchline.workspace import cut_lineage

DASHBOARD_JOBS = [
    "dim_clubs", "dim_competitions", "fact_player_valuations", "dim_players", "fact_transfers_league",
    "fact_transfers_focus", "fact_squad_valuations", "kpi_focus_finances", "kpi_league_averages",
    "kpi_league_averages_ledger", "kpi_focus_finances_normalized",
]


def physical_plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", DASHBOARD_JOBS)
def test_no_python_or_nested_loop(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name} plans {bad}"


def test_focus_filter_pushed_to_scan(spark, data_root):
    plan = physical_plan(jobs.fact_transfers_focus(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [Or(EqualTo(to_club_id,631),EqualTo(from_club_id,631))]" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = physical_plan(jobs.season_label_parse(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<transfer_season:string>" in plan
    plan = physical_plan(jobs.focus_squad_by_season(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(current_club_id,631)" in plan


def test_league_ids_are_broadcast(spark, data_root):
    plan = physical_plan(jobs.fact_squad_valuations(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_cut_lineage_continues_from_the_written_copy(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/transfers.parquet").where("transfer_fee > 0")
    cut = cut_lineage(df)
    assert "Scan parquet" in physical_plan(df)
    assert "Scan parquet" not in physical_plan(cut)
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("name", ["income_trend", "income_share", "net_spend_vs_cohorts", "measure_league_avg_spend"])
def test_money_figures_read_no_valuations(spark, data_root, name):
    assert "player_valuations" not in physical_plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))


def test_no_sort_under_an_aggregate(spark, data_root):
    for name in ("measure_net_spend", "measure_squad_value", "spend_vs_peers", "average_overpayment"):
        assert "rangepartitioning" not in physical_plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))


def test_season_labels_end_where_the_text_ends(spark):
    labels = spark.createDataFrame([("23/24",), ("23/24\n",), ("2023\n",)], "label string")
    assert [r[0] for r in labels.select(parse_season_start(F.col("label"))).collect()] == [2023, None, None]


def test_repeated_rows_are_counted_in_one_pass(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    out = duplicate_source_rows({"t": rows, "none": rows.limit(0)}, names=("t", "none", "absent"))
    assert [tuple(r) for r in out.orderBy("rows").collect()] == [("none", 0, 0, 0), ("t", 3, 2, 1)]
