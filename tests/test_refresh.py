"""A refreshed dashboard equals a full build over all rows, and a failed refresh changes nothing."""

import pytest
from conftest import GOLDEN_SCOPE as S
from conftest import golden_tables
from oracle import normalized_rows
from pyspark.sql import functions as F

from touchline.config import DEFAULT_SCOPE
from touchline.plans import build, refresh
from touchline.plans.quality import ValidationError
from touchline.schemas import DASHBOARD_TABLES
from touchline.sources import load_sources


def same_tables(spark, got_dir, want_dir):
    got, want = build.read_dashboard(spark, got_dir), build.read_dashboard(spark, want_dir)
    for name in DASHBOARD_TABLES:
        a = normalized_rows([tuple(r) for r in got[name].collect()])
        b = normalized_rows([tuple(r) for r in want[name].collect()])
        assert a == b, name


def split(tables, is_new):
    """Earlier and added rows of the two fact sources; dimensions stay whole."""
    earlier = dict(tables)
    added = {}
    for name, cond in is_new.items():
        cond = F.coalesce(cond, F.lit(False))
        earlier[name] = tables[name].where(~cond)
        added[name] = tables[name].where(cond)
    return earlier, added


def run_refresh(spark, tables, is_new, scope, tmp_path):
    earlier, added = split(tables, is_new)
    inc, full = str(tmp_path / "inc"), str(tmp_path / "full")
    build.build_and_export(spark, earlier, scope, inc, csv=False)
    stats = refresh.refresh_dashboard(spark, inc, tables, added, scope, csv=False)
    build.build_and_export(spark, tables, scope, full, csv=False)
    return inc, full, stats


def test_golden_refresh_matches_rebuild(spark, tmp_path):
    tables = golden_tables(spark)
    is_new = {
        "player_valuations": F.col("date").isNull() | (F.col("date") >= "2024-01-01") | (F.col("market_value_in_eur") == 35.0),
        "transfers": F.col("transfer_date") >= "2024-01-01",
    }
    inc, full, stats = run_refresh(spark, tables, is_new, S, tmp_path)
    assert {r["table_name"] for r in stats.collect()} == set(DASHBOARD_TABLES)
    same_tables(spark, inc, full)


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_refresh_with_late_rows_matches_rebuild(spark, data_root, tmp_path, source):
    tables = load_sources(spark, f"{data_root}/{source}")
    # added rows: everything from 2025 on, plus a scattered tenth of older rows arriving late
    is_new = {
        "player_valuations": (F.col("date") >= "2025-01-01") | (F.abs(F.hash("player_id", "date")) % 10 == 0),
        "transfers": (F.col("transfer_date") >= "2025-01-01") | (F.abs(F.hash("player_id", "transfer_date")) % 10 == 0),
    }
    inc, full, _ = run_refresh(spark, tables, is_new, DEFAULT_SCOPE, tmp_path)
    same_tables(spark, inc, full)


@pytest.mark.parametrize("change", ["renamed", "left", "entered"])
def test_refresh_after_clubs_change_matches_rebuild(spark, tmp_path, change):
    tables = golden_tables(spark)
    clubs = tables["clubs"]
    league = F.col("domestic_competition_id") == S.league_id
    peer = clubs.where(league & (F.col("club_id") != S.focus_club_id)).agg(F.max("club_id")).first()[0]
    column, value = ("name", "Renamed") if change == "renamed" else ("domestic_competition_id", "ELSEWHERE")
    changed = clubs.withColumn(column, F.when(F.col("club_id") == peer, value).otherwise(F.col(column)))
    before, after = (changed, clubs) if change == "entered" else (clubs, changed)
    earlier, added = split({**tables, "clubs": before}, {"transfers": F.col("transfer_date") >= "2024-01-01"})
    inc, full = str(tmp_path / "inc"), str(tmp_path / "full")
    build.build_and_export(spark, earlier, S, inc, csv=False)
    now = {**tables, "clubs": after}
    if change != "renamed":
        with pytest.raises(refresh.LeagueChangedError):
            refresh.refresh_dashboard(spark, inc, {k: now[k] for k in ("clubs", "competitions", "players")}, added, S, csv=False)
    refresh.refresh_dashboard(spark, inc, now, added, S, csv=False)
    build.build_and_export(spark, now, S, full, csv=False)
    same_tables(spark, inc, full)


def test_failed_refresh_keeps_old_tables(spark, tmp_path):
    tables = golden_tables(spark)
    out = str(tmp_path / "inc")
    build.build_and_export(spark, tables, S, out, csv=False)
    read = lambda: {str(p): p.read_bytes() for p in (tmp_path / "inc").rglob("*") if p.is_file()}
    older = read()
    bad = tables["transfers"].limit(1).withColumn("transfer_fee", F.lit(-1.0))
    with pytest.raises(ValidationError):
        refresh.refresh_dashboard(spark, out, tables, {"transfers": bad}, S, csv=False)
    assert read() == older


@pytest.mark.parametrize("stop_at", ["dim_clubs", "fact_transfers_league", "state/focus_snapshots"])
def test_refresh_that_stopped_midway_adds_rows_once(spark, tmp_path, monkeypatch, stop_at):
    tables = golden_tables(spark)
    earlier, added = split(tables, {"transfers": F.col("transfer_date") >= "2024-01-01", "player_valuations": F.col("date") >= "2024-01-01"})
    inc, full = str(tmp_path / "inc"), str(tmp_path / "full")
    build.build_and_export(spark, earlier, S, inc, csv=False)
    write = build.write_table

    def stop(df, path):
        if path == f"{inc}/{stop_at}":
            raise KeyboardInterrupt
        write(df, path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(build, "write_table", stop)
        refresh.refresh_dashboard(spark, inc, tables, added, S, csv=False)
    refresh.refresh_dashboard(spark, inc, tables, added, S, csv=False)
    build.build_and_export(spark, tables, S, full, csv=False)
    same_tables(spark, inc, full)
