"""Each check trips on a bad input, and a failed check publishes nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from conftest import GOLDEN_SCOPE as S
from conftest import golden_tables

from touchline.plans import build, dimensions, facts, quality


def check_row(df):
    r = df.first()
    return r["check"], r["violations"], r["passed"]


def test_repeated_player_breaks_latest_unique(spark):
    t = golden_tables(spark, {"players": lambda rs: rs + [rs[0]]})
    fpv = facts.fact_player_valuations(t["player_valuations"], t["players"], S)
    assert check_row(quality.check_latest_valuation_unique(fpv)) == ("latest_valuation_unique", 1, False)


def test_recent_threshold_breaks_recent_focus_squad(spark, golden):
    scope = S.with_options(recent_season_min=2024)
    squads = facts.fact_squad_valuations(golden["player_valuations"], golden["clubs"], scope)
    assert check_row(quality.check_recent_focus_squad(squads, scope)) == ("recent_focus_squad", 1, False)


def test_negative_fee_breaks_non_negative(spark):
    t = golden_tables(spark, {"transfers": lambda rs: [{**rs[0], "transfer_fee": -1.0}] + rs[1:]})
    moves = facts.fact_transfers_league(t["transfers"], t["clubs"], S)
    assert check_row(quality.check_league_fees_non_negative(moves)) == ("league_fees_non_negative", 1, False)


def test_foreign_or_null_competition_breaks_league_only(spark, golden):
    dim = dimensions.dim_clubs(golden["clubs"], S)
    bad = dim.unionByName(dim.limit(1).withColumn("domestic_competition_id", F.lit("X1")))
    nulls = dim.unionByName(dim.limit(1).withColumn("domestic_competition_id", F.lit(None).cast("string")))
    assert check_row(quality.check_dim_clubs_league_only(bad, S))[1] == 1
    assert check_row(quality.check_dim_clubs_league_only(nulls, S))[1] == 1
    assert check_row(quality.check_dim_clubs_league_only(dim, S)) == ("league_clubs_only", 0, True)


def test_missing_peer_is_named(spark, golden):
    scope = S.with_options(peer_club_ids=(1, 2, 9))
    dim = dimensions.dim_clubs(golden["clubs"], scope)
    r = quality.check_peers_present(spark, dim, scope).first()
    assert (r["violations"], r["passed"], list(r["missing_ids"])) == (1, False, [9])


def test_repeated_club_breaks_unique_ids(spark):
    t = golden_tables(spark, {"clubs": lambda rs: rs + [rs[0]]})
    dim = dimensions.dim_clubs(t["clubs"], S)
    assert check_row(quality.check_club_ids_unique(dim)) == ("club_ids_unique", 1, False)
    squads = facts.fact_squad_valuations(t["player_valuations"], t["clubs"], S)
    assert squads.agg({"total_squad_value_eur": "sum"}).first()[0] == 188.0


def test_failed_check_writes_nothing(spark, tmp_path):
    t = golden_tables(spark, {"transfers": lambda rs: [{**rs[0], "transfer_fee": -1.0}] + rs[1:]})
    out = str(tmp_path / "dashboard")
    with pytest.raises(quality.ValidationError, match="league_fees_non_negative"):
        build.build_and_export(spark, t, S, out)
    assert not os.path.exists(out)


def test_build_writes_nine_tables_and_reruns_identically(spark, golden, tmp_path):
    out = str(tmp_path / "dashboard")
    first = {r["table_name"]: (r["row_count"], r["column_count"]) for r in build.build_and_export(spark, golden, S, out).collect()}
    assert first["dim_clubs"] == (3, 15) and first["kpi_league_averages"] == (4, 8) and len(first) == 9
    before = sorted(map(str, build.read_dashboard(spark, out)["fact_squad_valuations"].collect()))
    places = sorted(os.listdir(out))
    again = {r["table_name"]: (r["row_count"], r["column_count"]) for r in build.build_and_export(spark, golden, S, out).collect()}
    assert again == first and sorted(os.listdir(out)) == places
    assert sorted(map(str, build.read_dashboard(spark, out)["fact_squad_valuations"].collect())) == before
    files = [name for name in os.listdir(tmp_path / "dashboard" / "csv") if not name.startswith(".")]
    assert sorted(files) == sorted(f"{name}.csv" for name in first)
    assert (tmp_path / "dashboard" / "csv" / "dim_clubs.csv").read_text(encoding="utf-8").startswith("\ufeffclub_id,club_name")


def test_failed_check_leaves_older_tables(spark, golden, tmp_path):
    out = str(tmp_path / "dashboard")
    build.build_and_export(spark, golden, S, out)
    read = lambda: {str(p): p.read_bytes() for p in (tmp_path / "dashboard").rglob("*") if p.is_file()}
    older = read()
    bad = golden_tables(spark, {"transfers": lambda rs: [{**rs[0], "transfer_fee": -1.0}] + rs[1:]})
    with pytest.raises(quality.ValidationError):
        build.build_and_export(spark, bad, S, out)
    assert read() == older


def test_published_tables_are_sorted(spark, golden, tmp_path):
    out = str(tmp_path / "dashboard")
    build.build_and_export(spark, golden, S, out, csv=False)
    dates = [r["transfer_date"] for r in build.read_dashboard(spark, out)["fact_transfers_focus"].collect()]
    assert dates == sorted(dates, reverse=True) and dates[0] == dt.date(2024, 1, 25)
