"""Property tests: the Spark operators against brute-force Python on generated rows, and results
that must not change with partitioning or row order."""

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from oracle import normalized_rows
from pyspark.sql import functions as F

from conftest import GOLDEN_SCOPE, frame, golden_tables
from touchline.config import DEFAULT_SCOPE
from touchline.operators.flows import club_season_ledger
from touchline.operators.latest import VALUATION_ORDER, newest_valuations
from touchline.plans import accounting, build, facts, kpis, measures
from touchline.sources.readers import load_sources

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

valuation_rows = st.lists(
    st.fixed_dictionaries({
        "player_id": st.integers(1, 4),
        "date": st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 4))),
        "market_value_in_eur": st.one_of(st.none(), st.sampled_from([0.0, 25000.0, 50000.0])),
        "current_club_id": st.one_of(st.none(), st.integers(1, 3)),
        "current_club_name": st.one_of(st.none(), st.sampled_from(["A", "B", "Ä"])),
        "player_club_domestic_competition_id": st.one_of(st.none(), st.sampled_from(["L1", "L2"])),
    }),
    min_size=1,
    max_size=25,
)


def brute_newest(rows):
    """Sort each player's rows by the documented order, NULLs last, and keep the first."""
    def key(r):
        out = []
        for col, desc in VALUATION_ORDER:
            v = r[col]
            if v is None:
                out.append((1, 0))
            elif desc:
                out.append((0, -(v.toordinal() if isinstance(v, dt.date) else v)))
            else:
                out.append((0, v.encode() if isinstance(v, str) else v))
        return out
    best = {}
    for r in rows:
        if r["player_id"] not in best or key(r) < key(best[r["player_id"]]):
            best[r["player_id"]] = r
    cols = [c for c, _ in VALUATION_ORDER]
    return sorted((pid, *[r[c] for c in cols]) for pid, r in best.items())


@SETTINGS
@given(rows=valuation_rows)
def test_newest_pick_matches_brute_force(spark, rows):
    df = frame(spark, "player_valuations", rows)
    want = brute_newest(rows)
    for method in ("window", "aggregate"):
        got = newest_valuations(df, ["player_id"], method=method).collect()
        cols = [c for c, _ in VALUATION_ORDER]
        assert sorted((r["player_id"], *[r[c] for c in cols]) for r in got) == want, method


def python_season(label):
    if label is None:
        return None
    if re.fullmatch(r"[0-9]{2}/[0-9]{2}", label):
        yy = int(label[:2])
        return 1900 + yy if yy >= 50 else 2000 + yy
    if re.fullmatch(r"[0-9]{4}/[0-9]{2}", label) or re.fullmatch(r"[0-9]{4}/[0-9]{4}", label) or re.fullmatch(r"[0-9]{4}", label):
        return int(label[:4])
    return None


labels = st.one_of(
    st.none(),
    st.text(alphabet="0123456789/ a", max_size=10),
    st.builds(lambda a, b: f"{a:02d}/{b:02d}", st.integers(0, 99), st.integers(0, 99)),
    st.builds(lambda a, b: f"{a}/{b:02d}", st.integers(1900, 2099), st.integers(0, 99)),
)


@SETTINGS
@given(values=st.lists(labels, min_size=1, max_size=30))
def test_season_parse_matches_rule(spark, values):
    from touchline.functions import parse_season_start

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, label string")
    got = {r["i"]: r["y"] for r in df.select("i", parse_season_start(F.col("label")).alias("y")).collect()}
    assert got == {i: python_season(v) for i, v in enumerate(values)}


moves = st.lists(
    st.fixed_dictionaries({
        "player_id": st.integers(1, 5),
        "transfer_date": st.dates(dt.date(2022, 7, 1), dt.date(2024, 6, 30)),
        "transfer_season": st.sampled_from(["2022/2023", "2023/2024"]),
        "from_club_id": st.one_of(st.none(), st.sampled_from([1, 2, 3, 9])),
        "to_club_id": st.one_of(st.none(), st.sampled_from([1, 2, 3, 9])),
        "transfer_fee": st.one_of(st.none(), st.sampled_from([0.0, 10.0, 35.0])),
    }),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(rows=moves)
def test_moves_inside_the_league_net_to_zero(spark, rows):
    league = [r for r in rows if r["from_club_id"] in (1, 2, 3) and r["to_club_id"] in (1, 2, 3)]
    if not league:
        return
    df = frame(spark, "transfers", league)
    total = club_season_ledger(df).agg(F.sum("net_spend_eur")).first()[0]
    assert abs(total) < 1e-9


@SETTINGS
@given(rows=moves)
def test_net_spend_measure_equals_kpi_without_self_moves(spark, rows):
    rows = [r for r in rows if not (r["from_club_id"] == 1 and r["to_club_id"] == 1)]
    tables = golden_tables(spark, {"transfers": lambda _: rows})
    focus = facts.fact_transfers_focus(tables["transfers"], GOLDEN_SCOPE)
    kpi = kpis.kpi_focus_finances(tables["transfers"], tables["player_valuations"], GOLDEN_SCOPE)
    measure = measures.measure_net_spend(focus, by=()).first()[0] or 0.0
    assert abs(measure - (kpi.agg(F.sum("net_spend_eur")).first()[0] or 0.0)) < 1e-9


def test_squad_counts_add_up_to_player_seasons(spark, data_root):
    from touchline import jobs

    squads = jobs.fact_squad_valuations(spark, f"{data_root}/odd")
    snapshots = jobs.player_season_snapshots(spark, f"{data_root}/odd")
    assert squads.agg(F.sum("player_count")).first()[0] == snapshots.count()
    assert snapshots.count() == snapshots.select("player_id", "season_start_year").distinct().count()


def _all_results(spark, sources):
    tables = build.Dashboard(spark, sources, DEFAULT_SCOPE).tables()
    tables["transfer_accounts"] = accounting.focus_transfer_accounts(sources["transfers"], sources["players"], DEFAULT_SCOPE)
    return {name: normalized_rows([tuple(r) for r in df.collect()]) for name, df in tables.items()}


@pytest.mark.parametrize("partitions", [1, 5])
def test_results_do_not_depend_on_partitioning_or_row_order(spark, data_root, partitions):
    """Every dashboard table and the transfer accounts over the odd tables (NULLs, repeats) are
    the same when the sources arrive in other partitions and rows run in another order."""
    sources = load_sources(spark, f"{data_root}/odd")
    want = _all_results(spark, sources)
    moved = {name: df.repartition(partitions) for name, df in sources.items()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(3 * partitions + 1))
    try:
        got = _all_results(spark, moved)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got.keys() == want.keys()
    for name in want:
        assert got[name] == want[name], name
    assert sum(len(rows) for rows in want.values()) > 0
