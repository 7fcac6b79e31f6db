"""Hand-worked results on a five-player league (club 1 is the focus club, peers 1 and 2)."""

import pytest
from conftest import GOLDEN_SCOPE as S
from conftest import golden_tables

from touchline.operators.flows import club_season_ledger
from touchline.plans import analytics, build, dimensions, facts, kpis, measures, quality


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_dim_clubs_flags_and_order(golden):
    df = dimensions.dim_clubs(golden["clubs"], S)
    assert rows(df, "club_id", "is_focus", "is_peer") == [(1, 1, 1), (2, 0, 1), (3, 0, 0)]
    assert df.columns[:2] == ["club_id", "club_name"] and len(df.columns) == 15


def test_dim_competitions_keeps_every_row(golden):
    assert dimensions.dim_competitions(golden["competitions"]).count() == 2


def test_fact_player_valuations_picks_newest(golden):
    df = facts.fact_player_valuations(golden["player_valuations"], golden["players"], S)
    got = sorted(rows(df, "player_id", "market_value_in_eur", "current_club_id"))
    assert got == [(10, 70.0, 2), (11, 40.0, 1), (12, 25.0, 9), (13, None, 3), (15, 8.0, 3)]
    assert df.where("player_id = 15").first()["player_name"] is None


def test_dim_players_league_by_code_or_club(golden):
    df = dimensions.dim_players(golden["players"], golden["clubs"], S)
    assert sorted(r["player_id"] for r in df.collect()) == [10, 11, 13, 14]
    assert df.where("player_id = 11").first()["current_market_value_eur"] == 30.0


def test_fact_transfers_league_signed_fees_newest_first(golden):
    df = facts.fact_transfers_league(golden["transfers"], golden["clubs"], S)
    assert [r["focus_net_fee"] for r in df.collect()] == [None, -30.0, -90.0, 0.0, 60.0, 80.0]


def test_fact_transfers_focus_direction(golden):
    df = facts.fact_transfers_focus(golden["transfers"], S)
    assert rows(df, "transfer_direction", "net_fee_eur") == [
        ("OUT", -30.0), ("OUT", -90.0), ("IN", 0.0), ("IN", 60.0), ("IN", 80.0)
    ]


def test_fact_squad_valuations(golden):
    df = facts.fact_squad_valuations(golden["player_valuations"], golden["clubs"], S)
    got = rows(df, "club_id", "season_start_year", "player_count", "total_squad_value_eur", "avg_player_value_eur", "max_player_value_eur")
    assert got == [
        (2, 2023, 1, 70.0, 70.0, 70.0),
        (1, 2023, 2, 60.0, 30.0, 40.0),
        (3, 2023, 1, None, None, None),
        (1, 2022, 1, 50.0, 50.0, 50.0),
        (3, None, 1, 8.0, 8.0, 8.0),
    ]
    assert df.where("season_start_year = 2023 and club_id = 1").first()["season_label"] == "2023/2024"


def test_kpi_focus_finances(golden):
    df = kpis.kpi_focus_finances(golden["transfers"], golden["player_valuations"], S)
    got = rows(df, "transfer_season", "total_spend_eur", "total_income_eur", "net_spend_eur", "signings", "departures",
               "total_squad_value_eur", "avg_player_value_eur", "max_player_value_eur", "squad_size_valued")
    assert got == [
        ("2023/2024", 60.0, 120.0, -60.0, 2, 2, 120.0, 40.0, 60.0, 3),
        ("2022/2023", 80.0, 0.0, 80.0, 1, 0, 50.0, 50.0, 50.0, 1),
    ]


LEAGUE_COLS = ("transfer_season", "group_label", "avg_spend_eur", "avg_income_eur", "avg_net_spend_eur",
               "avg_squad_value_eur", "total_spend_eur", "club_count")


def test_kpi_league_averages_buyer(golden):
    df = kpis.kpi_league_averages(golden["transfers"], golden["clubs"], golden["player_valuations"], S)
    assert rows(df, *LEAGUE_COLS) == [
        ("2023/2024", "league", 37.5, 45.0, -7.5, 65.0, 150.0, 3),
        ("2023/2024", "peer", 75.0, 75.0, 0.0, 65.0, 150.0, 2),
        ("2022/2023", "league", 80.0, 0.0, 80.0, 50.0, 80.0, 1),
        ("2022/2023", "peer", 80.0, 0.0, 80.0, 50.0, 80.0, 1),
    ]


def test_kpi_league_averages_ledger(golden):
    scope = S.with_options(attribution="ledger")
    df = kpis.kpi_league_averages(golden["transfers"], golden["clubs"], golden["player_valuations"], scope)
    assert rows(df, *LEAGUE_COLS) == [
        ("2023/2024", "league", 50.0, 60.0, -10.0, 65.0, 150.0, 3),
        ("2023/2024", "peer", 75.0, 60.0, 15.0, 65.0, 150.0, 2),
        ("2022/2023", "league", 80.0, 0.0, 80.0, 50.0, 80.0, 1),
        ("2022/2023", "peer", 80.0, 0.0, 80.0, 50.0, 80.0, 1),
    ]


def _short_seasons(rows_):
    mapping = {"2022/2023": "22/23", "2023/2024": "23/24"}
    return [{**r, "transfer_season": mapping[r["transfer_season"]]} for r in rows_]


def test_two_digit_seasons_never_match_literally(spark):
    t = golden_tables(spark, {"transfers": _short_seasons})
    focus = kpis.kpi_focus_finances(t["transfers"], t["player_valuations"], S)
    assert all(r["total_squad_value_eur"] is None for r in focus.collect())
    league = kpis.kpi_league_averages(t["transfers"], t["clubs"], t["player_valuations"], S)
    assert all(r["avg_squad_value_eur"] is None for r in league.collect())
    normalized = S.with_options(season_match="normalized")
    focus_n = kpis.kpi_focus_finances(t["transfers"], t["player_valuations"], normalized)
    assert rows(focus_n, "transfer_season", "total_squad_value_eur", "season_start_year") == [
        ("23/24", 120.0, 2023), ("22/23", 50.0, 2022)
    ]
    league_n = kpis.kpi_league_averages(t["transfers"], t["clubs"], t["player_valuations"], normalized)
    assert [r["avg_squad_value_eur"] for r in league_n.collect()] == [65.0, 65.0, 50.0, 50.0]


def test_four_two_seasons_match_focus_table_only(spark):
    mapping = {"2022/2023": "2022/23", "2023/2024": "2023/24"}
    t = golden_tables(spark, {"transfers": lambda rs: [{**r, "transfer_season": mapping[r["transfer_season"]]} for r in rs]})
    focus = kpis.kpi_focus_finances(t["transfers"], t["player_valuations"], S)
    assert [r["total_squad_value_eur"] for r in focus.collect()] == [120.0, 50.0]
    league = kpis.kpi_league_averages(t["transfers"], t["clubs"], t["player_valuations"], S)
    assert all(r["avg_squad_value_eur"] is None for r in league.collect())


def test_self_move_counts_in_measure_and_both_flows(spark):
    extra = {"player_id": 16, "transfer_date": __import__("datetime").date(2023, 9, 1), "transfer_season": "2023/2024",
             "from_club_id": 1, "to_club_id": 1, "transfer_fee": 7.0}
    t = golden_tables(spark, {"transfers": lambda rs: rs + [extra]})
    focus = facts.fact_transfers_focus(t["transfers"], S)
    total = measures.measure_net_spend(focus, by=()).first()["net_spend_eur"]
    assert total == 27.0
    kpi = kpis.kpi_focus_finances(t["transfers"], t["player_valuations"], S)
    assert kpi.where("transfer_season = '2023/2024'").first()["net_spend_eur"] == -60.0


def test_measures(golden):
    focus = facts.fact_transfers_focus(golden["transfers"], S)
    squads = facts.fact_squad_valuations(golden["player_valuations"], golden["clubs"], S)
    league = kpis.kpi_league_averages(golden["transfers"], golden["clubs"], golden["player_valuations"], S)
    assert measures.measure_net_spend(focus, by=()).first()[0] == 20.0
    assert measures.measure_squad_value(squads, by=()).first()[0] == 188.0
    assert measures.measure_league_avg_spend(league, by=()).first()[0] == 68.125


def test_analytics(golden):
    league_moves = facts.fact_transfers_league(golden["transfers"], golden["clubs"], S)
    spend = analytics.spend_vs_peers(league_moves, S).first()
    assert (spend["focus_spend_eur"], spend["peer_avg_spend_eur"]) == (140.0, 115.0)
    players = dimensions.dim_players(golden["players"], golden["clubs"], S)
    focus = facts.fact_transfers_focus(golden["transfers"], S)
    gap = analytics.unrealised_value_gap(players, focus, S)
    assert rows(gap, "player_id", "cost_eur", "current_value_eur", "value_gap_eur") == [(11, 60.0, 30.0, -30.0)]
    assert analytics.average_overpayment(focus).first()["avg_overpayment_eur"] == 25.0
    drop = analytics.player_devaluation(players, focus, S).first()
    assert (drop["devaluation_rank"], drop["player_id"], drop["change_pct"]) == (1, 11, -50.0)


def test_checks_pass_on_golden(spark, golden):
    tables = build.Dashboard(spark, golden, S).tables()
    results = quality.raise_on_failure(spark, tables, S)
    assert len(results) == 6 and all(r["passed"] for r in results)


def test_ledger_books_both_sides(golden):
    ledger = club_season_ledger(golden["transfers"])
    club1 = ledger.where("club_id = 1 and transfer_season = '2023/2024'").first()
    assert (club1["spend_eur"], club1["income_eur"], club1["signings"], club1["departures"]) == (60.0, 120.0, 2, 2)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    t = {k: v.repartition(partitions) for k, v in golden_tables(spark).items()}
    df = facts.fact_squad_valuations(t["player_valuations"], t["clubs"], S)
    assert df.agg({"total_squad_value_eur": "sum"}).first()[0] == 188.0
