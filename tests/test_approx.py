"""Approximate aggregates stay within their stated error of the exact answer."""

import math

import pytest
from oracle import duckdb_views

from touchline import jobs


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_fee_quantiles_within_rank_tolerance(spark, data_root, source):
    got = {r["transfer_season"]: r for r in jobs.fee_quantiles_by_season_approx(spark, f"{data_root}/{source}").collect()}
    fees = {}
    for r in jobs.fact_transfers_league(spark, f"{data_root}/{source}").where("transfer_fee > 0").select("transfer_season", "transfer_fee").collect():
        fees.setdefault(r["transfer_season"], []).append(r["transfer_fee"])
    assert set(got) == set(fees)
    for season, values in fees.items():
        values.sort()
        n = len(values)
        assert got[season]["paid_moves"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "median_fee_eur"), (0.9, "p90_fee_eur")):
            exact_rank = math.ceil(q * n)
            value = got[season][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{season} {col} is not one of the fees"
            assert min(abs(r - exact_rank) for r in ranks) <= slack


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_distinct_players_within_five_percent(spark, data_root, source):
    con = duckdb_views(f"{data_root}/{source}", names=("player_valuations",))
    exact = dict(
        ((y, (n, rows)) for y, n, rows in con.execute(
            "SELECT CAST(CASE WHEN month(date) >= 8 THEN year(date) ELSE year(date) - 1 END AS INTEGER) AS y, "
            "count(DISTINCT player_id), count(*) FROM player_valuations GROUP BY 1"
        ).fetchall())
    )
    got = {r["season_start_year"]: (r["valued_players"], r["rows"]) for r in jobs.distinct_valued_players_approx(spark, f"{data_root}/{source}").collect()}
    assert set(got) == set(exact)
    for year, (n, rows) in exact.items():
        approx, got_rows = got[year]
        assert got_rows == rows
        assert abs(approx - n) <= 0.05 * n
