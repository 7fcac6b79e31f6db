"""Fees, values and club accounts against plain versions in Python, on small made-up rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from conftest import frame
from pyspark.sql import functions as F

from touchline.operators.asof import join_newest
from touchline.plans import club_accounts, fair_fees, missed_signings, retention, transfer_records, value_forecast

D = dt.date


def season(day):
    return day.year - (day.month < 7)


def some_moves(seed, players=6, size=150):
    """Moves of few players between few clubs, many on the same days, some repeated; and terms of most of them."""
    draw = random.Random(seed)
    moves = [
        {
            "player_id": draw.randrange(players), "transfer_date": D(2015 + draw.randrange(9), draw.choice([1, 6, 7, 8]), draw.randrange(1, 4)),
            "from_club_id": draw.choice([1, 2, 3, None]), "to_club_id": draw.choice([1, 2, 3, None]), "transfer_fee": draw.choice([None, 0.0, 60.0, 120.0, 600.0]),
        }
        for _ in range(size)
    ]
    moves += moves[:20]
    terms = {}
    for m in moves:
        if m["to_club_id"] and draw.random() < 0.8:
            end = draw.choice([None, m["transfer_date"] - dt.timedelta(400), D(season(m["transfer_date"]) + draw.randrange(1, 8), 6, 30)])
            key = (m["player_id"], m["transfer_date"], m["to_club_id"])
            terms[key] = dict(zip(("player_id", "transfer_date", "to_club_id"), key, strict=True), is_loan=draw.choice([True, False, False, None]), contract_until=end)
    return moves, list(terms.values()) + list(terms.values())[:10]


def permanent(moves, terms):
    known = {(t["player_id"], t["transfer_date"], t["to_club_id"]): t for t in terms}
    for m in moves:
        t = known.get((m["player_id"], m["transfer_date"], m["to_club_id"]), {})
        if not t.get("is_loan"):
            yield {**m, "fee": m["transfer_fee"] or 0.0, "until": t.get("contract_until")}


@pytest.mark.parametrize("seed", [1, 2])
def test_each_fee_is_charged_exactly_once_and_in_time(spark, seed):
    moves, terms = some_moves(seed)
    lasting = list(permanent(moves, terms))
    expected = defaultdict(float)
    for m in lasting:
        first = season(m["transfer_date"])
        last = max(first, season(m["until"])) if m["until"] else first
        exits = [season(o["transfer_date"]) for o in lasting if o["player_id"] == m["player_id"] and o["transfer_date"] > m["transfer_date"]]
        for year in range(first, last + 1):
            expected[m["to_club_id"], min([year, *exits])] += m["fee"] / (last - first + 1)
    charges = club_accounts.fee_charges(club_accounts.permanent_moves(frame(spark, "transfers", moves), frame(spark, "transfer_terms", terms)), "to_club_id")
    got = {(r.to_club_id, r.season): r.total for r in charges.groupBy("to_club_id", "season").agg(F.sum("charged").alias("total")).collect()}
    assert got == pytest.approx({k: v for k, v in expected.items() if v})
    assert sum(got.values()) == pytest.approx(sum(m["fee"] for m in lasting))


def test_pretax_result_needs_every_amount(spark):
    accounts = [
        {"club_id": 1, "season": 2020, "revenue_eur": 100.0, "wages_eur": 50.0, "other_costs_eur": 10.0},
        {"club_id": 1, "season": 2020, "revenue_eur": 100.0, "wages_eur": 50.0, "other_costs_eur": 10.0},
        {"club_id": 1, "season": 2021, "revenue_eur": 100.0, "wages_eur": None, "other_costs_eur": 10.0},
    ]
    moves = [
        {"player_id": 1, "transfer_date": D(2020, 7, 1), "from_club_id": 2, "to_club_id": 1, "transfer_fee": 30.0},
        {"player_id": 2, "transfer_date": D(2021, 6, 30), "from_club_id": 1, "to_club_id": 2, "transfer_fee": 5.0},
    ]
    terms = [{"player_id": 1, "transfer_date": D(2020, 7, 1), "to_club_id": 1, "is_loan": False, "contract_until": D(2023, 6, 30)}]
    out = club_accounts.pretax_results(frame(spark, "club_accounts", accounts), frame(spark, "transfers", moves), frame(spark, "transfer_terms", terms))
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2020, 100.0, 50.0, 10.0, 10.0, 5.0, 35.0), (1, 2021, 100.0, None, 10.0, 10.0, 0.0, None)]
    assert out.limit(0).count() == 0


@pytest.mark.parametrize("seed", [3, 4])
def test_sale_profits_equal_a_plain_search(spark, seed):
    moves, terms = some_moves(seed)
    lasting, expected = list(permanent(moves, terms)), defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for m in lasting:
        if m["from_club_id"] is None:
            continue
        signings = [(o["transfer_date"], o["fee"]) for o in lasting if (o["player_id"], o["to_club_id"]) == (m["player_id"], m["from_club_id"]) and o["transfer_date"] < m["transfer_date"]]
        row = expected[m["from_club_id"], season(m["transfer_date"])]
        row[0] += 1
        row[1] += m["fee"]
        row[2] += max(signings)[1] if signings else 0
        row[3] += 0 if signings else m["fee"]
    out = club_accounts.sale_profits(frame(spark, "transfers", moves), frame(spark, "transfer_terms", terms))
    got = {(r.club_id, r.season): [r.departures, r.income_eur, r.cost_eur, r.homegrown_income_eur] for r in out.collect()}
    assert got == expected
    assert all(r.profit_eur == r.income_eur - r.cost_eur for r in out.collect())


@pytest.mark.parametrize("same_day", [True, False])
def test_newest_event_equals_a_plain_search(spark, same_day):
    draw = random.Random(5)
    days = [None, *[D(2020, 2, 26) + dt.timedelta(i) for i in range(12)]]
    rows = [(i, draw.choice([1, 2, None]), draw.choice(days)) for i in range(60)]
    events = [(draw.choice([1, 2, None]), draw.choice(days), draw.choice([None, 1.0, 2.0, 3.0])) for _ in range(15)]
    out = join_newest(
        spark.createDataFrame(rows, "id int, k int, at date"), "at", spark.createDataFrame(events, "k int, day date, v double"), "day", ["k"], F.col("v"), "newest", same_day
    )
    got = {r.id: tuple(r.newest) if r.newest else None for r in out.collect()}
    fits = lambda k, at, e: None not in (k, at, *e) and e[0] == k and (e[1] < at or same_day and e[1] == at)
    assert got == {i: max((e[1:] for e in events if fits(k, at, e)), default=None) for i, k, at in rows}


def test_values_on_anniversaries(spark):
    moves = [
        {"player_id": 1, "transfer_date": D(2020, 2, 29), "to_club_id": 7, "transfer_fee": 100.0},
        {"player_id": 1, "transfer_date": D(2020, 2, 29), "to_club_id": 7, "transfer_fee": 100.0},
        {"player_id": 1, "transfer_date": D(2020, 2, 29), "to_club_id": None, "transfer_fee": 100.0},
        {"player_id": 2, "transfer_date": D(2020, 3, 1), "to_club_id": 7, "transfer_fee": 0.0},
    ]
    worth = lambda day, value: {"player_id": 1, "date": day, "market_value_in_eur": value}
    valuations = [
        worth(D(2020, 2, 29), 900.0), worth(D(2021, 2, 27), 50.0), worth(D(2021, 2, 28), 70.0), worth(D(2021, 2, 28), 60.0), worth(D(2021, 2, 28), None),
        worth(D(2022, 3, 1), 40.0), worth(None, 999.0), {"player_id": 3, "date": D(2023, 2, 28), "market_value_in_eur": 1.0},
    ]
    out = retention.value_retention(frame(spark, "transfers", moves), frame(spark, "player_valuations", valuations))
    # the second anniversary has no value of its own year; the fourth, a 29th of February, is yet to come
    assert sorted(tuple(r) for r in out.collect()) == [(7, 1, 2, 200.0, 140.0, 70.0), (7, 3, 2, 200.0, 80.0, 40.0)]


def test_best_signing_for_the_money_equals_a_plain_search(spark):
    draw = random.Random(6)
    moves = [{"player_id": i, "transfer_date": D(2020, 7, 1 + i % 3), "to_club_id": i % 4, "transfer_fee": float(draw.choice([1, 2, 3, 50, 51, 52, 900, 1000]))} for i in range(80)]
    valuations = [{"player_id": i, "date": D(2022, 6, 1), "market_value_in_eur": float(draw.randrange(20))} for i in range(0, 80, 2)]
    valuations.append({"player_id": 999, "date": D(2025, 1, 1), "market_value_in_eur": 1.0})
    players = [{"player_id": i, "name": "x", "position": "Attack" if i % 3 else "Midfield"} for i in range(75)]
    value = {v["player_id"]: v["market_value_in_eur"] for v in valuations}
    place = {p["player_id"]: p["position"] for p in players}
    offers = [(value[m["player_id"]], -m["transfer_fee"], -m["player_id"]) for m in moves if m["player_id"] in value and m["player_id"] in place]
    out = missed_signings.missed_signings(*(frame(spark, n, r) for n, r in (("transfers", moves), ("player_valuations", valuations), ("players", players)))).collect()
    assert len(out) == len(offers)
    for r in out:
        best = max(o for o in offers if place[-o[2]] == r.position and -o[1] <= r.transfer_fee)
        assert (r.best_value_eur, -r.best_fee_eur, -r.best_player_id) == best and r.missed_value_eur == best[0] - r.value_eur >= 0


def deals(seed, seasons=range(2015, 2021), each=60):
    """Fees that follow the market value with some noise; a few values and birth dates are missing."""
    draw, moves, valuations, players = random.Random(seed), [], [], []
    for i in range(len(seasons) * each):
        worth = math.exp(draw.uniform(11, 17))
        day = D(seasons[i // each], 8, 1 + i % 28)
        moves.append({"player_id": i, "transfer_date": day, "to_club_id": 1, "transfer_fee": worth * math.exp(draw.gauss(0.2, 0.3)), "market_value_in_eur": worth if i % 9 else None})
        valuations += [{"player_id": i, "date": day - dt.timedelta(30), "market_value_in_eur": worth}] * (i % 2)
        valuations.append({"player_id": i, "date": day + dt.timedelta(30), "market_value_in_eur": worth * draw.choice([0.1, 10])})
        players.append({"player_id": i, "name": "x", "date_of_birth": D(1995, 1, 1) if i % 7 else None, "position": "Attack"})
    return moves, valuations, players


def fees(spark, moves, valuations, players):
    out = fair_fees.fair_fees(frame(spark, "transfers", moves), frame(spark, "player_valuations", valuations), frame(spark, "players", players))
    return {r.player_id: r for r in out.collect()}


def test_estimates_learn_from_earlier_seasons_only(spark):
    moves, valuations, players = deals(7)
    before = fees(spark, moves, valuations, players)
    assert set(before) == {m["player_id"] for m in moves if m["transfer_date"].year > 2015}
    assert all(r.expected_fee_eur > 0 and r.overpayment_eur == r.transfer_fee - r.expected_fee_eur for r in before.values())
    errors = [abs(math.log(r.expected_fee_eur / r.transfer_fee)) for r in before.values()]
    plain = []
    for r in before.values():
        earlier = sorted(m["transfer_fee"] for m in moves if season(m["transfer_date"]) < season(r.transfer_date))
        plain.append(abs(math.log(earlier[len(earlier) // 2] / r.transfer_fee)))
    assert sum(errors) <= 0.5 * sum(plain)

    raised = [{**m, "transfer_fee": m["transfer_fee"] * 9} if m["transfer_date"].year == 2018 else m for m in moves]
    later_values = [v if v["date"].month == 7 else {**v, "market_value_in_eur": 1.0} for v in valuations]
    random.Random(1).shuffle(raised)
    after = fees(spark, raised, later_values, players)
    same = {i: after[i].expected_fee_eur == r.expected_fee_eur for i, r in before.items()}
    assert {before[i].transfer_date.year for i, equal in same.items() if equal} == {2016, 2017, 2018}
    assert not any(equal for i, equal in same.items() if before[i].transfer_date.year > 2018)


def test_few_deals_and_none(spark):
    moves, valuations, players = deals(8, range(2015, 2017), 1)
    assert 0 < fees(spark, moves, [], [])[1].expected_fee_eur < math.inf
    assert fees(spark, [], [], []) == {}


def test_forecasts_use_no_later_valuation(spark):
    draw, rows = random.Random(9), []
    for player in range(80):
        worth = 1e6
        for year in range(2012, 2020):
            rows.append({"player_id": player, "date": D(year, 5, 1 + player % 28), "market_value_in_eur": worth, "current_club_id": 1})
            worth *= math.exp(draw.gauss(0.3 if player % 2 else -0.3, 0.1))
    rows += [{"player_id": 5, "date": D(2013, 9, 1), "market_value_in_eur": 0.0}, {"player_id": 5, "date": D(2019, 7, 1), "market_value_in_eur": 2.0}]
    players = [{"player_id": i, "name": "x", "date_of_birth": D(1980 if i % 2 == 0 else 1995, 1, 1)} for i in range(80)]
    run = lambda data: {(r.player_id, r.season): (r.value_eur, r.forecast_eur) for r in value_forecast.value_forecasts(frame(spark, "player_valuations", data), frame(spark, "players", players)).collect()}
    whole, cut = run(rows), run([r for r in rows if r["date"] < D(2016, 7, 1)] + [{"player_id": 999, "date": D(2016, 7, 1), "market_value_in_eur": None}])
    assert Counter(s for _, s in whole) == dict.fromkeys(range(2012, 2019), 80)
    assert cut == {k: v for k, v in whole.items() if k[1] <= 2015}
    error = lambda guess: sum(abs(math.log(whole[p, 2017][guess] / whole[p, 2018][0])) for p in range(80))
    assert error(1) < 0.5 * error(0)


def test_clean_and_quarantined_rows_add_up(spark, tmp_path):
    """Names in both Unicode forms, missing ids that names can and can't fill, and repeats."""
    composed, split = "Málaga", "Málaga"
    clubs = [{"club_id": 1, "name": f" {split}"}, {"club_id": 2, "name": "Roma"}, {"club_id": 3, "name": "Roma"}]
    move = {"player_id": 5, "transfer_date": D(2020, 6, 30), "player_name": "  "}
    rows = [
        {**move, "from_club_name": f"{composed} ", "to_club_id": 9, "to_club_name": "b", "transfer_fee": 5.0},
        {**move, "from_club_id": 1, "from_club_name": split, "to_club_id": 9, "to_club_name": "B", "market_value_in_eur": 7.0},
        {**move, "from_club_name": "Roma", "to_club_id": 9},  # two clubs have this name
        {**move, "from_club_id": 1, "to_club_id": None, "to_club_name": "m\u00e1laga"},  # no club is written so
        {**move, "from_club_id": 1, "to_club_id": 9, "transfer_fee": -1.0},
        {**move, "from_club_id": None, "to_club_id": None, "transfer_fee": -1.0},
    ]
    transfers = frame(spark, "transfers", rows)
    out = transfer_records.clean_transfers(transfers, frame(spark, "clubs", clubs), frame(spark, "players", [{"player_id": 6, "name": "x"}]), str(tmp_path))
    assert [tuple(r) for r in out.collect()] == [(5, D(2020, 6, 30), 1, 9, "19/20", None, composed, "B", 5.0, 7.0, 2)]
    aside = spark.read.parquet(str(tmp_path / "quarantined_transfers"))
    assert sorted(r.reason for r in aside.collect()) == sorted(
        ["no from_club_id", "no to_club_id", "negative transfer_fee", "no from_club_id, no to_club_id, negative transfer_fee"]
    )
    assert aside.drop("reason").exceptAll(transfers).count() == 0


def test_moves_that_only_valuations_show(spark):
    seen = lambda day, club, value=1.0: {"player_id": 1, "date": day, "current_club_id": club, "market_value_in_eur": value}
    valuations = [seen(D(2020, 1, 1), 1), seen(D(2020, 2, 1), 2, None), seen(D(2020, 2, 1), 3, 5.0), seen(D(2020, 3, 1), 4), seen(D(2020, 3, 1), 4), seen(None, 8), seen(D(2020, 4, 1), 1)]
    moves = [{"player_id": 1, "transfer_date": d, "to_club_id": c} for d, c in ((D(2020, 2, 1), 4), (D(2020, 1, 31), 1), (D(2020, 1, 15), 2))]
    out = transfer_records.unrecorded_moves(frame(spark, "player_valuations", valuations), frame(spark, "transfers", moves)).collect()
    assert sorted(tuple(r) for r in out) == [(1, 1, 3, D(2020, 1, 1), D(2020, 2, 1), 5.0), (1, 4, 1, D(2020, 3, 1), D(2020, 4, 1), 1.0)]
