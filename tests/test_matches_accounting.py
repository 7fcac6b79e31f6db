"""Match results beside finances, and transfer accounting, on hand-worked inputs (all made up)."""

import datetime as dt
import random

from conftest import frame

from touchline.config import ClubScope
from touchline.plans import accounting, matches

D = dt.date
SCOPE = ClubScope(focus_club_id=1, league_id="L1", peer_club_ids=(1, 2))


def clubs(spark):
    return frame(spark, "clubs", [
        {"club_id": 1, "name": "Alpha", "domestic_competition_id": "L1"},
        {"club_id": 2, "name": "Bravo", "domestic_competition_id": "L1"},
        {"club_id": 9, "name": "Zenith", "domestic_competition_id": "X1"},
    ])


def test_match_performance(spark):
    games = frame(spark, "games", [
        {"game_id": 1, "season": 2023, "home_club_id": 1, "away_club_id": 2, "home_club_goals": 2, "away_club_goals": 1},
        {"game_id": 2, "season": 2023, "home_club_id": 2, "away_club_id": 1, "home_club_goals": 0, "away_club_goals": 0},
        {"game_id": 3, "season": 2023, "home_club_id": 1, "away_club_id": 9, "home_club_goals": 0, "away_club_goals": 3},
        {"game_id": 4, "season": 2022, "home_club_id": 9, "away_club_id": 2, "home_club_goals": 1, "away_club_goals": 1},
    ])
    club_games = frame(spark, "club_games", [
        {"game_id": 1, "club_id": 1}, {"game_id": 1, "club_id": 1}, {"game_id": 1, "club_id": 2},
        {"game_id": 2, "club_id": 1}, {"game_id": 3, "club_id": 1}, {"game_id": 3, "club_id": 9},
    ])
    transfers = frame(spark, "transfers", [
        {"player_id": 5, "transfer_date": D(2023, 8, 1), "transfer_season": "23/24", "from_club_id": 9, "to_club_id": 1, "transfer_fee": 100.0},
        {"player_id": 6, "transfer_date": D(2024, 1, 5), "transfer_season": "2023/24", "from_club_id": 1, "to_club_id": 9, "transfer_fee": 40.0},
    ])
    df = matches.match_performance(games, club_games, clubs(spark), transfers, SCOPE)
    got = {(r["club_id"], r["season_start_year"]): r.asDict() for r in df.collect()}
    assert set(got) == {(1, 2023), (2, 2023), (2, 2022)}
    a = got[(1, 2023)]
    assert (a["matches"], a["wins"], a["draws"], a["losses"], a["goals_for"], a["goals_against"], a["points"]) == (3, 1, 1, 1, 2, 4, 4)
    assert (a["spend_eur"], a["income_eur"], a["net_spend_eur"], a["net_spend_per_point_eur"], a["recorded_sides"]) == (100.0, 40.0, 60.0, 15.0, 3)
    b = got[(2, 2023)]
    assert (b["matches"], b["points"], b["spend_eur"], b["recorded_sides"], b["goal_difference"]) == (2, 1, 0.0, 1, -1)
    c = got[(2, 2022)]
    assert (c["matches"], c["draws"], c["points"], c["recorded_sides"], c["season_label"]) == (1, 1, 1, 0, "2022/2023")


def test_transfer_accounts(spark):
    players = frame(spark, "players", [
        {"player_id": 20, "name": "P20", "contract_expiration_date": D(2026, 6, 30)},
        {"player_id": 21, "name": "P21"},
        {"player_id": 22, "name": "P22", "contract_expiration_date": D(2030, 6, 30)},
    ])
    transfers = frame(spark, "transfers", [
        {"player_id": 20, "transfer_date": D(2023, 7, 15), "transfer_season": "23/24", "from_club_id": 9, "to_club_id": 1, "transfer_fee": 300.0},
        {"player_id": 20, "transfer_date": D(2025, 7, 10), "transfer_season": "25/26", "from_club_id": 1, "to_club_id": 9, "transfer_fee": 150.0},
        {"player_id": 21, "transfer_date": D(2024, 8, 1), "transfer_season": "24/25", "from_club_id": 9, "to_club_id": 1, "transfer_fee": 500.0},
        {"player_id": 22, "transfer_date": D(2024, 1, 10), "transfer_season": "23/24", "from_club_id": 1, "to_club_id": 9, "transfer_fee": 80.0},
        {"player_id": 22, "transfer_date": D(2024, 8, 20), "transfer_season": "24/25", "from_club_id": 9, "to_club_id": 1, "transfer_fee": 0.0},
        {"player_id": 30, "transfer_date": D(2024, 8, 20), "transfer_season": "24/25", "from_club_id": 9, "to_club_id": 2, "transfer_fee": 999.0},
    ])
    df = accounting.focus_transfer_accounts(transfers, players, SCOPE)
    got = {r["season_start_year"]: (r["assets_amortised"], r["amortisation_eur"], r["departures"], r["disposal_proceeds_eur"],
                                    r["book_value_disposed_eur"], r["pretax_transfer_result_eur"]) for r in df.collect()}
    assert got == {
        2023: (1, 100.0, 1, 80.0, 0.0, -20.0),
        2024: (2, 200.0, 0, 0.0, 0.0, -200.0),
        2025: (1, 100.0, 1, 150.0, 100.0, -50.0),
        2026: (1, 100.0, 0, 0.0, 0.0, -100.0),
        2027: (1, 100.0, 0, 0.0, 0.0, -100.0),
        2028: (1, 100.0, 0, 0.0, 0.0, -100.0),
    }


def test_exits_match_a_running_scan(spark):
    """Every signing ends with the first departure that a plain scan over the player's moves finds."""
    rng = random.Random(7)
    rows = []
    for player in (20, 21, None):
        for _ in range(60):
            date = None if rng.random() < 0.1 else D(2015 + rng.randrange(6), 1 + rng.randrange(12), 1 + rng.randrange(3))
            buys = rng.random() < 0.7
            rows.append({
                "player_id": player, "transfer_date": date, "transfer_season": str(2015 + rng.randrange(6)),
                "from_club_id": 9 if buys else 1, "to_club_id": 1 if buys else 9, "transfer_fee": rng.choice([10.0, 25.0, 40.0]),
            })
    events = accounting.focus_events(frame(spark, "transfers", rows), SCOPE)
    got = accounting.signed_assets(events, frame(spark, "players", [])).collect()

    def expected(player, date):
        later = [r for r in rows if r["from_club_id"] == 1 and r["player_id"] == player and (r["transfer_date"] or D.min) >= (date or D.min)]
        return min(((r["transfer_date"] or D.min, int(r["transfer_season"])) for r in later), default=(None, None))[1]

    assert len(got) == sum(r["to_club_id"] == 1 for r in rows)
    assert all(r.exit_season == expected(r.player_id, r.transfer_date) for r in got)


def test_charges_and_write_offs_add_up_to_the_fees_of_players_who_left(spark):
    buy, sell = {"from_club_id": 9, "to_club_id": 1}, {"from_club_id": 1, "to_club_id": 9}
    signing = {"player_id": 50, "transfer_date": D(2020, 7, 10), "transfer_season": "20/21", "transfer_fee": 50.0, **buy}
    transfers = frame(spark, "transfers", [
        signing, signing, {**signing, "transfer_fee": 30.0},
        {"player_id": 50, "transfer_date": D(2022, 7, 10), "transfer_season": "22/23", "transfer_fee": 60.0, **sell},
    ])
    got = {r.season_start_year: r for r in accounting.focus_transfer_accounts(transfers, frame(spark, "players", []), SCOPE).collect()}
    assert [(y, r.amortisation_eur, r.book_value_disposed_eur) for y, r in sorted(got.items())] == [(2020, 26.0, 0.0), (2021, 26.0, 0.0), (2022, 0.0, 78.0)]


def test_a_loan_is_no_departure(spark):
    out, back = {"from_club_id": 1, "to_club_id": 9}, {"from_club_id": 9, "to_club_id": 1}
    transfers = frame(spark, "transfers", [
        {"player_id": 60, "transfer_date": D(2020, 7, 1), "transfer_season": "20/21", "transfer_fee": 100.0, **back},
        {"player_id": 60, "transfer_date": D(2021, 8, 1), "transfer_season": "21/22", "transfer_fee": 0.0, **out},
        {"player_id": 60, "transfer_date": D(2022, 6, 30), "transfer_season": "21/22", "transfer_fee": None, **back},
        {"player_id": 60, "transfer_date": D(2023, 8, 1), "transfer_season": "23/24", "transfer_fee": 70.0, **out},
        {"player_id": 61, "transfer_date": D(2021, 8, 1), "transfer_season": "21/22", "transfer_fee": 0.0, **out},
        {"player_id": 61, "transfer_date": D(2026, 8, 1), "transfer_season": "26/27", "transfer_fee": 0.0, **back},
    ])
    got = {r.season_start_year: r for r in accounting.focus_transfer_accounts(transfers, frame(spark, "players", []), SCOPE).collect()}
    assert {y: (r.amortisation_eur, r.departures, r.profit_on_disposal_eur) for y, r in got.items()} == {
        2020: (20.0, 0, 0.0), 2021: (20.0, 1, 0.0), 2022: (20.0, 0, 0.0), 2023: (0.0, 1, 30.0),
    }


def test_long_contracts_are_capped_only_since_the_rule(spark):
    players = frame(spark, "players", [
        {"player_id": 40, "name": "Old", "contract_expiration_date": D(2028, 6, 30)},
        {"player_id": 41, "name": "New", "contract_expiration_date": D(2031, 6, 30)},
    ])
    move = {"from_club_id": 9, "to_club_id": 1}
    transfers = frame(spark, "transfers", [
        {"player_id": 40, "transfer_date": D(2020, 7, 10), "transfer_season": "20/21", "transfer_fee": 80.0, **move},
        {"player_id": 41, "transfer_date": D(2023, 7, 10), "transfer_season": "23/24", "transfer_fee": 50.0, **move},
    ])
    got = {r.season_start_year: r.amortisation_eur for r in accounting.focus_transfer_accounts(transfers, players, SCOPE).collect()}
    assert got == {2020: 10.0, 2021: 10.0, 2022: 10.0, 2023: 20.0, 2024: 20.0, 2025: 20.0, 2026: 20.0, 2027: 20.0}
