"""Reference SQL for the tables, written for DuckDB over views named like the sources.

Each constant states in plain SQL what one job returns, for the default scope
(focus club 631, league 'GB1', peers 631, 11, 31, 281, 985, 148, seasons from
August). The tests run these statements on DuckDB and compare the results with
the Spark jobs. Ordering clauses are left out where only the rows matter.
"""

from __future__ import annotations

LEAGUE_IDS = """
league_ids AS (
    SELECT DISTINCT club_id FROM clubs
    WHERE domestic_competition_id = 'GB1' AND club_id IS NOT NULL
)"""

NEWEST_ORDER = (
    "date DESC NULLS LAST, market_value_in_eur DESC NULLS LAST, current_club_id ASC NULLS LAST, "
    "current_club_name ASC NULLS LAST, player_club_domestic_competition_id ASC NULLS LAST"
)

SEASON_YEAR = "CAST(CASE WHEN month(date) >= 8 THEN year(date) ELSE year(date) - 1 END AS INTEGER)"

PEERS = "(631, 11, 31, 281, 985, 148)"


def parsed_season(col: str, bare_year: bool = True) -> str:
    """SQL expression parsing a transfer season label to its start year."""
    bare = f"WHEN regexp_matches({col}, '^[0-9]{{4}}$') THEN CAST({col} AS INTEGER) " if bare_year else ""
    return (
        f"CAST(CASE "
        f"WHEN regexp_matches({col}, '^[0-9]{{2}}/[0-9]{{2}}$') THEN "
        f"CASE WHEN CAST(substr({col}, 1, 2) AS INTEGER) >= 50 THEN 1900 ELSE 2000 END + CAST(substr({col}, 1, 2) AS INTEGER) "
        f"WHEN regexp_matches({col}, '^[0-9]{{4}}/[0-9]{{2}}$') THEN CAST(substr({col}, 1, 4) AS INTEGER) "
        f"WHEN regexp_matches({col}, '^[0-9]{{4}}/[0-9]{{4}}$') THEN CAST(substr({col}, 1, 4) AS INTEGER) "
        f"{bare}ELSE NULL END AS INTEGER)"
    )


DIM_CLUBS = """
SELECT club_id, name AS club_name, domestic_competition_id, squad_size, average_age, foreigners_number,
       foreigners_percentage, national_team_players, stadium_name, stadium_seats, net_transfer_record,
       coach_name, last_season,
       CAST(CASE WHEN club_id = 631 THEN 1 ELSE 0 END AS INTEGER) AS is_focus,
       CAST(CASE WHEN club_id IN (631, 11, 31, 281, 985, 148) THEN 1 ELSE 0 END AS INTEGER) AS is_peer
FROM clubs
WHERE domestic_competition_id = 'GB1'
ORDER BY club_name NULLS FIRST
"""

DIM_COMPETITIONS = """
SELECT competition_id, name AS competition_name, sub_type, type, country_name, confederation
FROM competitions
"""

LATEST_VALUATION = f"""
latest AS (
    SELECT * FROM (
        SELECT v.*, row_number() OVER (PARTITION BY player_id ORDER BY {NEWEST_ORDER}) AS rn
        FROM player_valuations v
    ) WHERE rn = 1
)"""

FACT_PLAYER_VALUATIONS = f"""
WITH {LATEST_VALUATION}
SELECT l.player_id, p.name AS player_name, l.date AS valuation_date, l.market_value_in_eur,
       l.current_club_name, l.current_club_id, l.player_club_domestic_competition_id,
       CAST(CASE WHEN l.current_club_id = 631 THEN 1 ELSE 0 END AS INTEGER) AS is_focus_player,
       CAST(CASE WHEN l.current_club_id IN {PEERS} THEN 1 ELSE 0 END AS INTEGER) AS is_peer_player
FROM latest l LEFT JOIN players p ON p.player_id = l.player_id
"""

DIM_PLAYERS = f"""
WITH {LEAGUE_IDS}
SELECT player_id, name AS player_name, first_name, last_name, date_of_birth, country_of_birth,
       country_of_citizenship, position, sub_position, foot, height_in_cm, contract_expiration_date,
       current_club_id, current_club_name, current_club_domestic_competition_id,
       market_value_in_eur AS current_market_value_eur, highest_market_value_in_eur, last_season,
       CAST(CASE WHEN current_club_id = 631 THEN 1 ELSE 0 END AS INTEGER) AS is_focus_player,
       CAST(CASE WHEN current_club_id IN {PEERS} THEN 1 ELSE 0 END AS INTEGER) AS is_peer_player
FROM players
WHERE current_club_domestic_competition_id = 'GB1' OR current_club_id IN (SELECT club_id FROM league_ids)
"""

TRANSFER_COLUMNS = """player_id, player_name, transfer_date, transfer_season, from_club_id, from_club_name,
       to_club_id, to_club_name, transfer_fee, market_value_in_eur AS player_market_value_at_transfer"""

FACT_TRANSFERS_LEAGUE = f"""
WITH {LEAGUE_IDS}
SELECT {TRANSFER_COLUMNS},
       CAST(CASE WHEN to_club_id = 631 THEN 1 ELSE 0 END AS INTEGER) AS focus_signing,
       CAST(CASE WHEN from_club_id = 631 THEN 1 ELSE 0 END AS INTEGER) AS focus_departure,
       CAST(CASE WHEN to_club_id IN {PEERS} THEN 1 ELSE 0 END AS INTEGER) AS peer_signing,
       CAST(CASE WHEN from_club_id IN {PEERS} THEN 1 ELSE 0 END AS INTEGER) AS peer_departure,
       CASE WHEN to_club_id = 631 THEN coalesce(transfer_fee, 0.0)
            WHEN from_club_id = 631 THEN 0.0 - coalesce(transfer_fee, 0.0) END AS focus_net_fee
FROM transfers
WHERE to_club_id IN (SELECT club_id FROM league_ids) OR from_club_id IN (SELECT club_id FROM league_ids)
"""

FACT_TRANSFERS_FOCUS = f"""
SELECT {TRANSFER_COLUMNS},
       CASE WHEN to_club_id = 631 THEN 'IN' ELSE 'OUT' END AS transfer_direction,
       CASE WHEN to_club_id = 631 THEN coalesce(transfer_fee, 0.0) ELSE 0.0 - coalesce(transfer_fee, 0.0) END AS net_fee_eur
FROM transfers
WHERE to_club_id = 631 OR from_club_id = 631
"""

LEAGUE_SNAPSHOTS = f"""
{LEAGUE_IDS},
snapshots AS (
    SELECT * FROM (
        SELECT v.*, {SEASON_YEAR} AS season_start_year,
               row_number() OVER (PARTITION BY player_id, {SEASON_YEAR} ORDER BY {NEWEST_ORDER}) AS rn
        FROM player_valuations v
        WHERE current_club_id IN (SELECT club_id FROM league_ids)
    ) WHERE rn = 1
)"""

SQUAD_ROLLUP = f"""
{LEAGUE_SNAPSHOTS},
rollup AS (
    SELECT current_club_id AS club_id, season_start_year, count(player_id) AS player_count,
           sum(market_value_in_eur) AS total_squad_value_eur, avg(market_value_in_eur) AS avg_player_value_eur,
           max(market_value_in_eur) AS max_player_value_eur
    FROM snapshots GROUP BY current_club_id, season_start_year
),
squads AS (
    SELECT r.club_id, c.club_name, r.season_start_year,
           CAST(r.season_start_year AS VARCHAR) || '/' || CAST(r.season_start_year + 1 AS VARCHAR) AS season_label,
           r.player_count, r.total_squad_value_eur, r.avg_player_value_eur, r.max_player_value_eur,
           CAST(CASE WHEN r.club_id = 631 THEN 1 ELSE 0 END AS INTEGER) AS is_focus,
           CAST(CASE WHEN r.club_id IN {PEERS} THEN 1 ELSE 0 END AS INTEGER) AS is_peer
    FROM rollup r
    JOIN (SELECT club_id, min(name) AS club_name FROM clubs WHERE domestic_competition_id = 'GB1' GROUP BY club_id) c
      ON c.club_id = r.club_id
)"""

FACT_SQUAD_VALUATIONS = f"""
WITH {SQUAD_ROLLUP}
SELECT * FROM squads
"""

PLAYER_SEASON_SNAPSHOTS = f"""
WITH {LEAGUE_SNAPSHOTS}
SELECT player_id, season_start_year, current_club_id AS club_id, date AS valuation_date, market_value_in_eur
FROM snapshots
"""

FOCUS_SQUADS = f"""
focus_snapshots AS (
    SELECT * FROM (
        SELECT v.*, {SEASON_YEAR} AS season_start_year,
               row_number() OVER (PARTITION BY player_id, {SEASON_YEAR} ORDER BY {NEWEST_ORDER}) AS rn
        FROM player_valuations v WHERE current_club_id = 631
    ) WHERE rn = 1
),
focus_squads AS (
    SELECT season_start_year,
           CAST(season_start_year AS VARCHAR) || '/' || CAST(season_start_year + 1 AS VARCHAR) AS season_label,
           sum(market_value_in_eur) AS total_squad_value_eur, avg(market_value_in_eur) AS avg_player_value_eur,
           max(market_value_in_eur) AS max_player_value_eur, count(player_id) AS squad_size_valued
    FROM focus_snapshots GROUP BY season_start_year
)"""

FOCUS_SQUAD_BY_SEASON = f"""
WITH {FOCUS_SQUADS}
SELECT * FROM focus_squads
"""

FOCUS_FLOWS = """
flows AS (
    SELECT transfer_season,
           sum(CASE WHEN to_club_id = 631 THEN coalesce(transfer_fee, 0.0) ELSE 0.0 END) AS total_spend_eur,
           sum(CASE WHEN from_club_id = 631 THEN coalesce(transfer_fee, 0.0) ELSE 0.0 END) AS total_income_eur,
           count(*) FILTER (WHERE to_club_id = 631) AS signings,
           count(*) FILTER (WHERE from_club_id = 631) AS departures
    FROM transfers WHERE to_club_id = 631 OR from_club_id = 631
    GROUP BY transfer_season
)"""

KPI_FOCUS_FINANCES = f"""
WITH {FOCUS_SQUADS}, {FOCUS_FLOWS}
SELECT f.transfer_season, f.total_spend_eur, f.total_income_eur, f.total_spend_eur - f.total_income_eur AS net_spend_eur,
       f.signings, f.departures, s.total_squad_value_eur, s.avg_player_value_eur, s.max_player_value_eur,
       s.squad_size_valued
FROM flows f
LEFT JOIN focus_squads s
  ON f.transfer_season = s.season_label OR substr(f.transfer_season, 1, 4) = CAST(s.season_start_year AS VARCHAR)
"""

KPI_FOCUS_FINANCES_NORMALIZED = f"""
WITH {FOCUS_SQUADS}, {FOCUS_FLOWS}
SELECT f.transfer_season, f.total_spend_eur, f.total_income_eur, f.total_spend_eur - f.total_income_eur AS net_spend_eur,
       f.signings, f.departures, s.total_squad_value_eur, s.avg_player_value_eur, s.max_player_value_eur,
       s.squad_size_valued, {parsed_season('f.transfer_season')} AS season_start_year
FROM flows f
LEFT JOIN focus_squads s ON {parsed_season('f.transfer_season')} = s.season_start_year
"""

BUYER_FLOWS = f"""
league_moves AS (
    SELECT t.*, to_club_id IN (SELECT club_id FROM league_ids) AS buyer_in_league,
           from_club_id IN (SELECT club_id FROM league_ids) AS seller_in_league
    FROM transfers t
),
club_flows AS (
    SELECT to_club_id AS club_id, transfer_season,
           sum(CASE WHEN buyer_in_league THEN coalesce(transfer_fee, 0.0) ELSE 0.0 END) AS spend_eur,
           sum(CASE WHEN seller_in_league THEN coalesce(transfer_fee, 0.0) ELSE 0.0 END) AS income_eur
    FROM league_moves WHERE coalesce(buyer_in_league, FALSE) OR coalesce(seller_in_league, FALSE)
    GROUP BY to_club_id, transfer_season
)"""

LEDGER_FLOWS = """
legs AS (
    SELECT to_club_id AS club_id, transfer_season, coalesce(transfer_fee, 0.0) AS spend, 0.0 AS income FROM transfers
    UNION ALL
    SELECT from_club_id AS club_id, transfer_season, 0.0 AS spend, coalesce(transfer_fee, 0.0) AS income FROM transfers
),
club_flows AS (
    SELECT club_id, transfer_season, sum(spend) AS spend_eur, sum(income) AS income_eur
    FROM legs WHERE club_id IN (SELECT club_id FROM league_ids)
    GROUP BY club_id, transfer_season
)"""

COHORTS = f"""
cohort_rows AS (
    SELECT 'league' AS group_label, * FROM club_seasons
    UNION ALL
    SELECT 'peer' AS group_label, * FROM club_seasons WHERE club_id IN {PEERS}
)
SELECT transfer_season, group_label, avg(spend_eur) AS avg_spend_eur, avg(income_eur) AS avg_income_eur,
       avg(spend_eur - income_eur) AS avg_net_spend_eur, avg(squad_value_eur) AS avg_squad_value_eur,
       sum(spend_eur) AS total_spend_eur, count(DISTINCT club_id) AS club_count
FROM cohort_rows GROUP BY transfer_season, group_label
"""

KPI_LEAGUE_AVERAGES = f"""
WITH {SQUAD_ROLLUP}, {BUYER_FLOWS},
club_seasons AS (
    SELECT f.club_id, f.transfer_season, f.spend_eur, f.income_eur, s.total_squad_value_eur AS squad_value_eur
    FROM club_flows f LEFT JOIN squads s ON s.club_id = f.club_id AND s.season_label = f.transfer_season
),
{COHORTS}"""

KPI_LEAGUE_AVERAGES_LEDGER = f"""
WITH {SQUAD_ROLLUP}, {LEDGER_FLOWS},
club_seasons AS (
    SELECT f.club_id, f.transfer_season, f.spend_eur, f.income_eur, s.total_squad_value_eur AS squad_value_eur
    FROM club_flows f LEFT JOIN squads s ON s.club_id = f.club_id AND s.season_label = f.transfer_season
),
{COHORTS}"""

KPI_LEAGUE_AVERAGES_NORMALIZED = f"""
WITH {SQUAD_ROLLUP}, {BUYER_FLOWS},
club_seasons AS (
    SELECT f.club_id, f.transfer_season, f.spend_eur, f.income_eur, s.total_squad_value_eur AS squad_value_eur
    FROM club_flows f
    LEFT JOIN squads s ON s.club_id = f.club_id AND s.season_start_year = {parsed_season('f.transfer_season')}
),
{COHORTS}"""

CLUB_SEASON_FLOWS_BUYER = f"""
WITH {LEAGUE_IDS}, {BUYER_FLOWS}
SELECT club_id, transfer_season, spend_eur, income_eur, spend_eur - income_eur AS net_spend_eur FROM club_flows
"""

LEDGER = """
ledger AS (
    SELECT club_id, transfer_season, sum(spend) AS spend_eur, sum(income) AS income_eur,
           sum(spend) - sum(income) AS net_spend_eur, CAST(sum(is_buy) AS BIGINT) AS signings,
           CAST(sum(is_sell) AS BIGINT) AS departures
    FROM (
        SELECT to_club_id AS club_id, transfer_season, coalesce(transfer_fee, 0.0) AS spend, 0.0 AS income,
               1 AS is_buy, 0 AS is_sell FROM transfers
        UNION ALL
        SELECT from_club_id, transfer_season, 0.0, coalesce(transfer_fee, 0.0), 0, 1 FROM transfers
    ) WHERE club_id IS NOT NULL
    GROUP BY club_id, transfer_season
)"""

CLUB_SEASON_LEDGER = f"""
WITH {LEDGER}
SELECT * FROM ledger
"""

SEASON_LABEL_PARSE = f"""
SELECT transfer_season, {parsed_season('transfer_season')} AS season_start_year, count(*) AS rows,
       coalesce(regexp_matches(substr(transfer_season, 1, 4), '^[0-9]{{4}}$'), FALSE) AS literal_match
FROM transfers GROUP BY transfer_season
"""


def _check(name: str, violations_sql: str) -> str:
    return f"SELECT '{name}' AS check, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM ({violations_sql})"


CHECK_LATEST_VALUATION_UNIQUE = "WITH fpv AS (" + FACT_PLAYER_VALUATIONS + ")\n" + _check(
    "latest_valuation_unique", "SELECT coalesce(sum(n - 1), 0) AS v FROM (SELECT count(*) AS n FROM fpv GROUP BY player_id)"
)

CHECK_RECENT_FOCUS_SQUAD = f"WITH {SQUAD_ROLLUP}\n" + _check(
    "recent_focus_squad",
    "SELECT CASE WHEN count(*) FILTER (WHERE club_id = 631 AND season_start_year >= 2020) > 0 THEN 0 ELSE 1 END AS v FROM squads",
)

CHECK_LEAGUE_FEES_NON_NEGATIVE = "WITH ftl AS (" + FACT_TRANSFERS_LEAGUE + ")\n" + _check(
    "league_fees_non_negative", "SELECT count(*) FILTER (WHERE transfer_fee < 0) AS v FROM ftl"
)

CHECK_DIM_CLUBS_LEAGUE_ONLY = "WITH dc AS (" + DIM_CLUBS + ")\n" + _check(
    "league_clubs_only", "SELECT count(*) FILTER (WHERE domestic_competition_id IS DISTINCT FROM 'GB1') AS v FROM dc"
)

CHECK_CLUB_IDS_UNIQUE = "WITH dc AS (" + DIM_CLUBS + ")\n" + _check(
    "club_ids_unique", "SELECT coalesce(sum(n - 1), 0) AS v FROM (SELECT count(*) AS n FROM dc GROUP BY club_id)"
)

MEASURE_NET_SPEND = "WITH ftf AS (" + FACT_TRANSFERS_FOCUS + """)
SELECT transfer_season, sum(net_fee_eur) AS net_spend_eur FROM ftf GROUP BY transfer_season
"""

MEASURE_SQUAD_VALUE = f"""
WITH {SQUAD_ROLLUP}
SELECT season_start_year, sum(total_squad_value_eur) AS squad_value_eur FROM squads GROUP BY season_start_year
"""

MEASURE_LEAGUE_AVG_SPEND = "WITH kla AS (" + KPI_LEAGUE_AVERAGES + """)
SELECT group_label, avg(avg_spend_eur) AS league_avg_spend_eur FROM kla GROUP BY group_label
"""


def _vs_peers(figure: str, focus_name: str, peer_name: str) -> str:
    return f"""
WITH {SQUAD_ROLLUP}
SELECT season_start_year, focus AS {focus_name}, peer AS {peer_name},
       CASE WHEN peer <> 0 THEN 100.0 * (focus - peer) / peer END AS gap_pct
FROM (
    SELECT season_start_year, max(CASE WHEN club_id = 631 THEN {figure} END) AS focus,
           avg(CASE WHEN is_peer = 1 THEN {figure} END) AS peer, count(*) FILTER (WHERE is_peer = 1) AS peer_rows
    FROM squads WHERE season_start_year IS NOT NULL GROUP BY season_start_year
) WHERE peer_rows > 0
"""


SQUAD_VALUE_VS_PEERS = _vs_peers("total_squad_value_eur", "focus_squad_value_eur", "peer_avg_squad_value_eur")
PLAYER_VALUE_VS_PEERS = _vs_peers("avg_player_value_eur", "focus_avg_player_value_eur", "peer_avg_player_value_eur")

TOP_VALUED_PLAYERS = "WITH dp AS (" + DIM_PLAYERS + """)
SELECT CAST(row_number() OVER (ORDER BY current_market_value_eur DESC, player_id) AS INTEGER) AS value_rank,
       player_id, player_name, current_market_value_eur
FROM dp WHERE current_club_id = 631 AND current_market_value_eur IS NOT NULL
ORDER BY current_market_value_eur DESC, player_id LIMIT 10
"""

INCOME_TREND = "WITH kff AS (" + KPI_FOCUS_FINANCES + f"""),
rows_ AS (SELECT transfer_season, {parsed_season('transfer_season')} AS season_start_year, total_income_eur FROM kff),
fit AS (
    SELECT regr_slope(total_income_eur, season_start_year) AS b, regr_intercept(total_income_eur, season_start_year) AS a,
           count(DISTINCT season_start_year) AS years
    FROM rows_
)
SELECT transfer_season, season_start_year, total_income_eur,
       CASE WHEN years >= 2 AND season_start_year IS NOT NULL THEN a + b * season_start_year END AS trend_income_eur
FROM rows_, fit
"""

INCOME_SHARE = "WITH kff AS (" + KPI_FOCUS_FINANCES + """)
SELECT transfer_season, total_income_eur, total_spend_eur, net_spend_eur,
       CASE WHEN total_income_eur + total_spend_eur <> 0
            THEN 100.0 * total_income_eur / (total_income_eur + total_spend_eur) END AS income_share_pct
FROM kff
"""

SPEND_VS_PEERS = "WITH ftl AS (" + FACT_TRANSFERS_LEAGUE + f"""),
per_peer AS (
    SELECT to_club_id, sum(coalesce(transfer_fee, 0.0)) AS spend FROM ftl WHERE to_club_id IN {PEERS} GROUP BY to_club_id
),
s AS (SELECT max(CASE WHEN to_club_id = 631 THEN spend END) AS f, avg(spend) AS m FROM per_peer)
SELECT f AS focus_spend_eur, m AS peer_avg_spend_eur, CASE WHEN m <> 0 THEN 100.0 * (f - m) / m END AS gap_pct FROM s
"""

SQUAD_COSTS = "dp AS (" + DIM_PLAYERS + "), ftf AS (" + FACT_TRANSFERS_FOCUS + """),
costs AS (
    SELECT player_id, transfer_fee AS cost_eur FROM (
        SELECT player_id, transfer_fee,
               row_number() OVER (PARTITION BY player_id ORDER BY transfer_date DESC NULLS LAST, transfer_fee DESC) AS rn
        FROM ftf WHERE transfer_direction = 'IN' AND transfer_fee > 0
    ) WHERE rn = 1
),
squad AS (
    SELECT d.player_id, d.player_name, c.cost_eur, d.current_market_value_eur AS current_value_eur
    FROM dp d JOIN costs c ON c.player_id = d.player_id WHERE d.current_club_id = 631
)"""

UNREALISED_VALUE_GAP = f"""
WITH {SQUAD_COSTS}
SELECT player_id, player_name, cost_eur, current_value_eur, current_value_eur - cost_eur AS value_gap_eur FROM squad
"""

PLAYER_DEVALUATION = f"""
WITH {SQUAD_COSTS},
changes AS (
    SELECT *, 100.0 * (current_value_eur - cost_eur) / cost_eur AS change_pct FROM squad WHERE current_value_eur IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY change_pct, player_id) AS INTEGER) AS devaluation_rank,
       player_id, player_name, cost_eur, current_value_eur, change_pct
FROM changes ORDER BY change_pct, player_id LIMIT 10
"""

SIGNING_ROI = f"""
WITH {SQUAD_COSTS}
SELECT CAST(row_number() OVER (ORDER BY cost_eur DESC, player_id) AS INTEGER) AS cost_rank,
       player_id, player_name, cost_eur, current_value_eur,
       100.0 * (current_value_eur - cost_eur) / cost_eur AS roi_pct
FROM squad ORDER BY cost_eur DESC, player_id LIMIT 10
"""

PRICE_VS_VALUE = "WITH ftf AS (" + FACT_TRANSFERS_FOCUS + """)
SELECT player_id, player_name, transfer_date, transfer_fee, player_market_value_at_transfer AS value_at_transfer,
       transfer_fee - player_market_value_at_transfer AS overpayment_eur,
       CAST(CASE WHEN transfer_fee - player_market_value_at_transfer > 0 THEN 1
                 WHEN transfer_fee - player_market_value_at_transfer <= 0 THEN 0 END AS INTEGER) AS overpaid
FROM ftf WHERE transfer_direction = 'IN' AND transfer_fee > 0
"""

AVERAGE_OVERPAYMENT = "WITH pvv AS (" + PRICE_VS_VALUE + """)
SELECT count(*) AS signings, avg(overpayment_eur) AS avg_overpayment_eur FROM pvv WHERE overpayment_eur IS NOT NULL
"""

FEE_VALUE_CORRELATION = "WITH pvv AS (" + PRICE_VS_VALUE + """),
s AS (
    SELECT count(*) AS n, covar_samp(transfer_fee, value_at_transfer) AS c, var_samp(transfer_fee) AS vf,
           var_samp(value_at_transfer) AS vv, avg(transfer_fee) AS mf, avg(value_at_transfer) AS mv
    FROM pvv WHERE value_at_transfer IS NOT NULL
)
SELECT n, CASE WHEN n >= 2 AND vf > 0 AND vv > 0 THEN c / sqrt(vf) / sqrt(vv) END AS pearson_r,
       CASE WHEN n >= 2 AND vf > 0 THEN c / vf END AS slope,
       CASE WHEN n >= 2 AND vf > 0 THEN mv - (c / vf) * mf END AS intercept
FROM s
"""

RECENT_SQUAD_PREVIEW = f"""
WITH {SQUAD_ROLLUP}
SELECT season_label, player_count, total_squad_value_eur FROM squads
WHERE club_id = 631 AND season_start_year >= 2020 ORDER BY season_start_year DESC LIMIT 5
"""

ORPHAN_VALUATIONS = """
SELECT player_id, count(*) AS valuation_rows, min(date) AS first_date, max(date) AS last_date
FROM player_valuations WHERE player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)
GROUP BY player_id
"""

ORPHAN_TRANSFER_CLUBS = """
WITH refs AS (
    SELECT from_club_id AS club_id, 'from' AS role, coalesce(transfer_fee, 0.0) AS fee, from_club_name AS name FROM transfers
    UNION ALL
    SELECT to_club_id, 'to', coalesce(transfer_fee, 0.0), to_club_name FROM transfers
)
SELECT club_id, role, count(*) AS rows, sum(fee) AS fee_total, min(name) AS club_name
FROM refs WHERE club_id IS NULL OR club_id NOT IN (SELECT club_id FROM clubs WHERE club_id IS NOT NULL)
GROUP BY club_id, role
"""

DUPLICATE_SOURCE_ROWS = """
SELECT 'player_valuations' AS table_name, (SELECT count(*) FROM player_valuations) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM player_valuations)) AS distinct_rows,
       (SELECT count(*) FROM player_valuations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM player_valuations)) AS surplus
UNION ALL
SELECT 'transfers', (SELECT count(*) FROM transfers), (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers)),
       (SELECT count(*) FROM transfers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers))
UNION ALL
SELECT 'club_games', (SELECT count(*) FROM club_games), (SELECT count(*) FROM (SELECT DISTINCT * FROM club_games)),
       (SELECT count(*) FROM club_games) - (SELECT count(*) FROM (SELECT DISTINCT * FROM club_games))
"""

SAME_DAY_VALUATION_TIES = """
SELECT player_id, date, count(*) AS rows, count(DISTINCT market_value_in_eur) AS distinct_values,
       min(market_value_in_eur) AS min_value, max(market_value_in_eur) AS max_value
FROM player_valuations WHERE date IS NOT NULL
GROUP BY player_id, date
HAVING count(DISTINCT coalesce(CAST(market_value_in_eur AS VARCHAR), '<null>')) > 1
    OR count(DISTINCT coalesce(CAST(current_club_id AS VARCHAR), '<null>')) > 1
"""

PLAYER_VALUE_DISAGREEMENT = "WITH dp AS (" + DIM_PLAYERS + "), fpv AS (" + FACT_PLAYER_VALUATIONS + """)
SELECT * FROM (
    SELECT d.player_id, d.player_name, d.current_market_value_eur, f.market_value_in_eur AS latest_value_eur,
           d.current_club_id, f.current_club_id AS latest_club_id, f.valuation_date AS latest_valuation_date,
           d.current_market_value_eur IS DISTINCT FROM f.market_value_in_eur AS value_differs,
           d.current_club_id IS DISTINCT FROM f.current_club_id AS club_differs
    FROM dp d JOIN fpv f ON f.player_id = d.player_id
) WHERE value_differs OR club_differs
"""

FOCUS_TRANSFERS_WITH_LATEST_VALUE = "WITH ftf AS (" + FACT_TRANSFERS_FOCUS + "), " + LATEST_VALUATION.strip() + """
SELECT t.player_id, t.transfer_date, t.transfer_direction, t.net_fee_eur, l.market_value_in_eur AS latest_value_eur,
       l.date AS latest_valuation_date, l.current_club_id AS latest_club_id
FROM ftf t LEFT JOIN latest l ON l.player_id = t.player_id
"""

LEAGUE_TRANSFERS_STAR_VIEW = "WITH ftl AS (" + FACT_TRANSFERS_LEAGUE + "), dc AS (" + DIM_CLUBS + """)
SELECT t.player_id, t.transfer_date, t.transfer_season, t.from_club_id, t.to_club_id, t.transfer_fee,
       s.club_name AS seller_club_name, s.is_peer AS seller_is_peer, b.club_name AS buyer_club_name, b.is_peer AS buyer_is_peer
FROM ftl t LEFT JOIN dc s ON s.club_id = t.from_club_id LEFT JOIN dc b ON b.club_id = t.to_club_id
"""

CURRENT_SQUAD_VALUES = "WITH dc AS (" + DIM_CLUBS + "), dp AS (" + DIM_PLAYERS + """)
SELECT c.club_id, c.club_name, count(p.player_id) AS player_count, sum(p.current_market_value_eur) AS squad_value_eur,
       avg(p.current_market_value_eur) AS avg_value_eur, max(p.current_market_value_eur) AS max_value_eur
FROM dc c LEFT JOIN dp p ON p.current_club_id = c.club_id
GROUP BY c.club_id, c.club_name
"""

CLUB_SQUAD_VALUE_RANKING = f"""
WITH {SQUAD_ROLLUP}
SELECT season_start_year, club_id, club_name, total_squad_value_eur,
       CAST(rank() OVER (PARTITION BY season_start_year ORDER BY total_squad_value_eur DESC NULLS LAST) AS INTEGER) AS rank_in_season,
       is_focus, is_peer
FROM squads WHERE season_start_year IS NOT NULL
"""

CLUB_NET_SPEND_RANKING = f"""
WITH {LEAGUE_IDS}, {LEDGER}
SELECT transfer_season, club_id, net_spend_eur,
       CAST(rank() OVER (PARTITION BY transfer_season ORDER BY net_spend_eur DESC NULLS LAST) AS INTEGER) AS rank_in_season
FROM ledger WHERE club_id IN (SELECT club_id FROM league_ids)
"""

KPI_MISSING_SEASONS = f"""
WITH {FOCUS_SQUADS}
SELECT season_start_year, season_label, total_squad_value_eur, squad_size_valued
FROM focus_squads
WHERE season_start_year IS NOT NULL
  AND season_start_year NOT IN (
      SELECT {parsed_season('transfer_season')} FROM transfers
      WHERE (to_club_id = 631 OR from_club_id = 631) AND {parsed_season('transfer_season')} IS NOT NULL
  )
"""

PEER_CLUB_SEASON_COMPARISON = f"""
WITH {SQUAD_ROLLUP}, {LEDGER},
flows AS (
    SELECT club_id, {parsed_season('transfer_season')} AS season_start_year,
           sum(spend_eur) AS spend_eur, sum(income_eur) AS income_eur
    FROM ledger WHERE club_id IN {PEERS} GROUP BY 1, 2
)
SELECT s.club_id, s.season_start_year, s.total_squad_value_eur, coalesce(f.spend_eur, 0.0) AS spend_eur,
       coalesce(f.income_eur, 0.0) AS income_eur, coalesce(f.spend_eur, 0.0) - coalesce(f.income_eur, 0.0) AS net_spend_eur
FROM squads s LEFT JOIN flows f ON f.club_id = s.club_id AND f.season_start_year = s.season_start_year
WHERE s.is_peer = 1 AND s.season_start_year IS NOT NULL
"""

NET_SPEND_VS_COHORTS = "WITH kff AS (" + KPI_FOCUS_FINANCES + "), kla AS (" + KPI_LEAGUE_AVERAGES + """)
SELECT k.transfer_season, k.net_spend_eur AS focus_net_spend_eur, l.avg_net_spend_eur AS league_avg_net_spend_eur,
       p.avg_net_spend_eur AS peer_avg_net_spend_eur,
       CASE WHEN p.avg_net_spend_eur <> 0 THEN 100.0 * (k.net_spend_eur - p.avg_net_spend_eur) / p.avg_net_spend_eur END
           AS gap_to_peers_pct
FROM kff k
LEFT JOIN kla l ON l.transfer_season = k.transfer_season AND l.group_label = 'league'
LEFT JOIN kla p ON p.transfer_season = k.transfer_season AND p.group_label = 'peer'
"""

DASHBOARD_HEADLINE_FIGURES = f"""
WITH sv AS ({SQUAD_VALUE_VS_PEERS}), sp AS ({SPEND_VS_PEERS}), ug AS ({UNREALISED_VALUE_GAP}),
ao AS ({AVERAGE_OVERPAYMENT}), ish AS ({INCOME_SHARE}),
latest AS (
    SELECT season_start_year, focus_squad_value_eur, gap_pct FROM sv WHERE focus_squad_value_eur IS NOT NULL
    ORDER BY season_start_year DESC LIMIT 1
),
share AS (
    SELECT income_share_pct FROM ish WHERE {parsed_season('transfer_season')} IS NOT NULL
    ORDER BY {parsed_season('transfer_season')} DESC, transfer_season DESC LIMIT 1
)
SELECT (SELECT season_start_year FROM latest) AS latest_season_year,
       (SELECT focus_squad_value_eur FROM latest) AS focus_squad_value_eur,
       (SELECT gap_pct FROM latest) AS squad_value_gap_pct,
       (SELECT gap_pct FROM sp) AS spend_gap_pct,
       (SELECT sum(value_gap_eur) FROM ug) AS unrealised_value_gap_eur,
       (SELECT avg_overpayment_eur FROM ao) AS avg_overpayment_eur,
       (SELECT income_share_pct FROM share) AS income_share_pct
"""

CHECK_PEERS_PRESENT = "WITH dc AS (" + DIM_CLUBS + f"""),
missing AS (
    SELECT DISTINCT p.club_id FROM (SELECT unnest([631, 11, 31, 281, 985, 148]) AS club_id) p
    WHERE p.club_id NOT IN (SELECT club_id FROM dc WHERE is_peer = 1 AND club_id IS NOT NULL)
)
SELECT 'peers_present' AS check, CAST(count(*) AS BIGINT) AS violations, count(*) = 0 AS passed,
       coalesce(list(CAST(club_id AS BIGINT) ORDER BY club_id), []) AS missing_ids
FROM missing
"""

CHECK_PEERS_PRESENT_ROW = """SELECT "check", violations, passed FROM (""" + CHECK_PEERS_PRESENT + ")"

VALIDATE_OUTPUTS = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})"
    for q in (
        CHECK_LATEST_VALUATION_UNIQUE,
        CHECK_RECENT_FOCUS_SQUAD,
        CHECK_LEAGUE_FEES_NON_NEGATIVE,
        CHECK_DIM_CLUBS_LEAGUE_ONLY,
        CHECK_PEERS_PRESENT_ROW,
        CHECK_CLUB_IDS_UNIQUE,
    )
)

SOURCE_NAMES = ("competitions", "clubs", "players", "player_valuations", "transfers", "games", "club_games")

LOAD_SOURCES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SOURCE_NAMES
)

REGISTER_RAW_VIEWS = "\nUNION ALL\n".join(
    f"SELECT 'raw_{name}' AS view_name, '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SOURCE_NAMES
)

# Built tables with their column counts, in publishing order.
DASHBOARD_OUTPUTS = (
    ("dim_clubs", DIM_CLUBS, 15),
    ("dim_competitions", DIM_COMPETITIONS, 6),
    ("fact_player_valuations", FACT_PLAYER_VALUATIONS, 9),
    ("dim_players", DIM_PLAYERS, 20),
    ("fact_transfers_league", FACT_TRANSFERS_LEAGUE, 15),
    ("fact_transfers_focus", FACT_TRANSFERS_FOCUS, 12),
    ("fact_squad_valuations", FACT_SQUAD_VALUATIONS, 10),
    ("kpi_focus_finances", KPI_FOCUS_FINANCES, 10),
    ("kpi_league_averages", KPI_LEAGUE_AVERAGES, 8),
)

DASHBOARD_BUILD = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count, CAST({cols} AS INTEGER) AS column_count"
    for name, sql, cols in DASHBOARD_OUTPUTS
)

TABLE_STATS = "\nUNION ALL\n".join(
    [
        f"SELECT '{name}' AS table_name, 'input' AS kind, (SELECT count(*) FROM {name}) AS row_count, "
        f"CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{name}') AS INTEGER) AS column_count"
        for name in SOURCE_NAMES
    ]
    + [
        f"SELECT '{name}' AS table_name, 'output' AS kind, (SELECT count(*) FROM ({sql})) AS row_count, "
        f"CAST({cols} AS INTEGER) AS column_count"
        for name, sql, cols in DASHBOARD_OUTPUTS
    ]
)

LATEST_VALUATION_STREAM = "WITH fpv AS (" + FACT_PLAYER_VALUATIONS + """)
SELECT player_id, valuation_date, market_value_in_eur, current_club_id, current_club_name,
       player_club_domestic_competition_id
FROM fpv
"""

SQUAD_VALUE_STREAM = f"""
WITH {SQUAD_ROLLUP}
SELECT club_id, season_start_year, player_count, total_squad_value_eur, avg_player_value_eur, max_player_value_eur
FROM squads
"""

MATCH_PERFORMANCE_JOIN = f"""
WITH {LEAGUE_IDS}, {LEDGER},
sides AS (
    SELECT game_id, season, home_club_id AS club_id, home_club_goals AS gf, away_club_goals AS ga FROM games
    UNION ALL
    SELECT game_id, season, away_club_id, away_club_goals, home_club_goals FROM games
),
results AS (
    SELECT club_id, season AS season_start_year, count(*) AS matches,
           count(*) FILTER (WHERE gf > ga) AS wins, count(*) FILTER (WHERE gf = ga) AS draws,
           count(*) FILTER (WHERE gf < ga) AS losses, CAST(sum(gf) AS BIGINT) AS goals_for,
           CAST(sum(ga) AS BIGINT) AS goals_against,
           CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 WHEN gf < ga THEN 0 END) AS BIGINT) AS points
    FROM sides WHERE club_id IN (SELECT club_id FROM league_ids) GROUP BY 1, 2
),
flows AS (
    SELECT club_id, {parsed_season('transfer_season')} AS season_start_year, sum(spend_eur) AS spend_eur,
           sum(income_eur) AS income_eur, sum(signings) AS signings, sum(departures) AS departures
    FROM ledger WHERE {parsed_season('transfer_season')} IS NOT NULL GROUP BY 1, 2
),
recorded AS (
    SELECT s.club_id, g.season AS season_start_year, count(*) AS recorded_sides
    FROM (SELECT DISTINCT club_id, game_id FROM club_games WHERE club_id IS NOT NULL) s
    JOIN games g ON g.game_id = s.game_id GROUP BY 1, 2
),
names AS (SELECT club_id, min(name) AS club_name FROM clubs WHERE domestic_competition_id = 'GB1' GROUP BY club_id)
SELECT r.club_id, n.club_name, r.season_start_year,
       CAST(r.season_start_year AS VARCHAR) || '/' || CAST(r.season_start_year + 1 AS VARCHAR) AS season_label,
       r.matches, r.wins, r.draws, r.losses, r.goals_for, r.goals_against, r.goals_for - r.goals_against AS goal_difference,
       r.points, CAST(r.points AS DOUBLE) / r.matches AS points_per_match,
       coalesce(f.spend_eur, 0.0) AS spend_eur, coalesce(f.income_eur, 0.0) AS income_eur,
       coalesce(f.spend_eur, 0.0) - coalesce(f.income_eur, 0.0) AS net_spend_eur,
       CAST(coalesce(f.signings, 0) AS BIGINT) AS signings, CAST(coalesce(f.departures, 0) AS BIGINT) AS departures,
       CASE WHEN r.points > 0 THEN (coalesce(f.spend_eur, 0.0) - coalesce(f.income_eur, 0.0)) / r.points END
           AS net_spend_per_point_eur,
       CAST(coalesce(c.recorded_sides, 0) AS BIGINT) AS recorded_sides
FROM results r
JOIN names n ON n.club_id = r.club_id
LEFT JOIN flows f ON f.club_id = r.club_id AND f.season_start_year = r.season_start_year
LEFT JOIN recorded c ON c.club_id = r.club_id AND c.season_start_year = r.season_start_year
"""

FOCUS_CUMULATIVE_NET_SPEND = f"""
WITH {LEDGER},
per_club AS (
    SELECT club_id, {parsed_season('transfer_season')} AS season_start_year, sum(net_spend_eur) AS net
    FROM ledger WHERE club_id IN {PEERS} AND {parsed_season('transfer_season')} IS NOT NULL GROUP BY 1, 2
),
years AS (SELECT DISTINCT season_start_year FROM per_club),
firsts AS (SELECT club_id, min(season_start_year) AS first_year FROM per_club GROUP BY club_id),
running AS (
SELECT y.season_start_year,
       CAST(y.season_start_year AS VARCHAR) || '/' || CAST(y.season_start_year + 1 AS VARCHAR) AS season_label,
       coalesce((SELECT net FROM per_club p WHERE p.club_id = 631 AND p.season_start_year = y.season_start_year), 0.0)
           AS focus_net_spend_eur,
       CASE WHEN EXISTS (SELECT 1 FROM per_club p WHERE p.club_id = 631 AND p.season_start_year <= y.season_start_year)
            THEN (SELECT sum(net) FROM per_club p WHERE p.club_id = 631 AND p.season_start_year <= y.season_start_year) END
           AS focus_cumulative_net_spend_eur,
       (SELECT sum(net) FROM per_club p WHERE p.season_start_year <= y.season_start_year)
         / (SELECT count(*) FROM firsts f WHERE f.first_year <= y.season_start_year) AS peer_avg_cumulative_net_spend_eur
FROM years y
)
SELECT *, CASE WHEN peer_avg_cumulative_net_spend_eur <> 0
               THEN 100.0 * (focus_cumulative_net_spend_eur - peer_avg_cumulative_net_spend_eur)
                    / peer_avg_cumulative_net_spend_eur END AS gap_pct
FROM running
"""

SQUAD_VALUE_CHANGE = f"""
WITH {SQUAD_ROLLUP}
SELECT s.club_id, s.club_name, s.season_start_year, s.total_squad_value_eur,
       p.total_squad_value_eur AS previous_squad_value_eur,
       s.total_squad_value_eur - p.total_squad_value_eur AS change_eur,
       CASE WHEN p.total_squad_value_eur <> 0
            THEN 100.0 * (s.total_squad_value_eur - p.total_squad_value_eur) / p.total_squad_value_eur END AS change_pct,
       s.is_focus, s.is_peer
FROM squads s
LEFT JOIN squads p ON p.club_id = s.club_id AND p.season_start_year = s.season_start_year - 1
WHERE s.season_start_year IS NOT NULL
"""

# Reference SQL by job name.
REFERENCE_SQL = {
    "dim_clubs": DIM_CLUBS,
    "dim_competitions": DIM_COMPETITIONS,
    "fact_player_valuations": FACT_PLAYER_VALUATIONS,
    "dim_players": DIM_PLAYERS,
    "fact_transfers_league": FACT_TRANSFERS_LEAGUE,
    "fact_transfers_focus": FACT_TRANSFERS_FOCUS,
    "fact_squad_valuations": FACT_SQUAD_VALUATIONS,
    "player_season_snapshots": PLAYER_SEASON_SNAPSHOTS,
    "focus_squad_by_season": FOCUS_SQUAD_BY_SEASON,
    "kpi_focus_finances": KPI_FOCUS_FINANCES,
    "kpi_focus_finances_normalized": KPI_FOCUS_FINANCES_NORMALIZED,
    "kpi_league_averages": KPI_LEAGUE_AVERAGES,
    "kpi_league_averages_ledger": KPI_LEAGUE_AVERAGES_LEDGER,
    "kpi_league_averages_normalized": KPI_LEAGUE_AVERAGES_NORMALIZED,
    "club_season_flows_buyer": CLUB_SEASON_FLOWS_BUYER,
    "club_season_ledger": CLUB_SEASON_LEDGER,
    "season_label_parse": SEASON_LABEL_PARSE,
    "check_latest_valuation_unique": CHECK_LATEST_VALUATION_UNIQUE,
    "check_recent_focus_squad": CHECK_RECENT_FOCUS_SQUAD,
    "check_league_fees_non_negative": CHECK_LEAGUE_FEES_NON_NEGATIVE,
    "check_dim_clubs_league_only": CHECK_DIM_CLUBS_LEAGUE_ONLY,
    "check_club_ids_unique": CHECK_CLUB_IDS_UNIQUE,
    "measure_net_spend": MEASURE_NET_SPEND,
    "measure_squad_value": MEASURE_SQUAD_VALUE,
    "measure_league_avg_spend": MEASURE_LEAGUE_AVG_SPEND,
    "squad_value_vs_peers": SQUAD_VALUE_VS_PEERS,
    "player_value_vs_peers": PLAYER_VALUE_VS_PEERS,
    "top_valued_players": TOP_VALUED_PLAYERS,
    "income_trend": INCOME_TREND,
    "income_share": INCOME_SHARE,
    "spend_vs_peers": SPEND_VS_PEERS,
    "unrealised_value_gap": UNREALISED_VALUE_GAP,
    "price_vs_value": PRICE_VS_VALUE,
    "average_overpayment": AVERAGE_OVERPAYMENT,
    "player_devaluation": PLAYER_DEVALUATION,
    "signing_roi": SIGNING_ROI,
    "fee_value_correlation": FEE_VALUE_CORRELATION,
    "recent_squad_preview": RECENT_SQUAD_PREVIEW,
    "orphan_valuations": ORPHAN_VALUATIONS,
    "orphan_transfer_clubs": ORPHAN_TRANSFER_CLUBS,
    "duplicate_source_rows": DUPLICATE_SOURCE_ROWS,
    "same_day_valuation_ties": SAME_DAY_VALUATION_TIES,
    "player_value_disagreement": PLAYER_VALUE_DISAGREEMENT,
    "focus_transfers_with_latest_value": FOCUS_TRANSFERS_WITH_LATEST_VALUE,
    "league_transfers_star_view": LEAGUE_TRANSFERS_STAR_VIEW,
    "current_squad_values": CURRENT_SQUAD_VALUES,
    "club_squad_value_ranking": CLUB_SQUAD_VALUE_RANKING,
    "club_net_spend_ranking": CLUB_NET_SPEND_RANKING,
    "kpi_missing_seasons": KPI_MISSING_SEASONS,
    "peer_club_season_comparison": PEER_CLUB_SEASON_COMPARISON,
    "net_spend_vs_cohorts": NET_SPEND_VS_COHORTS,
    "dashboard_headline_figures": DASHBOARD_HEADLINE_FIGURES,
    "check_peers_present": CHECK_PEERS_PRESENT,
    "validate_outputs": VALIDATE_OUTPUTS,
    "load_sources": LOAD_SOURCES,
    "register_raw_views": REGISTER_RAW_VIEWS,
    "table_stats": TABLE_STATS,
    "dashboard_build": DASHBOARD_BUILD,
    "dashboard_incremental_refresh": DASHBOARD_BUILD,
    "latest_valuation_stream": LATEST_VALUATION_STREAM,
    "squad_value_stream": SQUAD_VALUE_STREAM,
    "club_season_ledger_stream": CLUB_SEASON_LEDGER,
    "focus_transfer_feed_stream": FACT_TRANSFERS_FOCUS,
    "match_performance_join": MATCH_PERFORMANCE_JOIN,
    "focus_cumulative_net_spend": FOCUS_CUMULATIVE_NET_SPEND,
    "squad_value_change": SQUAD_VALUE_CHANGE,
}
