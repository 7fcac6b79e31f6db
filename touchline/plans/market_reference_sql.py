"""Reference SQL for the tables on fees, values and club accounts, written for DuckDB over views named like the sources.

Each constant states plainly what one job returns, without regard to cost: signings meet all valuations of their
player, for example. The tests run these statements and compare the results with the Spark jobs.
"""

from __future__ import annotations


def july_season(date: str) -> str:
    return f"CAST(year({date}) - CASE WHEN month({date}) < 7 THEN 1 ELSE 0 END AS INTEGER)"


VALUES_AFTER = """
known AS (
    SELECT player_id, date, max(market_value_in_eur) AS value FROM player_valuations
    WHERE date IS NOT NULL AND market_value_in_eur IS NOT NULL GROUP BY ALL
),
signings AS (
    SELECT row_number() OVER () AS signing, * FROM transfers WHERE transfer_fee > 0 AND to_club_id IS NOT NULL
),
due AS (
    SELECT s.*, CAST(n AS INTEGER) AS years_after, CAST(transfer_date + to_years(CAST(n AS INTEGER)) AS DATE) AS upto,
           CAST(transfer_date + to_years(CAST(n - 1 AS INTEGER)) AS DATE) AS after
    FROM signings s, range(1, 6) AS r(n)
),
valued AS (
    SELECT d.signing, d.player_id, d.transfer_date, d.to_club_id, d.transfer_fee, d.years_after, arg_max(k.value, k.date) AS value_eur
    FROM due d JOIN known k ON k.player_id = d.player_id AND k.date > d.after AND k.date <= d.upto
    WHERE d.upto <= (SELECT max(date) FROM player_valuations) GROUP BY ALL
)"""

VALUE_RETENTION_AFTER_SIGNING = f"""
WITH {VALUES_AFTER}
SELECT to_club_id AS club_id, years_after, count(*) AS signings, sum(transfer_fee) AS fees_eur, sum(value_eur) AS value_eur,
       100 * sum(value_eur) / sum(transfer_fee) AS retained_pct
FROM valued GROUP BY ALL
"""

MISSED_SIGNINGS = f"""
WITH {VALUES_AFTER},
placed AS (
    SELECT v.*, p.position, {july_season('v.transfer_date')} AS season
    FROM valued v JOIN players p USING (player_id) WHERE years_after = 2
),
fees AS (SELECT DISTINCT season, position, transfer_fee FROM placed),
best AS (
    SELECT f.*, o.player_id AS best_player_id, o.transfer_fee AS best_fee_eur, o.value_eur AS best_value_eur
    FROM fees f JOIN placed o ON o.season = f.season AND o.position = f.position AND o.transfer_fee <= f.transfer_fee
    QUALIFY row_number() OVER (
        PARTITION BY f.season, f.position, f.transfer_fee ORDER BY o.value_eur DESC, o.transfer_fee, o.player_id
    ) = 1
)
SELECT player_id, transfer_date, to_club_id, transfer_fee, position, value_eur, best_player_id, best_fee_eur, best_value_eur,
       best_value_eur - value_eur AS missed_value_eur
FROM placed JOIN best USING (season, position, transfer_fee)
"""

PERMANENT = f"""
permanent AS (
    SELECT t.player_id, t.transfer_date, t.from_club_id, t.to_club_id, coalesce(t.transfer_fee, 0) AS fee,
           {july_season('t.transfer_date')} AS season, m.contract_until
    FROM transfers t LEFT JOIN (SELECT DISTINCT * FROM transfer_terms) m
      ON m.player_id = t.player_id AND m.transfer_date = t.transfer_date AND m.to_club_id = t.to_club_id
    WHERE m.is_loan IS DISTINCT FROM true
)"""

CHARGES = f"""
followed AS (
    SELECT p.*, greatest(season, coalesce({july_season('contract_until')}, season)) AS last,
           (SELECT {july_season('min(n.transfer_date)')} FROM permanent n
            WHERE n.player_id = p.player_id AND n.transfer_date > p.transfer_date) AS left_in
    FROM permanent p
),
charges AS (
    SELECT player_id, to_club_id AS club_id, f.season AS signed_in, CAST(y AS INTEGER) AS season,
           fee / (last - f.season + 1) * CASE WHEN y = left_in THEN last - y + 1 ELSE 1 END AS charged
    FROM followed f, range(f.season, least(last, coalesce(left_in, last)) + 1) AS r(y)
)"""

CLUB_REVENUE_AND_WAGES_PRETAX = f"""
WITH {PERMANENT}, {CHARGES},
cost AS (SELECT club_id, season, sum(charged) AS amortisation_eur FROM charges GROUP BY ALL),
sold AS (SELECT from_club_id AS club_id, season, sum(fee) AS player_sales_eur FROM permanent GROUP BY ALL)
SELECT club_id, season, revenue_eur, wages_eur, other_costs_eur, coalesce(amortisation_eur, 0) AS amortisation_eur,
       coalesce(player_sales_eur, 0) AS player_sales_eur,
       revenue_eur + coalesce(player_sales_eur, 0) - wages_eur - other_costs_eur - coalesce(amortisation_eur, 0) AS pretax_result_eur
FROM (SELECT DISTINCT club_id, season, revenue_eur, wages_eur, other_costs_eur FROM club_accounts)
LEFT JOIN cost USING (club_id, season) LEFT JOIN sold USING (club_id, season)
"""

REALISED_TRANSFER_PROFIT = f"""
WITH {PERMANENT},
priced AS (
    SELECT d.*, (SELECT max(struct_pack(on_day := s.transfer_date, fee := s.fee)) FROM permanent s
                 WHERE s.player_id = d.player_id AND s.to_club_id = d.from_club_id AND s.transfer_date < d.transfer_date) AS signing
    FROM permanent d WHERE d.from_club_id IS NOT NULL
)
SELECT from_club_id AS club_id, season, count(*) AS departures, sum(fee) AS income_eur, sum(coalesce(signing.fee, 0)) AS cost_eur,
       sum(fee) - sum(coalesce(signing.fee, 0)) AS profit_eur,
       coalesce(sum(fee) FILTER (signing IS NULL), 0) AS homegrown_income_eur
FROM priced GROUP BY ALL
"""

SQUAD_BOOK_VALUE = f"""
WITH {PERMANENT}, {CHARGES},
ends AS (SELECT DISTINCT season, make_date(season + 1, 6, 30) AS day FROM charges),
books AS (
    SELECT c.club_id, c.player_id, e.season, e.day, sum(c.charged) AS book
    FROM charges c JOIN ends e ON c.signed_in <= e.season AND c.season > e.season
    WHERE c.club_id IS NOT NULL AND c.charged > 0 AND e.day <= (SELECT max(date) FROM player_valuations) GROUP BY ALL
),
valued AS (
    SELECT b.*, (SELECT max(struct_pack(on_day := v.date, value := v.market_value_in_eur)) FROM player_valuations v
                 WHERE v.player_id = b.player_id AND v.date <= b.day AND v.market_value_in_eur IS NOT NULL).value AS value
    FROM books b
)
SELECT club_id, season, count(*) AS players, sum(book) AS book_value_eur, sum(value) AS market_value_eur,
       sum(greatest(0, book - coalesce(value, book))) AS write_down_eur
FROM valued GROUP BY ALL
"""

INFLATION_ADJUSTED_SPEND = f"""
WITH paid AS (SELECT *, {july_season('transfer_date')} AS season FROM transfers WHERE transfer_fee > 0),
levels AS (SELECT season, avg(transfer_fee) AS level FROM paid GROUP BY season)
SELECT to_club_id AS club_id, count(*) AS paid_signings, sum(transfer_fee) AS spend_eur,
       sum(transfer_fee * (SELECT arg_max(level, season) FROM levels) / level) AS adjusted_spend_eur
FROM paid JOIN levels USING (season) WHERE to_club_id IS NOT NULL GROUP BY ALL
"""

CLUB_STATUS_VS_RESULTS = """
WITH sides AS (
    SELECT competition_id, season, home_club_id AS club_id, home_club_goals - away_club_goals AS lead FROM games
    UNION ALL SELECT competition_id, season, away_club_id, away_club_goals - home_club_goals FROM games
),
played AS (
    SELECT competition_id, season, club_id, count(*) AS played,
           CAST(sum(CASE WHEN lead > 0 THEN 3 WHEN lead = 0 THEN 1 ELSE 0 END) AS BIGINT) AS points
    FROM sides GROUP BY ALL
),
newest AS (
    SELECT c.domestic_competition_id AS competition_id, v.*, CAST(year(date) - CASE WHEN month(date) < 8 THEN 1 ELSE 0 END AS INTEGER) AS season
    FROM player_valuations v JOIN clubs c ON c.club_id = v.current_club_id
    QUALIFY row_number() OVER (
        PARTITION BY c.domestic_competition_id, player_id, season
        ORDER BY date DESC NULLS LAST, market_value_in_eur DESC NULLS LAST, current_club_id, current_club_name, player_club_domestic_competition_id
    ) = 1
),
squads AS (SELECT competition_id, season, current_club_id AS club_id, sum(market_value_in_eur) AS squad_value_eur FROM newest GROUP BY ALL),
both_sides AS (SELECT p.*, p.points / p.played AS points_per_game, s.squad_value_eur FROM played p LEFT JOIN squads s USING (competition_id, season, club_id)),
ranked AS (
    SELECT b.*,
           (SELECT count(*) + 1 FROM both_sides o WHERE o.competition_id = b.competition_id AND o.season = b.season
            AND o.points_per_game > b.points_per_game) AS points_rank,
           CASE WHEN squad_value_eur IS NOT NULL THEN
           (SELECT count(*) + 1 FROM both_sides o WHERE o.competition_id = b.competition_id AND o.season = b.season
            AND o.squad_value_eur > b.squad_value_eur) END AS value_rank
    FROM both_sides b
)
SELECT competition_id, season, club_id, played, points, points_per_game, squad_value_eur, points_rank, value_rank,
       value_rank - points_rank AS rank_gap
FROM ranked
"""

MOVES_MISSING_FROM_TRANSFERS = """
WITH days AS (
    SELECT player_id, date, current_club_id, market_value_in_eur FROM player_valuations WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, date ORDER BY market_value_in_eur DESC NULLS LAST, current_club_id) = 1
),
steps AS (
    SELECT *, lag(current_club_id) OVER w AS from_club_id, lag(date) OVER w AS last_seen_date
    FROM days WINDOW w AS (PARTITION BY player_id ORDER BY date)
)
SELECT player_id, from_club_id, current_club_id AS to_club_id, last_seen_date, date AS first_seen_date, market_value_in_eur AS market_value_eur
FROM steps s
WHERE last_seen_date IS NOT NULL AND from_club_id <> current_club_id AND NOT EXISTS (
    SELECT 1 FROM transfers t WHERE t.player_id = s.player_id AND t.to_club_id = s.current_club_id
    AND t.transfer_date BETWEEN s.last_seen_date AND s.date
)
"""

CLEAN_TRANSFER_RECORDS = f"""
WITH tidy_clubs AS (SELECT club_id, nullif(trim(nfc_normalize(name)), '') AS name FROM clubs),
tidy_players AS (SELECT player_id, nullif(trim(nfc_normalize(name)), '') AS name FROM players),
tidy AS (
    SELECT * REPLACE (nullif(trim(nfc_normalize(player_name)), '') AS player_name, nullif(trim(nfc_normalize(from_club_name)), '') AS from_club_name,
                      nullif(trim(nfc_normalize(to_club_name)), '') AS to_club_name)
    FROM transfers
),
seen AS (
    SELECT name, club_id AS id FROM tidy_clubs UNION ALL SELECT from_club_name, from_club_id FROM tidy UNION ALL SELECT to_club_name, to_club_id FROM tidy
),
single AS (SELECT name, any_value(id) AS id FROM seen WHERE name IS NOT NULL AND id IS NOT NULL GROUP BY name HAVING count(DISTINCT id) = 1),
filled AS (
    SELECT t.* REPLACE (coalesce(t.from_club_id, f.id) AS from_club_id, coalesce(t.to_club_id, o.id) AS to_club_id)
    FROM tidy t LEFT JOIN single f ON f.name = t.from_club_name LEFT JOIN single o ON o.name = t.to_club_name
),
moves AS (
    SELECT player_id, transfer_date, from_club_id, to_club_id, {july_season('transfer_date')} AS season, min(player_name) AS player_name,
           min(from_club_name) AS from_club_name, min(to_club_name) AS to_club_name, max(transfer_fee) AS transfer_fee,
           max(market_value_in_eur) AS market_value_in_eur, count(*) AS source_rows
    FROM filled WHERE from_club_id IS NOT NULL AND to_club_id IS NOT NULL AND coalesce(transfer_fee, 0) >= 0 GROUP BY ALL
)
SELECT m.player_id, transfer_date, from_club_id, to_club_id,
       lpad(CAST(season % 100 AS VARCHAR), 2, '0') || '/' || lpad(CAST((season + 1) % 100 AS VARCHAR), 2, '0') AS transfer_season,
       coalesce(p.name, m.player_name) AS player_name, coalesce(f.name, m.from_club_name) AS from_club_name,
       coalesce(o.name, m.to_club_name) AS to_club_name, transfer_fee, market_value_in_eur, source_rows
FROM moves m LEFT JOIN tidy_players p USING (player_id) LEFT JOIN tidy_clubs f ON f.club_id = from_club_id LEFT JOIN tidy_clubs o ON o.club_id = to_club_id
"""

#: Reference SQL by job name.
MARKET_REFERENCE_SQL = {
    "value_retention_after_signing": VALUE_RETENTION_AFTER_SIGNING,
    "missed_signings": MISSED_SIGNINGS,
    "club_revenue_and_wages_pretax": CLUB_REVENUE_AND_WAGES_PRETAX,
    "realised_transfer_profit": REALISED_TRANSFER_PROFIT,
    "squad_book_value": SQUAD_BOOK_VALUE,
    "inflation_adjusted_spend": INFLATION_ADJUSTED_SPEND,
    "club_status_vs_results": CLUB_STATUS_VS_RESULTS,
    "moves_missing_from_transfers": MOVES_MISSING_FROM_TRANSFERS,
    "clean_transfer_records": CLEAN_TRANSFER_RECORDS,
}
