"""Audits, rankings and cross-table views that relate the sources and the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import ClubScope
from touchline.functions import fee_or_zero, gap_pct, parse_season_start, season_start_year
from touchline.operators.joins import bounded_broadcast, league_club_ids, star_join


def orphan_valuations(valuations: DataFrame, players: DataFrame) -> DataFrame:
    """Valuation rows whose player is missing from the player table, per unknown player.

    Valuations are first reduced to one row per player (map-side combined), so
    the anti-join compares two player-keyed tables instead of every valuation row.
    """
    per_player = valuations.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("valuation_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    known = players.select("player_id").where(F.col("player_id").isNotNull())
    return per_player.join(known, "player_id", "left_anti")


def orphan_transfer_clubs(transfers: DataFrame, clubs: DataFrame) -> DataFrame:
    """Transfer club references that are NULL or absent from the club table, by club and role."""
    fee0 = fee_or_zero(F.col("transfer_fee"))
    refs = F.array(
        F.struct(F.col("from_club_id").alias("club_id"), F.lit("from").alias("role"), fee0.alias("fee"), F.col("from_club_name").alias("name")),
        F.struct(F.col("to_club_id").alias("club_id"), F.lit("to").alias("role"), fee0.alias("fee"), F.col("to_club_name").alias("name")),
    )
    per_ref = (
        transfers.select(F.inline(refs))
        .groupBy("club_id", "role")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("fee").alias("fee_total"), F.min("name").alias("club_name"))
    )
    known = bounded_broadcast(clubs.select("club_id").where(F.col("club_id").isNotNull()).distinct())
    return per_ref.join(known, "club_id", "left_anti").select("club_id", "role", "rows", "fee_total", "club_name")


def duplicate_source_rows(tables: dict[str, DataFrame], names=("player_valuations", "transfers", "club_games")) -> DataFrame:
    """Exact repeated rows per source, comparing every column with NULL equal to NULL."""
    parts = []
    for name in names:
        if name not in tables:
            continue
        df = tables[name]
        kinds = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("times"))
        rows = F.coalesce(F.sum("times"), F.lit(0))
        distinct = F.count(F.lit(1))
        parts.append(
            kinds.agg(rows.alias("rows"), distinct.alias("distinct_rows"), (rows - distinct).alias("surplus")).select(
                F.lit(name).alias("table_name"), "rows", "distinct_rows", "surplus"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _varies(col: str) -> F.Column:
    """True when a group holds two different values of col, NULL counting as a value."""
    c = F.col(col)
    nulls = F.count_if(c.isNull())
    return (F.min(c) != F.max(c)) | ((nulls > 0) & (nulls < F.count(F.lit(1))))


def same_day_valuation_ties(valuations: DataFrame) -> DataFrame:
    """Players valued more than once on one date with differing value or club; exact repeats alone do not count."""
    groups = (
        valuations.where(F.col("date").isNotNull())
        .groupBy("player_id", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("market_value_in_eur").alias("distinct_values"),
            F.min("market_value_in_eur").alias("min_value"),
            F.max("market_value_in_eur").alias("max_value"),
            F.coalesce(_varies("market_value_in_eur"), F.lit(False)).alias("_value_varies"),
            F.coalesce(_varies("current_club_id"), F.lit(False)).alias("_club_varies"),
        )
    )
    return groups.where(F.col("_value_varies") | F.col("_club_varies")).select(
        "player_id", "date", "rows", "distinct_values", "min_value", "max_value"
    )


def season_label_parse(transfers: DataFrame) -> DataFrame:
    """Every transfer season label with its parsed start year, row count and literal-join eligibility."""
    per_label = transfers.groupBy("transfer_season").agg(F.count(F.lit(1)).alias("rows"))
    label = F.col("transfer_season")
    return per_label.select(
        "transfer_season",
        parse_season_start(label).alias("season_start_year"),
        "rows",
        F.coalesce(F.substring(label, 1, 4).rlike("^[0-9]{4}$"), F.lit(False)).alias("literal_match"),
    ).orderBy(F.desc_nulls_last("season_start_year"), F.asc_nulls_first("transfer_season"))


def player_value_disagreement(dim_players: DataFrame, fact_player_valuations: DataFrame) -> DataFrame:
    """League players whose player-table value or club differs from their newest valuation."""
    latest = fact_player_valuations.select(
        "player_id",
        F.col("market_value_in_eur").alias("latest_value_eur"),
        F.col("current_club_id").alias("latest_club_id"),
        F.col("valuation_date").alias("latest_valuation_date"),
    )
    pairs = dim_players.select("player_id", "player_name", "current_market_value_eur", "current_club_id").join(
        latest, "player_id", "inner"
    )
    value_differs = ~F.col("current_market_value_eur").eqNullSafe(F.col("latest_value_eur"))
    club_differs = ~F.col("current_club_id").eqNullSafe(F.col("latest_club_id"))
    return (
        pairs.withColumn("value_differs", value_differs)
        .withColumn("club_differs", club_differs)
        .where(F.col("value_differs") | F.col("club_differs"))
        .select(
            "player_id",
            "player_name",
            "current_market_value_eur",
            "latest_value_eur",
            "current_club_id",
            "latest_club_id",
            "latest_valuation_date",
            "value_differs",
            "club_differs",
        )
    )


def focus_transfers_with_latest_value(fact_transfers_focus: DataFrame, fact_player_valuations: DataFrame) -> DataFrame:
    """Focus club moves beside each player's newest market value (NULL when never valued)."""
    latest = fact_player_valuations.select(
        "player_id",
        F.col("market_value_in_eur").alias("latest_value_eur"),
        F.col("valuation_date").alias("latest_valuation_date"),
        F.col("current_club_id").alias("latest_club_id"),
    )
    return fact_transfers_focus.select("player_id", "transfer_date", "transfer_direction", "net_fee_eur").join(
        latest, "player_id", "left"
    ).select(
        "player_id",
        "transfer_date",
        "transfer_direction",
        "net_fee_eur",
        "latest_value_eur",
        "latest_valuation_date",
        "latest_club_id",
    )


def league_transfers_star_view(fact_transfers_league: DataFrame, dim_clubs: DataFrame) -> DataFrame:
    """League moves joined to the club dimension as seller and as buyer."""
    clubs = dim_clubs.select("club_id", "club_name", "is_peer")
    moves = fact_transfers_league.select(
        "player_id", "transfer_date", "transfer_season", "from_club_id", "to_club_id", "transfer_fee"
    )
    joined = star_join(star_join(moves, clubs, "from_club_id", "seller"), clubs, "to_club_id", "buyer")
    return joined.select(
        "player_id",
        "transfer_date",
        "transfer_season",
        "from_club_id",
        "to_club_id",
        "transfer_fee",
        "seller_club_name",
        "seller_is_peer",
        "buyer_club_name",
        "buyer_is_peer",
    )


def current_squad_values(dim_clubs: DataFrame, dim_players: DataFrame) -> DataFrame:
    """Current squad size and value of every league club from its players' current values."""
    squads = dim_players.groupBy(F.col("current_club_id").alias("club_id")).agg(
        F.count(F.lit(1)).alias("player_count"),
        F.sum("current_market_value_eur").alias("squad_value_eur"),
        F.avg("current_market_value_eur").alias("avg_value_eur"),
        F.max("current_market_value_eur").alias("max_value_eur"),
    )
    return dim_clubs.select("club_id", "club_name").join(squads, "club_id", "left").select(
        "club_id",
        "club_name",
        F.coalesce(F.col("player_count"), F.lit(0)).cast("bigint").alias("player_count"),
        "squad_value_eur",
        "avg_value_eur",
        "max_value_eur",
    )


def _competition_rank(order: F.Column, partition: str) -> F.Column:
    """1 + the number of rows of the partition with a strictly better value; ties share a rank."""
    return F.rank().over(Window.partitionBy(partition).orderBy(order)).cast("int")


def club_squad_value_ranking(fact_squad_valuations: DataFrame) -> DataFrame:
    """League clubs ranked by squad value within each valuation season; NULL totals rank last together.

    The window runs over the aggregated table (clubs per season), not over valuations.
    """
    rows = fact_squad_valuations.where(F.col("season_start_year").isNotNull())
    return rows.select(
        "season_start_year",
        "club_id",
        "club_name",
        "total_squad_value_eur",
        _competition_rank(F.desc_nulls_last("total_squad_value_eur"), "season_start_year").alias("rank_in_season"),
        "is_focus",
        "is_peer",
    )


def club_net_spend_ranking(ledger: DataFrame, clubs: DataFrame, scope: ClubScope) -> DataFrame:
    """League clubs ranked by net spend within each transfer season."""
    rows = ledger.join(league_club_ids(clubs, scope), "club_id", "left_semi")
    return rows.select(
        "transfer_season",
        "club_id",
        "net_spend_eur",
        _competition_rank(F.desc_nulls_last("net_spend_eur"), "transfer_season").alias("rank_in_season"),
    )


def kpi_missing_seasons(focus_squads: DataFrame, transfers: DataFrame, scope: ClubScope) -> DataFrame:
    """Focus valuation seasons with squad figures but no focus transfer season of the same start year."""
    focus_moves = transfers.where(
        (F.col("to_club_id") == F.lit(scope.focus_club_id)) | (F.col("from_club_id") == F.lit(scope.focus_club_id))
    )
    years = (
        focus_moves.select(parse_season_start(F.col("transfer_season")).alias("season_start_year"))
        .where(F.col("season_start_year").isNotNull())
        .distinct()
    )
    return (
        focus_squads.where(F.col("season_start_year").isNotNull())
        .join(years, "season_start_year", "left_anti")
        .select("season_start_year", "season_label", "total_squad_value_eur", "squad_size_valued")
        .orderBy(F.desc("season_start_year"))
    )


def peer_club_season_comparison(fact_squad_valuations: DataFrame, ledger: DataFrame, scope: ClubScope) -> DataFrame:
    """Each peer club's squad value per season beside its transfer flows for the season starting that year.

    Ledger labels are parsed to a start year ('YY/YY', 'YYYY/YY', 'YYYY/YYYY', 'YYYY');
    labels naming the same year are added together; no ledger row gives 0.
    """
    peers = list(scope.peer_club_ids)
    flows = (
        ledger.where(F.col("club_id").isin(peers))
        .withColumn("season_start_year", parse_season_start(F.col("transfer_season")))
        .where(F.col("season_start_year").isNotNull())
        .groupBy("club_id", "season_start_year")
        .agg(F.sum("spend_eur").alias("spend_eur"), F.sum("income_eur").alias("income_eur"))
    )
    squads = fact_squad_valuations.where(
        (F.col("is_peer") == F.lit(1)) & F.col("season_start_year").isNotNull()
    ).select("club_id", "season_start_year", "total_squad_value_eur")
    joined = squads.join(flows, ["club_id", "season_start_year"], "left")
    spend = F.coalesce(F.col("spend_eur"), F.lit(0.0))
    income = F.coalesce(F.col("income_eur"), F.lit(0.0))
    return joined.select(
        "club_id",
        "season_start_year",
        "total_squad_value_eur",
        spend.alias("spend_eur"),
        income.alias("income_eur"),
        (spend - income).alias("net_spend_eur"),
    )


def net_spend_vs_cohorts(kpi_focus_finances: DataFrame, kpi_league_averages: DataFrame) -> DataFrame:
    """Per focus transfer season: its net spend beside league and peer average net spend."""
    cohorts = kpi_league_averages.groupBy("transfer_season").agg(
        F.max(F.when(F.col("group_label") == "league", F.col("avg_net_spend_eur"))).alias("league_avg_net_spend_eur"),
        F.max(F.when(F.col("group_label") == "peer", F.col("avg_net_spend_eur"))).alias("peer_avg_net_spend_eur"),
    )
    rows = kpi_focus_finances.select("transfer_season", F.col("net_spend_eur").alias("focus_net_spend_eur")).join(
        cohorts, "transfer_season", "left"
    )
    return rows.select(
        "transfer_season",
        "focus_net_spend_eur",
        "league_avg_net_spend_eur",
        "peer_avg_net_spend_eur",
        gap_pct(F.col("focus_net_spend_eur"), F.col("peer_avg_net_spend_eur")).alias("gap_to_peers_pct"),
    ).orderBy(F.desc_nulls_last("transfer_season"))


def fee_quantiles_by_season_approx(fact_transfers_league: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile paid fee per season (rank error at most n / accuracy)."""
    paid = fact_transfers_league.where(F.col("transfer_fee") > F.lit(0.0))
    q = F.percentile_approx("transfer_fee", [0.5, 0.9], accuracy)
    return (
        paid.groupBy("transfer_season")
        .agg(F.count(F.lit(1)).alias("paid_moves"), q.alias("_q"))
        .select("transfer_season", "paid_moves", F.col("_q")[0].alias("median_fee_eur"), F.col("_q")[1].alias("p90_fee_eur"))
    )


def distinct_valued_players_approx(valuations: DataFrame, scope: ClubScope, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct players valued per season (relative standard error rsd)."""
    year = season_start_year(F.col("date"), scope.season_start_month)
    return valuations.groupBy(year.alias("season_start_year")).agg(
        F.approx_count_distinct("player_id", rsd).alias("valued_players"),
        F.count(F.lit(1)).alias("rows"),
    )
