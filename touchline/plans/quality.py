"""Data-quality checks that gate the export, each one Spark aggregation returning one row.

A check row is (check, violations, passed). Only these few rows ever reach the
Spark driver, when validate() decides whether the run may write its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.config import ClubScope

CHECK_COLUMNS = ("check", "violations", "passed")


class ValidationError(RuntimeError):
    """One or more checks failed; the message lists every failed check."""


def _check_row(name: str, violations: F.Column) -> list[F.Column]:
    v = F.coalesce(violations, F.lit(0)).cast("bigint")
    return [F.lit(name).alias("check"), v.alias("violations"), (v == F.lit(0)).alias("passed")]


def surplus_rows(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows beyond the first per key, summed over keys (a NULL key is one key); 0 when empty."""
    per_key = df.groupBy(*keys).agg((F.count(F.lit(1)) - F.lit(1)).alias("extra"))
    return per_key.agg(*_check_row(name, F.sum("extra")))


def check_latest_valuation_unique(fact_player_valuations: DataFrame) -> DataFrame:
    return surplus_rows(fact_player_valuations, ["player_id"], "latest_valuation_unique")


def check_recent_focus_squad(fact_squad_valuations: DataFrame, scope: ClubScope) -> DataFrame:
    """Existence of a focus-club squad row from the recent threshold on; its value may be NULL."""
    hit = (F.col("club_id") == F.lit(scope.focus_club_id)) & (F.col("season_start_year") >= F.lit(scope.recent_season_min))
    found = F.count_if(F.coalesce(hit, F.lit(False))) > F.lit(0)
    return fact_squad_valuations.agg(*_check_row("recent_focus_squad", F.when(found, F.lit(0)).otherwise(F.lit(1))))


def check_league_fees_non_negative(fact_transfers_league: DataFrame) -> DataFrame:
    """Moves with a negative fee; NULL and 0 pass."""
    negative = F.count_if(F.coalesce(F.col("transfer_fee") < F.lit(0.0), F.lit(False)))
    return fact_transfers_league.agg(*_check_row("league_fees_non_negative", negative))


def check_dim_clubs_league_only(dim_clubs: DataFrame, scope: ClubScope) -> DataFrame:
    """Rows whose competition is not exactly the league; a NULL counts as a violation."""
    other = F.count_if(~F.col("domestic_competition_id").eqNullSafe(F.lit(scope.league_id)))
    return dim_clubs.agg(*_check_row("league_clubs_only", other))


def check_peers_present(spark: SparkSession, dim_clubs: DataFrame, scope: ClubScope) -> DataFrame:
    """Peer ids missing from the peer-flagged club rows, named ascending without repeats.

    The peer list comes from the configuration, so it is small by construction;
    the anti-join runs against the club dimension.
    """
    peers = spark.createDataFrame(
        [(int(i),) for i in sorted(set(scope.peer_club_ids))], T.StructType([T.StructField("club_id", T.LongType())])
    )
    flagged = dim_clubs.where(F.col("is_peer") == F.lit(1)).select("club_id").distinct()
    missing = peers.join(flagged, "club_id", "left_anti")
    ids = F.array_sort(F.collect_set("club_id"))
    return missing.agg(*_check_row("peers_present", F.size(ids)), ids.alias("missing_ids"))


def check_club_ids_unique(dim_clubs: DataFrame) -> DataFrame:
    return surplus_rows(dim_clubs, ["club_id"], "club_ids_unique")


def validate_outputs(spark: SparkSession, tables: dict[str, DataFrame], scope: ClubScope) -> DataFrame:
    """The six export checks over built dashboard tables, one row each."""
    rows = [
        check_latest_valuation_unique(tables["fact_player_valuations"]),
        check_recent_focus_squad(tables["fact_squad_valuations"], scope),
        check_league_fees_non_negative(tables["fact_transfers_league"]),
        check_dim_clubs_league_only(tables["dim_clubs"], scope),
        check_peers_present(spark, tables["dim_clubs"], scope).select(*CHECK_COLUMNS),
        check_club_ids_unique(tables["dim_clubs"]),
    ]
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


def raise_on_failure(spark: SparkSession, tables: dict[str, DataFrame], scope: ClubScope) -> list[dict]:
    """Evaluate every check, then raise listing all failures (and missing peers) if any failed."""
    results = [r.asDict() for r in validate_outputs(spark, tables, scope).collect()]
    failed = [r for r in results if not r["passed"]]
    if failed:
        details = []
        for r in failed:
            text = f"{r['check']} ({r['violations']} violations)"
            if r["check"] == "peers_present":
                missing = check_peers_present(spark, tables["dim_clubs"], scope).first()["missing_ids"]
                text += f": missing peer ids {list(missing)}"
            details.append(text)
        raise ValidationError("checks failed: " + "; ".join(details))
    return results
