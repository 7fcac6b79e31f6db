"""Join helpers for dimension tables whose size is checked before they are broadcast."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import ClubScope

# Largest dimension, in rows, that is shipped to every task instead of shuffled.
# League and club dimensions hold tens to thousands of rows; anything above this
# bound falls back to a shuffle join chosen by the planner.
BROADCAST_MAX_ROWS = 200_000


# Outcomes of size proofs, by the semantic hash of the proven plan, for this process.
_proofs: dict[tuple[int, int], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the frame holds at most max_rows rows.

    The proof is a bounded count (it stops reading after max_rows + 1 rows), so it
    stays cheap even when the frame turns out to be large. Its outcome is kept
    per plan, so reading the same dimension again does not count it again.
    """
    key = (df.semanticHash(), max_rows)
    if key not in _proofs:
        _proofs[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _proofs[key] else df


# League dimensions already proven small, per clubs frame and league code, so the
# size check runs once per source frame rather than once per plan that uses it.
_checked: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def _memo(clubs: DataFrame, key: tuple, build) -> DataFrame:
    cache = _checked.setdefault(clubs, {})
    if key not in cache:
        cache[key] = build()
    return cache[key]


def league_club_ids(clubs: DataFrame, scope: ClubScope) -> DataFrame:
    """Ids of league clubs: clubs rows whose competition equals the league exactly.

    An id may repeat if the clubs table repeats a club; every use is a semi-join
    or a membership test, which a repeat cannot change, so no distinct shuffle
    is spent on it.
    """

    def build() -> DataFrame:
        ids = (
            clubs.where(F.col("domestic_competition_id") == F.lit(scope.league_id))
            .where(F.col("club_id").isNotNull())
            .select("club_id")
        )
        return bounded_broadcast(ids)

    return _memo(clubs, ("ids", scope.league_id), build)


def league_club_names(clubs: DataFrame, scope: ClubScope) -> DataFrame:
    """One row per league club id with its name (the smallest name if a club repeats)."""

    def build() -> DataFrame:
        names = (
            clubs.where(F.col("domestic_competition_id") == F.lit(scope.league_id))
            .where(F.col("club_id").isNotNull())
            .groupBy("club_id")
            .agg(F.min("name").alias("club_name"))
        )
        return bounded_broadcast(names)

    return _memo(clubs, ("names", scope.league_id), build)


def is_member(key: str, ids: DataFrame) -> F.Column:
    """True when the key is one of ids.club_id, false otherwise (a NULL key gives false).

    Planned as an existence join against the (broadcast) ids, so a repeated id
    never repeats a row.
    """
    return F.coalesce(F.col(key).isin(ids.select("club_id")), F.lit(False))


def mark_membership(df: DataFrame, key: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column that is true when df[key] is one of ids.club_id (NULL key gives false)."""
    return df.withColumn(flag, is_member(key, ids))


def star_join(fact: DataFrame, dim: DataFrame, fact_key: str, role: str, dim_key: str = "club_id") -> DataFrame:
    """Left-join a dimension to a fact in one role, prefixing the dimension's columns with the role.

    The dimension is reduced to one row per key first (so a repeated dimension
    row cannot repeat fact rows) and broadcast after a size check. Left, because
    facts reach clubs and players the dimension does not cover.
    """
    attrs = [c for c in dim.columns if c != dim_key]
    one_per_key = dim.where(F.col(dim_key).isNotNull()).groupBy(dim_key).agg(*[F.min(c).alias(c) for c in attrs])
    renamed = bounded_broadcast(
        one_per_key.select(F.col(dim_key).alias(fact_key), *[F.col(c).alias(f"{role}_{c}") for c in attrs])
    )
    return fact.join(renamed, fact_key, "left")
