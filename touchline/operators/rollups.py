"""Squad rollups: player count, total, mean and maximum value per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def squad_rollup(snapshots: DataFrame, keys: Sequence[str], value: str = "market_value_in_eur") -> DataFrame:
    """Aggregate one-row-per-player snapshots to squad figures.

    Each player appears at most once per group (the snapshots are already the
    newest row per player and season), so a plain count equals the distinct
    count without the extra shuffle a distinct aggregate plans. A NULL value is
    counted but not summed or averaged; an all-NULL group has a NULL total.
    """
    return snapshots.groupBy(*keys).agg(
        F.count("player_id").alias("player_count"),
        F.sum(value).alias("total_squad_value_eur"),
        F.avg(value).alias("avg_player_value_eur"),
        F.max(value).alias("max_player_value_eur"),
    )
