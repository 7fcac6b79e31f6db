"""Dashboard measures, evaluated as grouped sums and means over the built tables.

Slicing is the `by` argument; a `where` condition filters first. Unsliced, the
squad measure adds snapshots across clubs and seasons and the league-average
measure mixes league rows with peer rows, exactly as a dashboard total would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _measure(df: DataFrame, by: Sequence[str], where: Column | None, value: Column, name: str) -> DataFrame:
    if where is not None:
        df = df.where(where)
    return df.groupBy(*by).agg(value.alias(name))


def measure_net_spend(fact_transfers_focus: DataFrame, by=("transfer_season",), where=None) -> DataFrame:
    """Focus club net spend: the sum of its signed fees."""
    return _measure(fact_transfers_focus, by, where, F.sum("net_fee_eur"), "net_spend_eur")


def measure_squad_value(fact_squad_valuations: DataFrame, by=("season_start_year",), where=None) -> DataFrame:
    """Sum of squad values over the selected club-season rows."""
    return _measure(fact_squad_valuations, by, where, F.sum("total_squad_value_eur"), "squad_value_eur")


def measure_league_avg_spend(kpi_league_averages: DataFrame, by=("group_label",), where=None) -> DataFrame:
    """Unweighted mean of the seasonal average spends."""
    return _measure(kpi_league_averages, by, where, F.avg("avg_spend_eur"), "league_avg_spend_eur")
