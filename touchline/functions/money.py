"""Money and ratio expressions shared by the tables and the dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fee_or_zero(fee: Column) -> Column:
    """An unknown (NULL) fee counts as 0 in every sum; the raw column keeps its NULL."""
    return F.coalesce(fee, F.lit(0.0))


def negate(amount: Column) -> Column:
    """0 - amount, so a zero fee gives 0.0 and never -0.0."""
    return F.lit(0.0) - amount


def signed_fee(from_club: Column, to_club: Column, fee: Column, club_id: int) -> Column:
    """+fee when the club buys (tested first), -fee when it sells, NULL when uninvolved."""
    fee0 = fee_or_zero(fee)
    return F.when(to_club == F.lit(club_id), fee0).when(from_club == F.lit(club_id), negate(fee0))


def gap_pct(value: Column, base: Column) -> Column:
    """100 * (value - base) / base; NULL when base is 0 or NULL or value is NULL."""
    return F.try_divide(F.lit(100.0) * (value - base), F.when(base != F.lit(0.0), base))


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole; NULL when whole is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * part, F.when(whole != F.lit(0.0), whole))
