"""0/1 membership flags; a NULL id is never a member."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def club_flag(club: Column, club_id: int) -> Column:
    return F.when(club == F.lit(club_id), F.lit(1)).otherwise(F.lit(0))


def peer_flag(club: Column, peer_ids: Iterable[int]) -> Column:
    return F.when(club.isin([int(i) for i in peer_ids]), F.lit(1)).otherwise(F.lit(0))
