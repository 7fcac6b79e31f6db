"""Column expressions: seasons, money and membership flags."""

from touchline.functions.flags import club_flag, peer_flag
from touchline.functions.money import fee_or_zero, gap_pct, negate, share_pct, signed_fee
from touchline.functions.seasons import (
    literal_join_key,
    parse_season_start,
    season_label,
    season_prefix,
    season_start_year,
    year_join_key,
)

__all__ = [
    "club_flag",
    "fee_or_zero",
    "gap_pct",
    "literal_join_key",
    "negate",
    "parse_season_start",
    "peer_flag",
    "season_label",
    "season_prefix",
    "season_start_year",
    "share_pct",
    "signed_fee",
    "year_join_key",
]
