"""Settings that decide which club, league and peer group the tables describe."""

from __future__ import annotations

from dataclasses import dataclass, field

SEASON_MATCH_MODES = ("literal", "normalized")
ATTRIBUTION_MODES = ("buyer", "ledger")


@dataclass(frozen=True)
class ClubScope:
    """Who the dashboard is about, and how seasons and flows are read.

    focus_club_id       the club the dashboard compares with everyone else
    league_id           competition code of its league; a league club is a
                        ``clubs`` row whose domestic_competition_id equals it
    peer_club_ids       the peer group; it includes the focus club itself
    season_start_month  first month of a valuation season (8 = August)
    recent_season_min   first season start year that counts as recent
    season_match        'literal': a transfer season such as '2023/2024' joins
                        the squad season whose label equals it or whose start
                        year equals its first four characters; 'normalized':
                        labels are parsed to a start year first ('23/24' too)
    attribution         'buyer': league averages credit a move's spend and
                        income to the buying club; 'ledger': spend goes to the
                        buyer and income to the seller
    """

    focus_club_id: int = 631
    league_id: str = "GB1"
    peer_club_ids: tuple[int, ...] = field(default=(631, 11, 31, 281, 985, 148))
    season_start_month: int = 8
    recent_season_min: int = 2020
    season_match: str = "literal"
    attribution: str = "buyer"

    def __post_init__(self) -> None:
        if self.season_match not in SEASON_MATCH_MODES:
            raise ValueError(f"season_match must be one of {SEASON_MATCH_MODES}")
        if self.attribution not in ATTRIBUTION_MODES:
            raise ValueError(f"attribution must be one of {ATTRIBUTION_MODES}")
        if not 1 <= self.season_start_month <= 12:
            raise ValueError("season_start_month must be between 1 and 12")
        object.__setattr__(self, "peer_club_ids", tuple(int(i) for i in self.peer_club_ids))

    def with_options(self, **changes) -> "ClubScope":
        values = {**self.__dict__, **changes}
        return ClubScope(**values)


DEFAULT_SCOPE = ClubScope()
