"""touchline: club-finance analytics on Spark.

From raw tables of clubs, competitions, players, valuation histories and
transfers, build a checked star schema (latest player values, squad values per
season, transfer ledgers) and the figures that compare one club's spending and
squad value with its league and a peer group.
"""

from touchline.config import DEFAULT_SCOPE, ClubScope

__all__ = ["DEFAULT_SCOPE", "ClubScope"]
