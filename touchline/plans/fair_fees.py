"""What the market pays for a player, learned from past deals, and how far each fee lies above or below."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.asof import join_newest
from touchline.operators.yearly_fit import fit_by_year, predicted
from touchline.plans.club_accounts import accounts_season
from touchline.workspace import cut_lineage

MOVE = ("player_id", "transfer_date", "from_club_id", "to_club_id", "transfer_fee")

#: Log values and ages are measured from these, about the middle of paid moves.
TYPICAL_LOG_VALUE, TYPICAL_AGE = 13.0, 25.0
POSITIONS = ("Goalkeeper", "Defender", "Midfield")  # against all others

#: Weights assumed until deals say otherwise: fees follow the market value one to one, all else is neutral.
ASSUMED = (0.0, 0.0, 1.0, 0.0, 0.0, 1.0, 0.0, *(0.0,) * (2 + len(POSITIONS)))


def _features() -> list[Column]:
    """What was known on the day of the move: its market value, else the player's last valuation; age and position."""
    out = [F.lit(1.0)]
    at_move, before = F.col("move_value") > 0, F.col("known_value") > 0
    for known, value in ((F.coalesce(at_move, F.lit(False)), "move_value"), (F.coalesce(before & at_move.isNull(), F.lit(False)), "known_value")):
        log = F.when(known, F.ln(value) - TYPICAL_LOG_VALUE).otherwise(0.0)
        out += [known.cast("double"), log, log * log / 10]
    years = F.coalesce(F.months_between("transfer_date", "date_of_birth") / 12 - TYPICAL_AGE, F.lit(0.0)) / 10
    place = [F.coalesce(F.col("position") == p, F.lit(False)).cast("double") for p in POSITIONS]
    return [*out, years, years * years, *place]


def fair_fees(transfers: DataFrame, valuations: DataFrame, players: DataFrame) -> DataFrame:
    """Every paid move from the second season on, with the fee that earlier seasons' deals would suggest.

    Neither club plays a part in the estimate, so a club that always pays too much is seen to do so.
    """
    paid = transfers.where("transfer_fee > 0").withColumn("season", accounts_season(F.col("transfer_date")))
    paid = paid.withColumn("move_value", F.when(F.col("market_value_in_eur") > 0, F.col("market_value_in_eur")))
    value = F.when(F.col("market_value_in_eur") > 0, F.col("market_value_in_eur"))
    known = join_newest(paid, "transfer_date", valuations, "date", ["player_id"], value, "newest")
    person = players.groupBy("player_id").agg(F.min("date_of_birth").alias("date_of_birth"), F.min("position").alias("position"))
    known = known.withColumn("known_value", F.col("newest.value")).join(person, "player_id", "left")
    known = cut_lineage(known.select(*MOVE, "season", "move_value", "known_value", "date_of_birth", "position"))  # read twice
    features = _features()
    fits = fit_by_year(known, "season", features, F.ln("transfer_fee"), ASSUMED)
    expected = F.exp(predicted(features))
    return known.join(F.broadcast(fits), "season").select(
        *MOVE,
        expected.alias("expected_fee_eur"),
        (F.col("transfer_fee") - expected).alias("overpayment_eur"),
    )
