"""Pick one row per key by an ordering: the newest valuation of a player, and so on.

Two plans give the same rows:

* ``window`` (batch): ``row_number() == 1`` over a window. Catalyst adds a
  partial top-1 per key before the shuffle (WindowGroupLimit), so at most one
  candidate per key and task crosses the network, then one after it.
* ``aggregate`` (streaming): a grouped ``min`` over a struct whose leading
  fields encode the ordering. Structured Streaming keeps it as aggregation
  state, where windows over unbounded input are not allowed.

Keys are players (or player-seasons), so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

_BEST = "__best"


def _order_fields(df: DataFrame, column: str, descending: bool) -> list[Column]:
    """Struct fields that sort one column NULLS LAST in the wanted direction, smallest first."""
    col = F.col(column)
    if not descending:
        return [col.isNull(), col]
    dtype = df.schema[column].dataType
    if isinstance(dtype, DateType):
        return [col.isNull(), F.lit(0) - F.unix_date(col)]
    if isinstance(dtype, NumericType):
        return [col.isNull(), F.lit(0) - col]
    raise TypeError(f"descending order on {column} of type {dtype} is not supported")


def pick_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, bool]],
    payload: Sequence[str],
    method: str = "window",
) -> DataFrame:
    """One row per distinct keys: the first row when sorted by order, NULLS LAST throughout.

    order is a list of (column, descending). Rows that tie on every order column
    must be interchangeable for the result to be deterministic, so include every
    payload column in the order. method is 'window' or 'aggregate' (see above).
    """
    if method == "window":
        spec = Window.partitionBy(*keys).orderBy(
            *[F.desc_nulls_last(c) if desc else F.asc_nulls_last(c) for c, desc in order]
        )
        ranked = df.select(*keys, *payload, F.row_number().over(spec).alias("__rank"))
        return ranked.where(F.col("__rank") == 1).select(*keys, *payload)
    if method != "aggregate":
        raise ValueError(f"unknown pick method {method!r}")
    fields: list[Column] = []
    for i, (column, descending) in enumerate(order):
        for j, field in enumerate(_order_fields(df, column, descending)):
            fields.append(field.alias(f"o{i}_{j}"))
    fields += [F.col(c).alias(f"p_{c}") for c in payload]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias(_BEST))
    return best.select(*keys, *[F.col(f"{_BEST}.p_{c}").alias(c) for c in payload])


# Newest valuation first: latest date, then higher value, then lower club id,
# club name and competition id; NULLs last every time.
VALUATION_ORDER = (
    ("date", True),
    ("market_value_in_eur", True),
    ("current_club_id", False),
    ("current_club_name", False),
    ("player_club_domestic_competition_id", False),
)
VALUATION_COLUMNS = tuple(c for c, _ in VALUATION_ORDER)


def newest_valuations(valuations: DataFrame, keys: Sequence[str], method: str = "window") -> DataFrame:
    """Each key's newest valuation row, with its date, value, club and competition."""
    payload = [c for c in VALUATION_COLUMNS if c not in keys]
    return pick_first(valuations, keys, VALUATION_ORDER, payload, method)
