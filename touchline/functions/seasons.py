"""Season arithmetic as Spark column expressions.

Valuation and match seasons are derived from dates: a season starts in a
configurable month (August by default) and is named by its start year.
Transfer seasons arrive as free text ('23/24', '2023/24', '2023/2024', '2023'),
so joining the two needs either the literal rule or a parsed start year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted transfer-season spellings, each capturing the start year digits; \z, as $ also matches before a last line break.
TWO_DIGIT_SEASON = r"^([0-9]{2})/([0-9]{2})\z"
FOUR_TWO_SEASON = r"^([0-9]{4})/([0-9]{2})\z"
FOUR_FOUR_SEASON = r"^([0-9]{4})/([0-9]{4})\z"
BARE_YEAR_SEASON = r"^([0-9]{4})\z"
# Two-digit start years from this value up belong to the 1900s, below it to the 2000s.
CENTURY_PIVOT = 50


def season_start_year(date: Column, start_month: int = 8) -> Column:
    """Calendar year of the date from start_month on, else the year before; NULL stays NULL."""
    shift = F.when(F.month(date) < F.lit(start_month), F.lit(1)).otherwise(F.lit(0))
    return (F.year(date) - shift).cast("int")


def season_label(year: Column) -> Column:
    """2023 -> '2023/2024'; NULL stays NULL."""
    return F.concat(year.cast("string"), F.lit("/"), (year + F.lit(1)).cast("string"))


def season_prefix(label: Column) -> Column:
    """First four characters of a transfer season label."""
    return F.substring(label, 1, 4)


def literal_join_key(label: Column) -> Column:
    """Join key of a transfer season under the literal rule: its first four characters.

    The literal rule attaches squad year Y when the label equals 'Y/Y+1' or its first
    four characters equal Y as text. For four-digit years the first case implies the
    second, so an equi-join of this key with the year as text is exact and avoids the
    nested-loop join an OR condition would plan.
    """
    return season_prefix(label)


def year_join_key(year: Column) -> Column:
    """The squad side of the literal join: the start year as text."""
    return year.cast("string")


def parse_season_start(label: Column, allow_bare_year: bool = True) -> Column:
    """Parse a transfer season label to its start year.

    'YY/YY' gives 19YY when YY >= 50, else 20YY; 'YYYY/YY' and 'YYYY/YYYY' give YYYY;
    a bare 'YYYY' gives YYYY when allow_bare_year; anything else is NULL. Text is
    matched as given, without trimming.
    """
    two = F.regexp_extract(label, TWO_DIGIT_SEASON, 1)
    two_year = F.when(two.cast("int") >= CENTURY_PIVOT, two.cast("int") + 1900).otherwise(two.cast("int") + 2000)
    expr = (
        F.when(label.rlike(TWO_DIGIT_SEASON), two_year)
        .when(label.rlike(FOUR_TWO_SEASON), F.regexp_extract(label, FOUR_TWO_SEASON, 1).cast("int"))
        .when(label.rlike(FOUR_FOUR_SEASON), F.regexp_extract(label, FOUR_FOUR_SEASON, 1).cast("int"))
    )
    if allow_bare_year:
        expr = expr.when(label.rlike(BARE_YEAR_SEASON), label.cast("int"))
    return expr.cast("int")
