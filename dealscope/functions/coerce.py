"""Strict parsers for the typed deal fields, unparsable text gives null; and the reverse for dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealscope.schema import FALSE_TOKENS, TRUE_TOKENS

# YYYY-MM-DD from year 0001, optionally followed by a midnight time of day. \z allows no line break at the end.
_DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00| 00:00:00)?\z"
# Plain decimal or exponent notation, no separators, signs only in front.
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_iso_date(col: Column) -> Column:
    """A real calendar date written YYYY-MM-DD (year 0001-9999), else null."""
    return F.when(col.rlike(_DATE_TEXT), F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))


def iso_date_text(col: Column) -> Column:
    """A date as YYYY-MM-DD, with leading zeros in early years; what ``parse_iso_date`` reads back."""
    return F.date_format(col, "yyyy-MM-dd")


def parse_number(col: Column) -> Column:
    """A finite decimal number, else null; hex, separators, units, inf and nan are rejected."""
    value = F.when(col.rlike(_NUMBER_TEXT), col.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_flag(col: Column) -> Column:
    """Boolean from the usual yes/no spellings, case ignored; anything else null."""
    low = F.lower(col)
    return F.when(low.isin(TRUE_TOKENS), F.lit(True)).when(low.isin(FALSE_TOKENS), F.lit(False))
