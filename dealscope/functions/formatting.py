"""Display formats of the headline metrics (half-to-even rounding)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EM_DASH = "—"


def format_money(millions: Column) -> Column:
    """'$38,518M': whole millions, ties to even, comma thousands separators."""
    return F.concat(F.lit("$"), F.format_number(F.bround(millions, 0), 0), F.lit("M"))


def format_share(pct: Column) -> Column:
    """'62%': whole percent, ties to even; an em dash when there is no share."""
    return F.coalesce(
        F.concat(F.format_number(F.bround(pct, 0), 0), F.lit("%")), F.lit(EM_DASH)
    )


def label_or_dash(col: Column) -> Column:
    return F.coalesce(col, F.lit(EM_DASH))
