"""Deals summed up in cells: one row per announcement year and combination of the four facets.

A cell holds what the dashboard's metrics need: how many deals it has, the newest date, how many of
them disclose a value, and the exact sum of these values. There are at most as many cells as
combinations of facet values, however many deals are stored, so a preset without a company list is
answered from cells alone. Companies are no part of a cell; presets that list some read the deals
of these companies, which are then summed up in the same form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.operators.selection import FACETS, YEAR, select_deals
from dealscope.schema import FACETS as FACET_COLUMNS

CELL_KEYS = ["announced_year", *FACET_COLUMNS]

# Sums of money are taken as exact decimals (to a millionth of a million) and turned
# back into doubles, so the total does not depend on partitioning or row order. What
# such a decimal cannot hold, from very large or very small values, is summed as doubles.
MONEY = "decimal(28,6)"
_LARGEST_EXACT = 1e15


def money_parts(value: Column) -> tuple[Column, Column]:
    """A double as a decimal, and what the decimal leaves out (0 for ordinary values)."""
    exact = F.when(F.abs(value) < _LARGEST_EXACT, value.cast(MONEY))
    return exact, value - F.coalesce(exact.cast("double"), F.lit(0.0))


def as_cells(deals: DataFrame) -> DataFrame:
    """Every deal as a cell of its own; cells stay as they are. Measures of absent columns are left out."""
    if "deals" in deals.columns:
        return deals
    measures = {"deals": F.lit(1).cast("long")}
    if "announced_date" in deals.columns:
        measures["newest"] = F.col("announced_date")
    if "deal_value_usd_m" in deals.columns:
        disclosed = F.coalesce("deal_value_disclosed", F.lit(False))
        measures["value"], measures["rest"] = money_parts(F.when(disclosed, F.col("deal_value_usd_m")))
        measures["disclosed_deals"] = disclosed.cast("long")
    return deals.withColumns(measures)


def deal_cells(deals: DataFrame, *keys: str) -> DataFrame:
    """The cells of all deals, within each combination of further ``keys`` if there are any."""
    sums = [F.sum(c).alias(c) for c in ("deals", "disclosed_deals", "value", "rest")]
    return as_cells(deals).groupBy(*keys, *CELL_KEYS).agg(*sums, F.max("newest").alias("newest"))


def selected_cells(deals: DataFrame, presets: DataFrame, *keys: str) -> DataFrame:
    """``deal_cells`` with a ``preset_id``: the cells of the deals that each preset selects."""
    has_companies = F.coalesce(F.size("companies") > 0, F.lit(False))
    in_cells = select_deals(deal_cells(deals, *keys), presets.where(~has_companies), (YEAR, FACETS))
    of_companies = select_deals(deals, presets.where(has_companies), by_company=True)
    return in_cells.unionByName(deal_cells(of_companies, "preset_id", *keys))
