"""Preset selection: which stored deals each saved dashboard filter selects.

A preset has an inclusive year range, four facet lists (null = any, empty = none)
and a company list (null or empty = any; matched on either party, whole text).

Presets and deals meet in an equi-join. Each preset is entered under one of its lists, the
narrowest kind it has (companies, then areas, regions, types, postures), or under "any" when it has
none; each deal is looked up under its own values of these kinds. The rest of the preset's conditions
is tested on the rows that meet. Spark broadcasts a small preset table by its size and shuffles a
large one; the rows selected are the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.operators.ordering import number_selections
from dealscope.schema import PRESET_FACET_LISTS

YEAR, FACETS, PARTIES = "year", "facets", "parties"
ALL_CONDITIONS = (YEAR, FACETS, PARTIES)


def _preset_condition(conditions) -> Column:
    """Join condition between a deal row and a preset row, over the preset's own columns."""
    parts: list[Column] = []
    if YEAR in conditions:
        year = F.col("announced_year")
        parts.append(F.col("year_from").isNull() | (year >= F.col("year_from")))
        parts.append(F.col("year_to").isNull() | (year <= F.col("year_to")))
    if FACETS in conditions:
        for list_col, deal_col in PRESET_FACET_LISTS.items():
            parts.append(F.col(list_col).isNull() | F.array_contains(F.col(list_col), F.col(deal_col)))
    if PARTIES in conditions:
        names = F.col("companies")
        parts.append(
            names.isNull()
            | (F.size(names) == 0)
            | F.array_contains(names, F.col("acquirer"))
            | F.array_contains(names, F.col("target_or_partner"))
        )
    return reduce(lambda a, b: a & b, parts, F.lit(True))


# Kinds of entries, narrowest first: preset list and the deal column it constrains.
_ENTRY_LISTS = ["capability_areas", "regions", "deal_types", "postures"]


def _entry(kind: str, value: Column, repeat: bool = False) -> Column:
    return F.struct(F.lit(kind).alias("_kind"), value.alias("_value"), F.lit(repeat).alias("_second"))


def _listed_entries(kind: str, column: str) -> Column:
    return F.transform(F.array_distinct(column), lambda value: _entry(kind, value))


def _preset_entries(conditions) -> Column:
    """The (kind, value) pairs one preset is entered under; none for a preset with an empty facet list."""
    lists = [(F.size("companies") > 0, "company", "companies")] if PARTIES in conditions else []
    if FACETS in conditions:
        lists += [(F.col(c).isNotNull(), PRESET_FACET_LISTS[c], c) for c in _ENTRY_LISTS]
    entries = F.array(_entry("any", F.lit("")))
    for present, kind, column in reversed(lists):
        entries = F.when(present, _listed_entries(kind, column)).otherwise(entries)
    return entries


def _deal_entries(conditions, by_company: bool) -> Column:
    """The (kind, value) pairs one deal is looked up under."""
    entries = [] if by_company else [_entry("any", F.lit(""))]
    if FACETS in conditions and not by_company:
        entries += [_entry(PRESET_FACET_LISTS[c], F.col(PRESET_FACET_LISTS[c])) for c in _ENTRY_LISTS]
    if PARTIES in conditions:
        entries += [_entry("company", F.col("acquirer")), _entry("company", F.col("target_or_partner"), repeat=True)]
    return F.array(*entries)


def select_deals(deals: DataFrame, presets: DataFrame, conditions=ALL_CONDITIONS, by_company: bool = False) -> DataFrame:
    """``deals`` with a ``preset_id`` column: one row per (preset, deal it selects).

    ``by_company`` says that every preset lists companies, so that deals are looked up by their parties only.
    """
    needed = ["preset_id", "year_from", "year_to", *PRESET_FACET_LISTS, "companies"]
    entered = presets.select(*needed, F.inline(_preset_entries(conditions))).drop("_second")
    looked_up = deals.select("*", F.inline(_deal_entries(conditions, by_company)))
    chosen = looked_up.join(entered, ["_kind", "_value"]).where(_preset_condition(conditions))
    if PARTIES in conditions:  # a deal whose two parties are both listed is selected once
        found_before = F.coalesce(F.array_contains("companies", F.col("acquirer")), F.lit(False))
        chosen = chosen.where(~(F.col("_second") & found_before))
    return chosen.select("preset_id", *[looked_up[c] for c in deals.columns])


def preset_selection(deals: DataFrame, presets: DataFrame) -> DataFrame:
    """(preset_id, deal_id) for every deal each preset selects."""
    return select_deals(deals.select("deal_id", "announced_year", *PRESET_FACET_LISTS.values(), "acquirer", "target_or_partner"), presets).select("preset_id", "deal_id")


def filter_year_range(deals: DataFrame, presets: DataFrame) -> DataFrame:
    """(preset_id, deal_id) for deals inside each preset's inclusive year range only."""
    return select_deals(deals.select("deal_id", "announced_year"), presets, (YEAR,)).select("preset_id", "deal_id")


def filter_facets(deals: DataFrame, presets: DataFrame) -> DataFrame:
    """(preset_id, deal_id) for deals matching each preset's four facet lists only."""
    cols = ["deal_id", *PRESET_FACET_LISTS.values()]
    return select_deals(deals.select(*cols), presets, (FACETS,)).select("preset_id", "deal_id")


def filter_party(deals: DataFrame, presets: DataFrame) -> DataFrame:
    """(preset_id, deal_id) for deals where a listed company is either party."""
    cols = ["deal_id", "acquirer", "target_or_partner"]
    return select_deals(deals.select(*cols), presets, (PARTIES,)).select("preset_id", "deal_id")


def filter_disclosed(selected: DataFrame) -> DataFrame:
    """Selected deals whose value is disclosed (zero included)."""
    return selected.where(F.col("deal_value_disclosed")).select("preset_id", "deal_id", "deal_value_usd_m")


def filter_by_name(deals: DataFrame, presets: DataFrame, lookups: DataFrame) -> DataFrame:
    """(lookup_id, deal_id, announced_date): deals in the lookup's preset with exactly that name.

    Deals are first cut down to the names that are asked for (a semi-join on the
    lookups' distinct names), so the preset predicates run on few rows.
    """
    asked = lookups.select("deal_name").distinct()
    candidates = deals.join(asked, "deal_name", "left_semi")
    selected = select_deals(candidates, presets)
    return (
        lookups.select("lookup_id", "preset_id", "deal_name")
        .join(selected, ["preset_id", "deal_name"])
        .select("lookup_id", "deal_id", "announced_date")
    )


def deal_detail(deals: DataFrame, presets: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per lookup with a match: the newest matching deal (ties: smallest deal_id)."""
    from dealscope.functions.ranking import first_by, newest_first

    matches = filter_by_name(deals, presets, lookups)
    best = matches.groupBy("lookup_id").agg(
        first_by(F.col("deal_id"), newest_first(F.col("announced_date")), F.col("deal_id")).alias("deal_id")
    )
    shown = deals.select("deal_id", "deal_name", "strategic_rationale", "source_name", "source_url", "status")
    return best.join(shown, "deal_id").select(
        "lookup_id", "deal_id", "deal_name", "strategic_rationale", "source_name", "source_url", "status"
    )


def lookup_hit_rate(deals: DataFrame, presets: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per preset id in the lookups: requests, matched, ambiguous and hit percentage."""
    per_lookup = filter_by_name(deals, presets, lookups).groupBy("lookup_id").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return (
        lookups.select("lookup_id", "preset_id")
        .join(per_lookup, "lookup_id", "left")
        .groupBy("preset_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("hits") >= 1).alias("matched"),
            F.count_if(F.col("hits") >= 2).alias("ambiguous"),
        )
        .withColumn("hit_pct", F.lit(100.0) * F.col("matched") / F.col("requests"))
    )


DEAL_LOG_COLUMNS = [
    "deal_id",
    "announced_date",
    "deal_name",
    "acquirer",
    "target_or_partner",
    "deal_type",
    "capability_area",
    "region",
    "deal_value_usd_m_disclosed",
    "build_buy_partner",
    "status",
]


def deal_log(deals: DataFrame, presets: DataFrame) -> DataFrame:
    """Per preset, the display columns of its deals numbered newest first (ties: deal_id).

    All deals are sorted once, and every preset's deals are numbered along this one order.
    """
    shown = deals.select(
        *[c for c in DEAL_LOG_COLUMNS if c != "deal_value_usd_m_disclosed"],
        F.col("deal_value_usd_m").alias("deal_value_usd_m_disclosed"),
        "announced_year",
    )
    return number_selections(
        shown,
        [F.col("announced_date").desc(), F.col("deal_id").asc()],
        lambda ordered: select_deals(ordered.drop("deal_name", "deal_value_usd_m_disclosed", "status"), presets),
        "preset_id",
    ).select("preset_id", "position", *DEAL_LOG_COLUMNS)
