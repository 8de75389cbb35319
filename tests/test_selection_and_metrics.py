"""Preset semantics, broadcast and shuffled, and the tie rules of the dashboard metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealscope.operators import metrics, selection
from dealscope.functions.formatting import format_money, format_share
from dealscope.schema import PRESET_FACET_LISTS
from rows import deals, presets


def _deals(spark):
    return deals(
        spark,
        {"announced_date": dt.date(2008, 3, 1), "build_buy_partner": "Buy", "region": "Europe"},
        {"announced_date": dt.date(2008, 9, 1), "build_buy_partner": "Partner", "region": "europe"},
        {"announced_date": dt.date(2012, 1, 1), "target_or_partner": "Beta Air/Gamma Leasing", "capability_area": "MRO "},
        {"announced_date": dt.date(2015, 6, 1), "acquirer": "Delta Group", "deal_type": "Acquisition", "build_buy_partner": "Buy",
         "deal_value_disclosed": True, "deal_value_usd_m": 62.5, "capability_area": "Cargo"},
    )


PRESETS = [
    {},  # no condition: every deal
    {"year_from": 2010, "year_to": 2009},  # empty range
    {"year_from": 2008, "year_to": 2012},
    {"regions": []},  # empty list: nothing
    {"regions": ["Europe", "Europe"]},
    {"companies": []},  # empty company list: any
    {"companies": ["Beta Air"]},  # whole-name match only
    {"companies": ["Beta Air/Gamma Leasing", "Delta Group"]},
    {"capability_areas": ["MRO"], "postures": ["Buy", "Partner"]},
    {"deal_types": [None]},
]


def _selected(df):
    return sorted((r["preset_id"], r["deal_id"]) for r in df.collect())


def test_preset_semantics(spark):
    got = _selected(selection.preset_selection(_deals(spark), presets(spark, *PRESETS)))
    expected = (
        [(1, d) for d in ("D1", "D2", "D3", "D4")]
        + [(3, d) for d in ("D1", "D2", "D3")]
        + [(5, "D1"), (5, "D3"), (5, "D4")]
        + [(6, d) for d in ("D1", "D2", "D3", "D4")]
        + [(7, "D1"), (7, "D2"), (7, "D4")]
        + [(8, "D3"), (8, "D4")]
        + [(9, "D1"), (9, "D2")]
    )
    assert got == sorted(expected)


def _selects(preset, deal, conditions) -> bool:
    """Whether a preset row selects a deal row, condition by condition."""
    if selection.YEAR in conditions:
        year = deal.announced_year
        if preset.year_from is not None and (year is None or year < preset.year_from):
            return False
        if preset.year_to is not None and (year is None or year > preset.year_to):
            return False
    if selection.FACETS in conditions:
        for listed, column in PRESET_FACET_LISTS.items():
            if preset[listed] is not None and (deal[column] is None or deal[column] not in preset[listed]):
                return False
    if selection.PARTIES in conditions and preset.companies:
        return any(party is not None and party in preset.companies for party in (deal.acquirer, deal.target_or_partner))
    return True


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_selection_matches_row_by_row_check(spark, broadcast_bytes):
    odd = deals(
        spark,
        {"announced_date": None},
        {"acquirer": None, "target_or_partner": "Delta Group"},
        {"acquirer": "Delta Group", "target_or_partner": "Beta Air"},
        {"acquirer": "Beta Air", "target_or_partner": "Beta Air", "region": None},
    )
    d = _deals(spark).unionByName(odd)  # deal ids repeat
    p = presets(spark, *PRESETS, {"companies": ["Beta Air", "Delta Group", "Beta Air", None], "regions": ["Europe"]})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        for conditions in (selection.ALL_CONDITIONS, (selection.YEAR,), (selection.FACETS,), (selection.PARTIES,)):
            want = sorted((x.preset_id, y.deal_id) for x in p.collect() for y in d.collect() if _selects(x, y, conditions))
            assert _selected(selection.select_deals(d, p, conditions)) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_dominant_posture_tie_goes_to_newer(spark):
    d = _deals(spark).where(F.col("announced_year") == 2008).withColumn("preset_id", F.lit(1))
    got = metrics.dominant_posture(d).collect()
    assert [(r["capability_area"], r["dominant_posture"]) for r in got] == [("MRO", "Partner")]


def test_kpis_of_empty_and_full_selection(spark):
    p = presets(spark, {}, {"year_from": 2030})
    chosen = selection.select_deals(_deals(spark), p)
    got = {r["preset_id"]: r for r in metrics.kpi_summary(chosen, p).collect()}
    assert got[2]["deal_count"] == 0 and got[2]["disclosed_value_usd_m"] == 0.0
    assert got[2]["top_capability_area"] is None and got[2]["partner_share_pct"] is None
    assert got[1]["deal_count"] == 4 and got[1]["disclosed_value_usd_m"] == 62.5
    # MRO has 2 deals; "MRO " and "Cargo" one each
    assert got[1]["top_capability_area"] == "MRO"
    assert got[1]["partner_share_pct"] == 50.0
    labels = {r["preset_id"]: r for r in metrics.kpi_labels(metrics.kpi_summary(chosen, p)).collect()}
    assert (labels[1]["value_label"], labels[1]["share_label"]) == ("$62M", "50%")
    assert (labels[2]["value_label"], labels[2]["top_label"], labels[2]["share_label"]) == ("$0M", "—", "—")


def test_half_way_values_round_to_even(spark):
    df = spark.createDataFrame([(62.5, 62.5), (87.5, 87.5), (38518.4, 0.5), (1234567.5, None)], "v double, s double")
    got = [(r[0], r[1]) for r in df.select(format_money(F.col("v")), format_share(F.col("s"))).collect()]
    assert got == [("$62M", "62%"), ("$88M", "88%"), ("$38,518M", "0%"), ("$1,234,568M", "—")]


def test_top_area_tie_goes_to_newest_then_text(spark):
    d = deals(
        spark,
        {"capability_area": "B", "announced_date": dt.date(2020, 1, 1)},
        {"capability_area": "A", "announced_date": dt.date(2021, 1, 1)},
        {"capability_area": "C", "announced_date": dt.date(2021, 1, 1)},
    ).withColumn("preset_id", F.lit(1))
    assert metrics.kpis_by(d, ["preset_id"]).first()["top_capability_area"] == "A"


def test_readout_counts_and_positions(spark):
    chosen = selection.select_deals(_deals(spark), presets(spark, {}))
    got = [(r["capability_area"], r["deal_count"], r["position"]) for r in metrics.posture_readout(chosen).orderBy("position").collect()]
    assert got == [("MRO", 2, 1), ("Cargo", 1, 2), ("MRO ", 1, 3)]
