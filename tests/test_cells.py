"""Cells of deals: presets give the same metrics from cells as from their deals, and deals are read only for companies."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from dealscope.operators import cells, metrics, ordering, selection
from rows import deals, presets
from sql_oracle import frame_rows

PRESETS = [
    {}, {"year_from": 2010, "year_to": 2012}, {"regions": []}, {"regions": ["Europe", None], "postures": ["Buy"]}, {"companies": []},
    {"companies": ["A", "B"]}, {"companies": ["A", "A", None], "regions": ["Asia"], "year_from": 2011}, {"companies": ["nobody"]},
]


@pytest.fixture(scope="module")
def book(spark):
    rng = random.Random(5)
    return deals(spark, *[
        {
            "announced_date": dt.date(rng.randint(2009, 2013), rng.randint(1, 12), 3), "acquirer": rng.choice("ABC"),
            "target_or_partner": rng.choice(["A", "B", "D", None]), "region": rng.choice(["Europe", "Asia", None]),
            "capability_area": rng.choice(["MRO", "Cargo", "MRO "]), "build_buy_partner": rng.choice(["Buy", "Partner"]),
            "deal_value_disclosed": rng.random() < 0.4, "deal_value_usd_m": rng.choice([0.0, 12.25, 0.1, 3e16, 8e-7]),
        }
        for _ in range(200)
    ]).repartition(3).cache()


@pytest.mark.parametrize("metric", [
    metrics.count_by_capability, metrics.posture_mix, metrics.volume_by_year_type, metrics.value_by_region,
    metrics.dominant_posture, metrics.posture_readout, lambda rows: metrics.kpis_by(rows, ["preset_id"]),
])
def test_metrics_of_cells_equal_those_of_deals(spark, book, metric):
    chosen = presets(spark, *PRESETS)
    assert frame_rows(metric(cells.selected_cells(book, chosen))) == frame_rows(metric(selection.select_deals(book, chosen)))


def test_cells_do_not_grow_with_the_deals(spark, book):
    once, thrice = cells.deal_cells(book), cells.deal_cells(book.unionByName(book).unionByName(book))
    assert once.count() == thrice.count() <= 5 * 3 * 3 * 2
    assert thrice.groupBy().sum("deals").first()[0] == 600


def test_overlapping_selections_are_numbered_along_one_order(spark, book):
    chosen = presets(spark, *PRESETS)
    order = [book["announced_date"].desc(), book["deal_id"].asc()]
    found = ordering.number_selections(book, order, lambda rows: selection.select_deals(rows, chosen), "preset_id")
    assert found.columns == ["preset_id", "position", *book.columns]
    by_preset: dict = {}
    for row in selection.select_deals(book, chosen).collect():
        by_preset.setdefault(row.preset_id, []).append((-row.announced_date.toordinal(), row.deal_id))
    want = {(p, i + 1, key[1]) for p, keys in by_preset.items() for i, key in enumerate(sorted(keys))}
    assert {(r.preset_id, r.position, r.deal_id) for r in found.collect()} == want
