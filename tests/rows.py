"""Builders of small deal, preset and feed rows for unit tests (all names are made up)."""

from __future__ import annotations

import datetime as dt

from dealscope.schema import DEAL_FIELDS, FEED_SCHEMA, PRESET_SCHEMA, STORED_SCHEMA

BASE_DEAL = {
    "deal_id": "D1",
    "announced_date": dt.date(2020, 5, 1),
    "deal_name": "Alpha Codeshare",
    "acquirer": "Alpha Air",
    "target_or_partner": "Beta Air",
    "deal_type": "Codeshare",
    "capability_area": "MRO",
    "region": "Europe",
    "deal_value_usd_m": 0.0,
    "deal_value_disclosed": False,
    "strategic_rationale": "Extends the network into new markets.",
    "build_buy_partner": "Partner",
    "source_name": "Press release",
    "source_url": "https://example.test/a",
    "status": "Completed",
}


def deals(spark, *overrides):
    out = []
    for i, o in enumerate(overrides):
        row = dict(BASE_DEAL, deal_id=f"D{i + 1}")
        row.update(o)
        row["announced_year"] = row["announced_date"].year if row["announced_date"] else None
        out.append(tuple(row[f.name] for f in STORED_SCHEMA.fields))
    return spark.createDataFrame(out, STORED_SCHEMA)


BASE_RAW = {
    "deal_id": "D1",
    "announced_date": "2020-05-01",
    "deal_name": "Alpha Codeshare",
    "acquirer": "Alpha Air",
    "target_or_partner": "Beta Air",
    "deal_type": "Codeshare",
    "capability_area": "MRO",
    "region": "Europe",
    "deal_value_usd_m": "0",
    "deal_value_disclosed": "False",
    "strategic_rationale": "Extends the network into new markets.",
    "build_buy_partner": "Partner",
    "source_name": "Press release",
    "source_url": "https://example.test/a",
    "status": "Completed",
}


def raw_row(**changes):
    """One delivered row as text cells."""
    return {**BASE_RAW, **changes}


def feed(spark, *overrides, batch_id=1, received=dt.datetime(2025, 1, 1, 12, 0, 0)):
    out = []
    for i, o in enumerate(overrides):
        row = dict(BASE_RAW, deal_id=f"D{i + 1}")
        row.update({"batch_id": batch_id, "row_index": i, "received_at": received})
        row.update(o)
        out.append(tuple(row[f.name] for f in FEED_SCHEMA.fields))
    return spark.createDataFrame(out, FEED_SCHEMA)


def presets(spark, *rows):
    cols = [f.name for f in PRESET_SCHEMA.fields]
    out = []
    for i, r in enumerate(rows):
        base = {c: None for c in cols}
        base.update({"preset_id": i + 1, "preset_name": f"P{i + 1}"})
        base.update(r)
        out.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(out, PRESET_SCHEMA)


__all__ = ["DEAL_FIELDS", "deals", "feed", "presets", "raw_row"]
