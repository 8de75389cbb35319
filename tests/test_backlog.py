"""Backlog of deliveries not yet in the stored table, by age, and the regional value trend."""

from __future__ import annotations

import datetime as dt

from dealscope.operators import batches
from dealscope.sources.feed import scan_raw_feed
from rows import deals, feed

NOW = dt.datetime(2025, 3, 1, 12, 0, 0)


def test_latest_version_decides_and_ages_are_bucketed(spark):
    book = deals(spark, {"deal_id": "D1"}, {"deal_id": "D2"}, {"deal_id": "D3"})
    old = feed(
        spark,
        {"deal_id": "D1", "status": "Pending"},  # changed, then changed back below
        {"deal_id": "D2", "status": "Pending"},  # changed and still waiting
        {"deal_id": "D9"},  # new, waiting since the old delivery
        batch_id=1,
        received=NOW - dt.timedelta(days=40),
    )
    recent = feed(
        spark,
        {"deal_id": "D1"},  # back to the stored row: nothing waits
        {"deal_id": "D3"},  # same as stored
        {"deal_id": "D8"},  # new
        {"deal_id": "D7", "strategic_rationale": "short"},  # failing row, never waits
        batch_id=2,
        received=NOW - dt.timedelta(days=3),
    )
    newest = feed(spark, {"deal_id": "D6", "region": "Asia-Pacific"}, batch_id=3, received=NOW)
    rows = scan_raw_feed(old.unionByName(recent).unionByName(newest))
    got = {(r["age_bucket"], r["change_kind"]): r for r in batches.feed_backlog_by_age(rows, book).collect()}
    assert {k: r["deals"] for k, r in got.items()} == {
        ("30 days or more", "changed"): 1,
        ("30 days or more", "new"): 1,
        ("1 to 7 days", "new"): 1,
        ("under 1 day", "new"): 1,
    }
    assert got[("30 days or more", "new")]["max_age_days"] == 40.0
    assert got[("1 to 7 days", "new")]["oldest_received_at"] == NOW - dt.timedelta(days=3)


def test_region_trend_counts_gap_years_as_zero(spark):
    from dealscope.operators import profiles

    book = deals(
        spark,
        {"region": "Europe", "announced_date": dt.date(2020, 1, 5), "deal_value_disclosed": True, "deal_value_usd_m": 0.1},
        {"region": "Europe", "announced_date": dt.date(2020, 6, 5), "deal_value_disclosed": True, "deal_value_usd_m": 0.2},
        {"region": "Europe", "announced_date": dt.date(2021, 2, 1), "deal_value_disclosed": False, "deal_value_usd_m": 0.0},
        {"region": "Europe", "announced_date": dt.date(2023, 3, 1), "deal_value_disclosed": True, "deal_value_usd_m": 50.0},
        {"region": "Asia-Pacific", "announced_date": dt.date(2021, 3, 1), "deal_value_disclosed": True, "deal_value_usd_m": 10.0},
        {"region": "Asia-Pacific", "announced_date": dt.date(2022, 3, 1), "deal_value_disclosed": True, "deal_value_usd_m": 15.0},
    )
    got = {(r["region"], r["announced_year"]): r for r in profiles.region_value_trend(book).collect()}
    assert sorted(got) == [("Asia-Pacific", 2021), ("Asia-Pacific", 2022), ("Europe", 2020), ("Europe", 2021), ("Europe", 2023)]
    # Exact decimal sum: 0.1 + 0.2 is 0.3, not 0.30000000000000004.
    assert got[("Europe", 2020)]["disclosed_value_usd_m"] == 0.3
    assert got[("Europe", 2020)]["change_pct"] is None
    # A year with deals but nothing disclosed has value 0 and a -100% change.
    assert (got[("Europe", 2021)]["deal_count"], got[("Europe", 2021)]["disclosed_count"]) == (1, 0)
    assert got[("Europe", 2021)]["disclosed_value_usd_m"] == 0.0
    assert got[("Europe", 2021)]["change_pct"] == -100.0
    # 2022 has no Europe deal: 2023 compares against zero.
    assert got[("Europe", 2023)]["prev_value_usd_m"] == 0.0
    assert got[("Europe", 2023)]["change_pct"] is None
    assert got[("Asia-Pacific", 2022)]["change_pct"] == 50.0
