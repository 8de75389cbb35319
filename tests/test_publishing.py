"""History, likely repeats, comparable deals and neighbours, against rows worked out by hand or row by row."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from dealscope.operators import batches, metrics, profiles
from dealscope.operators.ordering import large_groups, with_neighbours
from dealscope.operators.validation import conform_columns
from dealscope.sources.feed import scan_raw_feed
from rows import deals, feed, presets

MONDAY = dt.datetime(2025, 1, 6)


@pytest.mark.parametrize("most", [1, 500, 100_000])
def test_neighbours_of_a_group_that_fills_many_ranges(spark, most):
    rng = random.Random(5)
    keys = [("big", n) for n in range(900)] + [(f"g{n % 40}", n) for n in range(200)]
    rng.shuffle(keys)
    rows = spark.createDataFrame(keys, "g string, n int")
    ordered = with_neighbours(rows, ["g"], ["n"], ["n"], large_groups(rows, ["g"], most))
    by_group: dict[str, list[int]] = {}
    for group, n in sorted(keys):
        by_group.setdefault(group, []).append(n)
    want = {
        (group, n): (i + 1, ns[i - 1] if i else None, ns[i + 1] if i + 1 < len(ns) else None)
        for group, ns in by_group.items()
        for i, n in enumerate(ns)
    }
    got = {(r.g, r.n): (r.position, r.previous and r.previous.n, r.next and r.next.n) for r in ordered.collect()}
    assert got == want


def _delivered(spark):
    """D1 unchanged, then blocked, then blocked again; D9 is new; a failing row of D2 changes nothing."""
    first = feed(spark, {}, {"deal_id": "D9"}, {"deal_id": "D2", "status": "Done"}, batch_id=1, received=MONDAY)
    second = feed(spark, {"status": "Blocked"}, batch_id=2, received=MONDAY + dt.timedelta(days=1))
    third = feed(spark, {"status": "Blocked"}, batch_id=3, received=MONDAY + dt.timedelta(days=2))
    return scan_raw_feed(first.unionByName(second).unionByName(second).unionByName(third))


def _exchanged_by(df):
    """The first key of each exchange of rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sorted(re.findall(r"Exchange \w+\((\w+)#", plan))


def test_rows_are_exchanged_once_to_order_the_versions_of_a_deal(spark):
    rows = _delivered(spark)
    copies = _exchanged_by(rows)
    assert _exchanged_by(batches.deal_versions(rows)) == sorted([*copies, "deal_id"])
    assert _exchanged_by(batches.deal_history(rows, deals(spark, {}, {}))) == sorted([*copies, "deal_id"])


def test_history_keeps_each_state_once(spark):
    history = batches.deal_history(_delivered(spark), deals(spark, {}, {}))
    got = sorted((r.deal_id, r.version, r.status, r.valid_from, r.valid_to) for r in history.collect())
    tuesday = MONDAY + dt.timedelta(days=1)
    assert got == [
        ("D1", 1, "Completed", None, tuesday),
        ("D1", 2, "Blocked", tuesday, None),
        ("D2", 1, "Completed", None, None),
        ("D9", 1, "Completed", MONDAY, None),
    ]


def test_latest_deals_and_what_changed_for_presets(spark):
    old = deals(spark, {}, {})
    new = batches.latest_deals(_delivered(spark), old)
    assert sorted((r.deal_id, r.status) for r in new.collect()) == [("D1", "Blocked"), ("D2", "Completed"), ("D9", "Completed")]
    changes = metrics.selection_changes(new, old, presets(spark, {}, {"regions": []})).collect()
    assert [tuple(r) for r in changes] == [(1, 1, 0, 1)]


@pytest.mark.parametrize("most", [0, 3, 1000])
def test_likely_repeats_ignore_order_case_and_space(spark, most):
    book = deals(
        spark,
        {"announced_date": dt.date(2020, 1, 31), "acquirer": "beta  air ", "target_or_partner": "ALPHA AIR"},  # 91 days
        {"announced_date": dt.date(2020, 2, 1), "acquirer": "beta  air ", "target_or_partner": "ALPHA AIR"},  # 90 days
        {"announced_date": dt.date(2020, 7, 30)},  # 90 days later
        {"deal_type": "Joint Venture"},
        {"target_or_partner": "Beta Air/Gamma"},
    )
    new = conform_columns(scan_raw_feed(feed(spark, {"deal_id": "N1"})))
    got = sorted((r.deal_id, r.match_id, r.days_apart) for r in batches.match_new_deals(new, book, most=most).collect())
    assert got == [("N1", "D2", 90), ("N1", "D3", 90)]


def test_comparable_deals_are_earlier_known_and_latest_first(spark):
    day = dt.date(2020, 1, 1)
    priced = [{"announced_date": day, "deal_value_disclosed": True, "deal_value_usd_m": float(n)} for n in range(1, 8)]
    later = [
        {"announced_date": dt.date(2020, 1, 2), "deal_value_disclosed": True, "deal_value_usd_m": 100.0},
        {"announced_date": dt.date(2020, 1, 3)},
        {"announced_date": dt.date(2020, 1, 4), "deal_type": "Acquisition"},
    ]
    got = {r.deal_id: (r.comparable_ids, r.median_value_usd_m) for r in profiles.comparable_deals(deals(spark, *priced, *later)).collect()}
    assert len(got) == 10 and got["D1"] == ([], None) and got["D10"] == ([], None)
    assert got["D8"] == (["D1", "D2", "D3", "D4", "D5"], 3.0)
    assert got["D9"] == (["D8", "D1", "D2", "D3", "D4"], 3.0)


def test_partner_to_buy_counts_only_later_buys(spark):
    def deal(day, posture, swap=False, **more):
        parties = ("Beta", "Alpha") if swap else ("Alpha", "Beta")
        return {"announced_date": dt.date(2020, 1, day), "build_buy_partner": posture, "acquirer": parties[0], "target_or_partner": parties[1], **more}

    rows = deals(
        spark, deal(2, "Buy"), deal(2, "Partner"), deal(3, "Partner", swap=True), deal(9, "Buy", swap=True), deal(9, "Buy"),
        deal(9, "Partner"), deal(12, "Buy"), deal(1, "Partner", target_or_partner="Alpha"), deal(5, "Buy", target_or_partner="Alpha"),
    )
    got = [tuple(r) for r in profiles.partner_to_buy(rows).collect()]
    assert got == [("Alpha", "Beta", dt.date(2020, 1, 2), dt.date(2020, 1, 9), 7, 2, "D4")]


def test_source_sites(spark):
    links = ["HTTPS://News.Test", "https://news.test/", "http://news.test/a?b", "http://news.test/a?b", "https://news.test?x", "ftp://news.test/", "https:///x"]
    got = {r.site: tuple(r)[1:] for r in profiles.source_coverage(deals(spark, *[{"source_url": u} for u in links])).collect()}
    assert got == {"news.test": (5, 2, 2, 4), None: (2, 0, 0, 2)}
