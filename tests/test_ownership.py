"""Chains of owners with loops, and chains of reports of one deal (made-up companies)."""

from __future__ import annotations

import datetime as dt

from dealscope.operators import ownership
from rows import deals


def _takeover(owner, company, day=1, **more):
    return {"acquirer": owner, "target_or_partner": company, "deal_type": "Acquisition", "announced_date": dt.date(2020, 1, day), **more}


def test_chains_and_loops_of_owners(spark):
    chain = [_takeover(f"c{i + 1}", f"c{i}") for i in range(11)]
    loop = [_takeover("l2", "l1"), _takeover("l3", "l2"), _takeover("l1", "l3"), _takeover("l1", "outside")]
    other = [_takeover("old", "c0"), _takeover("c5", "c5", 9), _takeover("no", "c11", status="Pending"), _takeover("later", "old", 5), _takeover("first", "old", 2)]
    found = {r.company: (r.owner, r.ultimate_owner, r.levels) for r in ownership.ultimate_owners(deals(spark, *chain, *loop, *other)).collect()}
    for i in range(12):
        assert found[f"c{i}"] == (f"c{i + 1}" if i < 11 else None, "c11", 11 - i)
    assert {found[c][1:] for c in ("l1", "l2", "l3", "outside")} == {(None, None)} and found["outside"][0] == "l1"
    assert found["old"] == ("later", "later", 1) and found["no"] == (None, "no", 0)


def test_reports_in_a_chain_are_one_deal(spark):
    first = dt.date(2020, 1, 1)
    days = [0, 90, 180, 271, 271]
    reports = [{"announced_date": first + dt.timedelta(d), "status": f"s{i}"} for i, d in enumerate(days)]
    reports[0] |= {"deal_value_disclosed": True, "deal_value_usd_m": 5.0}
    reports[1] |= {"acquirer": " beta  AIR", "target_or_partner": "Alpha Air"}
    found = sorted(map(tuple, ownership.consolidate_deals(deals(spark, *reports)).collect()))
    assert found == [
        ("D3", first + dt.timedelta(180), "s2", first, ["D1", "D2", "D3"], 5.0),
        ("D4", first + dt.timedelta(271), "s3", first + dt.timedelta(271), ["D4", "D5"], 0.0),
    ]
