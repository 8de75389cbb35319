"""Clusters, sketches, rankings and arrival order checked against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dealscope.operators import batches, graph, ordering, sketches
from rows import deals


def _random_deals(spark, n, companies, seed):
    rnd = random.Random(seed)
    names = [f"Co{i:04d}" for i in range(companies)]
    rows = []
    for _ in range(n):
        a = rnd.choice(names[:5]) if rnd.random() < 0.3 else rnd.choice(names)  # a few hot acquirers
        rows.append({
            "acquirer": a,
            "target_or_partner": rnd.choice(names),
            "announced_date": dt.date(rnd.randint(2000, 2026), rnd.randint(1, 12), 1),
            "deal_value_disclosed": rnd.random() < 0.6,
            "deal_value_usd_m": float(rnd.randint(1, 5000)),
        })
    return deals(spark, *rows)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    d = _random_deals(spark, 300, 400, seed=7)
    rows = d.select("acquirer", "target_or_partner").collect()
    nodes = {r[0] for r in rows} | {r[1] for r in rows}
    expected = _union_find([(r[0], r[1]) for r in rows], nodes)
    got = {r["company"]: (r["cluster_id"], r["cluster_size"]) for r in graph.party_components(d).collect()}
    assert got == expected


def test_company_dealing_with_itself_is_alone(spark):
    d = deals(spark, {"acquirer": "Solo", "target_or_partner": "Solo"}, {"acquirer": "A", "target_or_partner": "B"})
    got = {r["company"]: (r["cluster_id"], r["cluster_size"]) for r in graph.party_components(d).collect()}
    assert got == {"Solo": ("Solo", 1), "A": ("A", 2), "B": ("A", 2)}


def test_distinct_estimates(spark):
    d = _random_deals(spark, 3000, 2000, seed=3).withColumn("preset_id", F.lit(1))
    presets = spark.createDataFrame([(1,), (2,)], "preset_id bigint")
    got = {r["preset_id"]: r for r in sketches.approx_companies_by_preset(d, presets).collect()}
    rows = d.select("acquirer", "target_or_partner").collect()
    true = len({r[0] for r in rows} | {r[1] for r in rows})
    assert abs(got[1]["companies"] - true) <= 0.03 * true
    assert (got[2]["deal_count"], got[2]["companies"]) == (0, 0.0)
    small = sketches.approx_distinct_targets(d).collect()
    exact = {}
    for r in d.select("acquirer", "announced_year", "target_or_partner").collect():
        exact.setdefault((r[0], r[1]), set()).add(r[2])
    for r in small:
        n = len(exact[(r["acquirer"], r["announced_year"])])
        assert r["distinct_targets"] == n if n < 100 else abs(r["distinct_targets"] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    d = _random_deals(spark, 2000, 50, seed=5)
    got = sketches.approx_value_quantiles(d.withColumn("capability_area", F.lit("X"))).first()
    values = sorted(r[0] for r in d.where("deal_value_disclosed").select("deal_value_usd_m").collect())
    n = len(values)
    assert got["disclosed_count"] == n
    for q, v in ((0.5, got["p50_usd_m"]), (0.9, got["p90_usd_m"])):
        at_or_below = sum(1 for x in values if x <= v)
        assert v in values
        assert q * n - 0.01 * n - 1 <= at_or_below <= q * n + 0.01 * n + 1


def test_frequent_acquirers(spark):
    d = _random_deals(spark, 2000, 500, seed=11)
    n = d.count()
    counts = {r[0]: r[1] for r in d.groupBy("acquirer").count().collect()}
    got = {r["acquirer"]: r["est_deals"] for r in sketches.frequent_acquirers(d).collect()}
    for a, c in counts.items():
        if c >= 0.01 * n:
            assert abs(got[a] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert a not in got


def test_numbering_and_top_k_match_windows(spark):
    d = _random_deals(spark, 500, 60, seed=2).select("acquirer", "deal_id", "announced_date")
    order = [F.col("announced_date").desc(), F.col("deal_id").asc()]
    numbered = ordering.number_within_groups(d, ["acquirer"], order)
    w = Window.partitionBy("acquirer").orderBy(*order)
    expected = d.withColumn("position", F.row_number().over(w))
    assert sorted(map(tuple, numbered.collect())) == sorted(map(tuple, expected.collect()))
    top = ordering.top_k_within_groups(d, ["acquirer"], order, 3, spread_col="deal_id", buckets=7)
    want = expected.where("position <= 3").withColumnRenamed("position", "rank")
    assert sorted(map(tuple, top.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_late_batches_match_all_pairs(spark):
    rnd = random.Random(9)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(200):
        at = start + dt.timedelta(hours=6 * i)
        if rnd.random() < 0.1:
            at += dt.timedelta(days=rnd.randint(1, 20), seconds=rnd.randint(0, 86399))
        rows.append((1000 + 3 * i, at))
    arrivals = spark.createDataFrame(rows, "batch_id bigint, received_at timestamp")
    got = {r["batch_id"]: (r["overtaken_by"], r["delay_seconds"]) for r in batches.late_batches(arrivals).collect()}
    expected = {}
    for b, t in rows:
        later = [u for c, u in rows if c > b and u < t]
        if later:
            expected[b] = (len(later), int((t - min(later)).total_seconds() // 1))
    assert got == expected
