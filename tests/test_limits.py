"""Values and deliveries at the edges: line breaks after numbers, huge and tiny money, late copies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealscope.functions.coerce import parse_iso_date, parse_number
from dealscope.operators import metrics, sketches, validation
from dealscope.sources import deal_table
from dealscope.sources.feed import scan_raw_feed
from rows import deals, feed


@pytest.mark.parametrize("ending", ["\n", "\r\n", " ", "\u0085", " "])
def test_nothing_may_follow_a_date_or_number(spark, ending):
    row = spark.createDataFrame([("2019-02-03", "-12.5")], "d string, n string")
    assert row.select(parse_iso_date(F.col("d")), parse_number(F.col("n"))).first() == (dt.date(2019, 2, 3), -12.5)
    late = row.select(parse_iso_date(F.concat("d", F.lit(ending))), parse_number(F.concat("n", F.lit(ending)))).first()
    assert tuple(late) == (None, None)


def test_money_of_any_size_is_summed(spark):
    values = [1e25, 4e-7, 4e-7]
    rows = deals(spark, *[{"deal_value_usd_m": v, "deal_value_disclosed": True, "region": "A" if v > 1 else "B"} for v in values])
    found = {r.region: r.total for r in rows.groupBy("region").agg(metrics.disclosed_value().alias("total")).collect()}
    assert found == {"A": pytest.approx(1e25), "B": pytest.approx(8e-7)}
    assert metrics.kpis_by(rows, ["region"]).where("region = 'B'").first().disclosed_value_usd_m == pytest.approx(8e-7)


def test_distinct_targets_are_exact(spark):
    rows = deals(spark, *[{"target_or_partner": f"T{i % 99}"} for i in range(200)])
    assert [(r.deal_count, r.distinct_targets) for r in sketches.approx_distinct_targets(rows).collect()] == [(200, 99.0)]


def test_copies_are_folded_without_shuffling_other_batches(spark):
    first, second = feed(spark, {}, {}, batch_id=1), feed(spark, {}, {}, {}, batch_id=2)
    rows = scan_raw_feed(first.unionByName(second).unionByName(second))
    assert sorted((r.batch_id, r.row_index) for r in rows.collect()) == [(1, 0), (1, 1), (2, 0), (2, 1), (2, 2)]


def test_refused_load_raises(spark, scratch):
    rows = scan_raw_feed(feed(spark, {}, {"deal_id": "D1"}, {"status": "Done"}))
    path = f"{scratch}/table"
    with pytest.raises(validation.ValidationError, match="1 of 3 rows failed"):
        deal_table.ensure_deal_table(spark, path, lambda: validation.require_loaded(validation.full_refresh_load(spark, rows, path)))
