"""Deals written as CSV files and loaded again, and batches that were delivered more than once."""

from __future__ import annotations

import datetime as dt

from dealscope.operators.validation import load_csv_files
from dealscope.schema import DEAL_FIELDS
from dealscope.sources import deal_files, deal_table
from dealscope.sources.feed import redelivered_batches, scan_raw_feed
from rows import deals, feed

#: Made-up cells with everything that CSV has to quote, and outer white space.
AWKWARD = [' a, "b" ', '"', '""', "\\", 'c\\"d', "e\nf", "g\r\nh", "\r", "i\t", " é\u0085", "NA"]


def test_files_keep_every_character_and_load_again(spark, scratch):
    years = [dt.date(y, 3, 1) for y in (1, 987, 2020)]
    book = deals(
        spark,
        *[{"deal_name": text, "source_url": text, "announced_date": years[i % 3]} for i, text in enumerate(AWKWARD)],
        *[{"deal_value_usd_m": v, "deal_value_disclosed": True} for v in (0.1, 1e22, 1.7976931348623157e308, 5e-324, 12345678.25)],
    )
    deal_files.write_deal_files(book, f"{scratch}/all")
    text = {r.deal_id: r for r in deal_files.read_deal_files(spark, f"{scratch}/all").collect()}
    stored = {r.deal_id: r for r in book.collect()}
    assert {i: (r.deal_name, r.source_url, float(r.deal_value_usd_m), r.deal_value_disclosed) for i, r in text.items()} == {
        i: (r.deal_name, r.source_url, r.deal_value_usd_m, str(r.deal_value_disclosed)) for i, r in stored.items()
    }
    assert {r.announced_date for r in text.values()} == {"0001-03-01", "0987-03-01", "2020-03-01", "2020-05-01"}

    whole = book.where("deal_name != 'NA'")  # a missing-value token fails a load
    deal_files.write_deal_files(whole, f"{scratch}/loadable")
    assert load_csv_files(spark, f"{scratch}/loadable", f"{scratch}/table") == len(stored) - 1
    loaded = deal_table.read_deal_table(spark, f"{scratch}/table")
    assert sorted(loaded.collect()) == sorted(whole.collect())


def test_an_empty_text_stays_empty(spark, scratch):
    deal_files.write_deal_files(deals(spark, {"region": ""}), f"{scratch}/files")
    row = deal_files.read_deal_files(spark, f"{scratch}/files").first()
    assert row.region == "" and None not in [row[c] for c in DEAL_FIELDS]


def test_copies_are_folded_however_often_a_batch_came(spark):
    once, twice, thrice, partly = (feed(spark, *[{}] * n, batch_id=n) for n in (1, 2, 3, 4))
    far = feed(spark, {"row_index": 70_000}, {"row_index": 5}, batch_id=5)
    delivered = once.unionByName(far).unionByName(partly).unionByName(partly.where("row_index = 2"))
    for batch, times in ((twice, 2), (thrice, 3)):
        for _ in range(times):
            delivered = delivered.unionByName(batch)
    assert sorted(r.batch_id for r in redelivered_batches(delivered.repartition(3)).collect()) == [2, 3, 4]
    rows = scan_raw_feed(delivered.repartition(3)).collect()
    assert sorted((r.batch_id, r.row_index) for r in rows) == sorted(
        [(n, i) for n in (1, 2, 3, 4) for i in range(n)] + [(5, 5), (5, 70_000)]
    )
