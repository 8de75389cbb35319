"""The stored table: full refresh, rejected loads, completeness, declared-schema reads."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from dealscope.operators import batches, validation
from dealscope.schema import DEAL_FIELDS
from dealscope.session import written
from dealscope.sources import deal_table
from dealscope.sources.feed import read_feed, scan_raw_feed
from rows import deals, feed, raw_row


def _ids(df):
    return sorted(r["deal_id"] for r in df.collect())


def test_refresh_replaces_contents_and_drops_years(spark, scratch):
    path = f"{scratch}/table"
    deal_table.write_deal_table(deals(spark, {}, {"announced_date": __import__("datetime").date(2011, 1, 1)}), path)
    assert _ids(deal_table.read_deal_table(spark, path)) == ["D1", "D2"]
    deal_table.write_deal_table(deals(spark, {}), path)
    deal_table.write_deal_table(deals(spark, {}), path)
    again = deal_table.read_deal_table(spark, path)
    assert _ids(again) == ["D1"]
    current = deal_table.current_snapshot(spark, path)
    assert sorted(os.listdir(current)) == ["._SUCCESS.crc", "_SUCCESS", "announced_year=2020"]
    assert again.schema == deal_table.STORED_SCHEMA


def test_rejected_load_keeps_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    good = scan_raw_feed(feed(spark, {}, {}))
    first = validation.full_refresh_load(spark, good, path).first()
    assert (first["loaded"], first["rows_written"]) == (True, 2)
    bad = scan_raw_feed(feed(spark, {}, {"deal_id": "D1"}, {"status": "Done"}))
    verdict = validation.full_refresh_load(spark, bad, path).first()
    assert (verdict["total_rows"], verdict["failed_rows"], verdict["duplicate_ids"]) == (3, 1, 1)
    assert (verdict["loaded"], verdict["rows_written"]) == (False, 0)
    assert _ids(deal_table.read_deal_table(spark, path)) == ["D1", "D2"]


def test_incomplete_folder_counts_as_absent(spark, scratch):
    path = f"{scratch}/table"
    os.makedirs(path)
    loads = []

    def load():
        loads.append(1)
        deal_table.write_deal_table(deals(spark, {}), path)

    assert _ids(deal_table.ensure_deal_table(spark, path, load)) == ["D1"]
    assert _ids(deal_table.ensure_deal_table(spark, path, load)) == ["D1"]
    assert loads == [1]


def test_plain_parquet_files_are_a_table_unless_still_being_written(spark, scratch):
    path = f"{scratch}/table"
    deals(spark, {}, {}).repartition(2).write.parquet(f"{path}/region=all")
    for name in ("_SUCCESS", "._SUCCESS.crc"):  # most other tools leave no marker
        os.remove(f"{path}/region=all/{name}")

    def load():
        raise AssertionError("the table is complete")

    assert deal_table.table_is_complete(spark, path) and deal_table.current_snapshot(spark, path) == path
    assert len(deal_table.ensure_deal_table(spark, path, load).unpersist().collect()) == 2
    os.makedirs(f"{path}/_temporary/0")
    assert not deal_table.table_is_complete(spark, path)


def test_empty_table_reads_with_schema(spark, scratch):
    path = f"{scratch}/table"
    deal_table.write_deal_table(deals(spark, {}).limit(0), path)
    empty = deal_table.read_deal_table(spark, path)
    assert empty.count() == 0 and empty.schema == deal_table.STORED_SCHEMA


def test_missing_stored_column_fails(spark, scratch):
    path = f"{scratch}/partial"
    deals(spark, {}).drop("region").write.parquet(path)
    with pytest.raises(deal_table.MissingColumnsError):
        deal_table.read_deal_table(spark, path)


def test_a_write_that_stops_midway_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    deal_table.write_deal_table(deals(spark, {}), path)
    broken = deals(spark, {}, {}).withColumn("deal_name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        deal_table.write_deal_table(broken, path)
    os.makedirs(f"{path}/snapshot-0000000009/announced_year=2020")  # an executor's leftovers, never committed
    assert _ids(deal_table.read_deal_table(spark, path)) == ["D1"]
    deal_table.write_deal_table(deal_table.read_deal_table(spark, path).unionByName(deals(spark, {}, {}).where("deal_id = 'D2'")), path)
    assert _ids(deal_table.read_deal_table(spark, path)) == ["D1", "D2"]


def test_shared_table_serves_new_rows_after_refresh(spark, scratch):
    path = f"{scratch}/table"
    deal_table.write_deal_table(deals(spark, {}), path)
    shared = deal_table.SharedDealTable(spark, path)
    old = shared.deals
    assert _ids(old) == ["D1"] and old.is_cached
    deal_table.write_deal_table(deals(spark, {}, {}), path)
    assert _ids(shared.refresh()) == ["D1", "D2"] and not old.is_cached
    shared.release()


def test_batches_are_applied_once_and_resume(spark, scratch):
    path = f"{scratch}/table"
    base = deals(spark, {}, {})
    first = feed(spark, {"status": "Pending"}, batch_id=1)
    second = feed(spark, {"status": "Blocked", "deal_id": "D3"}, batch_id=2)
    refused = feed(spark, {"status": "Done"}, batch_id=3)
    batches.publish_accepted_batches(scan_raw_feed(first.unionByName(refused)), path, base)
    assert [r.batch_id for r in deal_table.applied_batches(spark, path).collect()] == [1]
    # someone corrects D1 by hand-made rows; a repeated run must not apply batch 1 over it again
    fixed = deal_table.read_deal_table(spark, path).replace({"Pending": "Unwound"}, subset=["status"])
    deal_table.write_deal_table(fixed, path, applied=deal_table.applied_batches(spark, path))
    for _ in range(2):
        batches.publish_accepted_batches(scan_raw_feed(first.unionByName(second)), path, base)
    got = {r.deal_id: r.status for r in deal_table.read_deal_table(spark, path).collect()}
    assert got == {"D1": "Unwound", "D2": "Completed", "D3": "Blocked"}
    assert sorted(r.batch_id for r in deal_table.applied_batches(spark, path).collect()) == [1, 2]


def test_rows_are_not_checked_again_to_merge_accepted_batches(spark, scratch):
    accepted = feed(spark, {"status": "Pending"}, batch_id=1)
    refused = feed(spark, {"status": "Blocked"}, {"deal_id": "D9", "status": "Done"}, batch_id=2)
    unnumbered = feed(spark, {"status": "Unwound"}, batch_id=None)
    accepted.unionByName(refused).unionByName(accepted).unionByName(unnumbered).write.parquet(f"{scratch}/feed")
    rows = scan_raw_feed(read_feed(spark, f"{scratch}/feed"))
    merged = batches.merge_accepted_batches(deals(spark, {}, {}), rows, written(batches.batch_gate(rows), "verdicts"))
    assert {r.deal_id: r.status for r in merged.collect()} == {"D1": "Pending", "D2": "Completed"}
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi, (batch_id" in plan and "length(" not in plan  # only the check of a row measures its rationale


def _write_csv(path, header, *rows, line_end="\r\n"):
    with open(path, "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out, lineterminator=line_end)
        writer.writerow(header)
        writer.writerows([row.get(c, "") for c in header] for row in rows)


def test_csv_files_with_different_headers_load_as_one_delivery(spark, scratch):
    # made-up cells with the characters that CSV has to quote
    awkward = ' Alpha, "Beta"\r\nand\nGamma\\ '
    folder, table = f"{scratch}/csv files", f"{scratch}/table"
    os.makedirs(folder)
    _write_csv(f"{folder}/a.csv", DEAL_FIELDS, raw_row(deal_id="D1", deal_name=awkward), raw_row(deal_id="D2"))
    _write_csv(f"{folder}/b.csv", ["note", *reversed(DEAL_FIELDS)], raw_row(deal_id="D3", region="Asia", note="x", deal_name=awkward), line_end="\n")
    assert validation.load_csv_files(spark, folder, table) == 3
    got = {r.deal_id: r for r in deal_table.read_deal_table(spark, table).collect()}
    assert sorted(got) == ["D1", "D2", "D3"]
    assert got["D1"].deal_name == got["D3"].deal_name == awkward and got["D3"].region == "Asia" and got["D3"].status == "Completed"

    _write_csv(f"{folder}/c.csv", DEAL_FIELDS, raw_row(deal_id="D4", status="Done"), raw_row(deal_id="D1"))
    with pytest.raises(validation.ValidationError) as refused:
        validation.load_csv_files(spark, folder, table)
    assert (refused.value.failed_rows, refused.value.total_rows) == (1, 5)
    assert len(deal_table.read_deal_table(spark, table).collect()) == 3


def test_a_load_without_rows_is_refused(spark, scratch):
    folder, table = f"{scratch}/csv", f"{scratch}/table"
    os.makedirs(folder)
    _write_csv(f"{folder}/a.csv", DEAL_FIELDS)
    deal_table.write_deal_table(deals(spark, {}), table)
    with pytest.raises(validation.ValidationError, match="no rows"):
        validation.load_csv_files(spark, folder, table)
    assert _ids(deal_table.read_deal_table(spark, table)) == ["D1"]
