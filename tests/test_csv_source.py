"""Delivered CSV files read as text: quoted commas, doubled quotes, line breaks, header binding."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from dealscope.schema import DEAL_FIELDS
from dealscope.sources.feed import csv_files, read_feed_csv


def test_csv_round_trip_keeps_every_cell(spark, scratch):
    # made-up deal rows with the awkward cells delivery files contain
    rows = [
        {**{f: f"{f}-1" for f in DEAL_FIELDS}, "deal_name": 'Alpha, "Beta" JV', "strategic_rationale": "Line one\nline two, with comma"},
        {**{f: f"{f}-2" for f in DEAL_FIELDS}, "region": "", "source_url": "https://example.test/?a=1&b=2"},
    ]
    path = f"{scratch}/feed.csv"
    header = list(reversed(DEAL_FIELDS))  # columns bind by header name, not position

    def quote(v):
        return '"' + v.replace('"', '""') + '"'

    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(",".join(header) + "\n")
        for r in rows:
            out.write(",".join(quote(r[c]) for c in header) + "\n")
    got = sorted((tuple(r[c] for c in DEAL_FIELDS) for r in read_feed_csv(spark, path).collect()))
    want = sorted(tuple(r[c] or None for c in DEAL_FIELDS) for r in rows)
    assert got == want


def _write(path, header, rows, line_end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as out:
        csv.writer(out, lineterminator=line_end).writerows([header, *([r[c] for c in header] for r in rows)])


def _rows(name, n, **changes):
    """Made-up deals of one file."""
    return [{**{f: f"{name}-{f}-{i}" for f in DEAL_FIELDS}, "more": "x", **changes} for i in range(n)]


def test_plain_files_are_split_and_files_with_line_breaks_are_read_whole(spark, scratch):
    broken = "first line\nsecond, \"quoted\" line"
    delivered = {
        "plain.csv": (DEAL_FIELDS, _rows("plain", 4000), "\n"),
        "windows.csv": (["more", *DEAL_FIELDS[::-1]], _rows("windows", 5), "\r\n"),
        "some breaks.csv": (DEAL_FIELDS, _rows("breaks", 3) + _rows("breaks2", 2, strategic_rationale=broken), "\n"),
        "windows breaks.csv": (DEAL_FIELDS[1:], _rows("fewer", 2, deal_name=broken), "\r\n"),
        "returns.csv": (DEAL_FIELDS, _rows("returns", 3), "\r"),
        "inner return.csv": (DEAL_FIELDS, _rows("inner", 2, region="a\rb"), "\n"),
        "header only.csv": (DEAL_FIELDS, [], "\n"),
    }
    for name, (header, rows, line_end) in delivered.items():
        _write(f"{scratch}/{name}", header, rows, line_end)
    open(f"{scratch}/empty.csv", "w").close()

    modes = {row.file.rsplit("/", 1)[1].replace("%20", " "): row.whole for row in csv_files(spark, scratch).collect()}
    assert modes == {name: "break" in name or "return" in name for name in delivered}

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        found = read_feed_csv(spark, scratch)
        plain = found.where("deal_id like 'plain%'")
        assert plain.select(F.spark_partition_id()).distinct().count() > 5
        assert plain.select("row_index").distinct().count() == 4000 and plain.select("batch_id").distinct().count() == 1
        got = sorted((tuple(r[c] or "" for c in DEAL_FIELDS) for r in found.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [tuple(r[c] if c in header else "" for c in DEAL_FIELDS) for header, rows, _ in delivered.values() for r in rows]
    assert got == sorted(want)


def test_folder_without_rows(spark, scratch):
    open(f"{scratch}/empty.csv", "w").close()
    assert read_feed_csv(spark, scratch).count() == 0
