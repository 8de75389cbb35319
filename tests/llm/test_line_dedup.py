from __future__ import annotations

import hashlib
from collections import defaultdict

from made_up_texts import by_id, table, texts
from pyspark.sql import functions as F

from dealscope.llm import line_dedup

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[str | None]) -> dict[int, tuple]:
    holders = defaultdict(set)
    for i, text in enumerate(rows, 1):
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).translate(LOWER)].add(i)
    found = {}
    for i, text in enumerate(rows, 1):
        lines = (text or "").split("\n")
        stay = []
        for line in lines:
            key = line.strip(SPACE).translate(LOWER)
            if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i:
                stay.append(line)
        found[i] = (len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest())
    return found


def test_report_equals_brute_force(spark):
    rows = texts()
    want = expected(rows)
    assert sum(w[1] for w in want.values()) > 100
    assert by_id(line_dedup.line_dedup_report(table(spark, rows))) == want


def test_key_that_fills_many_ranges(spark):
    line = "this very line stands in every document"
    rows = [f"{line}\nown {i}\n{line}" for i in range(300)]
    assert by_id(line_dedup.line_dedup_report(table(spark, rows))) == expected(rows)


def test_long_text_of_one_repeated_line(spark):
    rows = ["a line of over twenty letters\n" * 50_000, "a line of over twenty letters", "A LINE of over twenty letters "]
    assert by_id(line_dedup.line_dedup_report(table(spark, rows))) == expected(rows)


def test_stage_keeps_rows_and_columns(spark):
    line = "a line that four documents share"
    docs = table(spark, [(1, line), (1, f"{line}\nother"), (None, line), (3, f"x\n{line}"), (4, None), (4, None), (5, line)])
    docs = docs.withColumns({c: F.lit("own") for c in ("keep", "map_id", "MAP_HASH", "position", "text_hash")})
    kept = line_dedup.without_repeated_lines(docs)
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id or 0, r.text) for r in kept.collect()))
    assert found == [(0, ""), (1, ""), (1, "other"), (3, "x"), (4, ""), (4, ""), (5, line)]
    assert {r.keep for r in kept.collect()} == {"own"}


def test_empty_table(spark):
    assert line_dedup.line_dedup_report(table(spark, [])).count() == 0
    assert line_dedup.without_repeated_lines(table(spark, [])).count() == 0
