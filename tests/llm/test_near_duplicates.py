from __future__ import annotations

import random
import re

import numpy as np
from made_up_texts import by_id, sentence, table, texts
from pyspark.sql import functions as F

from dealscope.llm import near_duplicates
from dealscope.llm.superminhash import signatures


def shingles(text: str | None) -> set[tuple]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(rows: list[str | None]) -> dict[int, tuple]:
    sets = [shingles(t) for t in rows]
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i + 1: (len(s), find(i) + 1, find(i) == i) for i, s in enumerate(sets)}


def test_groups_equal_brute_force(spark):
    rows = texts(2, 80)
    want = expected(rows)
    assert sum(not w[2] for w in want.values()) > 20
    assert by_id(near_duplicates.near_duplicate_groups(table(spark, rows))) == want


def test_copies_edited_apart_are_linked_through_each_other(spark):
    """Many edited copies of one text, most of them too far from each other to be linked directly."""
    rng = random.Random(3)
    first = sentence(rng, 200).split(" ")
    rows = []
    for _ in range(120):
        words = list(first)
        for _ in range(rng.randint(2, 9)):
            words[rng.randrange(len(words))] = f"other{rng.randrange(10**6)}"
        rows.append(" ".join(words))
    want = expected(rows)
    assert by_id(near_duplicates.near_duplicate_groups(table(spark, rows))) == want


def test_stage_keeps_one_document_of_each_group(spark):
    docs = table(spark, [(7, "one two three four five six"), (3, "One two THREE four five six"), (3, "one two three four five six"),
                         (None, "alone here"), (9, None), (10, None), (9, None), (11, "")])
    docs = docs.withColumns({c: F.lit("own") for c in ("kept_id", "content", "node", "count", "kept")})
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id or 0 for r in kept.collect())
    assert ids == [0, 3, 3, 9, 10, 11]


def test_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(table(spark, [])).count() == 0
    assert near_duplicates.without_near_duplicates(table(spark, [None, ""])).count() == 2


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(4)
    values = rng.integers(0, 1 << 63, 1500).astype(np.uint64)
    a, b = values[:1200], values[300:]
    rows = signatures(np.concatenate([a, b]), np.repeat([0, 1], [1200, 1200]), 3, 240)
    assert abs((rows[0] == rows[1]).mean() - 900 / 1500) < 0.1
    assert (rows[2] == np.uint64(0xFFFFFFFFFFFFFFFF)).all()


def test_large_buckets_are_cut_into_blocks_without_losing_links(spark, monkeypatch):
    """Edited copies and cut-down copies of one text in buckets far larger than a block."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(5)
    first = sentence(rng, 220).split(" ")
    rows = []
    for i in range(150):
        words = list(first[: rng.randint(120, 220)]) if i % 3 else list(first)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"other{rng.randrange(10**6)}"
        rows.append(" ".join(words))
    want = expected(rows)
    assert by_id(near_duplicates.near_duplicate_groups(table(spark, rows))) == want


def test_members_of_the_largest_group_do_not_meet_each_other(spark, monkeypatch):
    """Rows made for a bucket grow with its size, not with its square, if nearly all of it is one group."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    counts = []
    for size in (200, 400):
        members = spark.range(size).selectExpr("id AS node", "100L AS n_shingles", "7L AS bucket", "0L AS hub")
        groups = spark.range(size - 5).selectExpr("id AS node", "0L AS component")
        counts.append(near_duplicates._meeting_blocks(members, groups).count())
    assert counts[1] < 2.2 * counts[0]
