from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from made_up_texts import ODD_TEXTS, by_id, table

from dealscope.llm import repeated_passages
from dealscope.llm.suffix_arrays import common_prefixes, suffix_array


def expected(rows: list[str | None]) -> dict[int, tuple]:
    data = [(t or "").encode() for t in rows]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    found = {}
    for number, d in enumerate(data, 1):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(d, gone) if not g)
        found[number] = (len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return found


def case() -> list[str | None]:
    rng = random.Random(6)

    def letters(n: int) -> str:
        return "".join(rng.choice("abcdefghij é") for _ in range(n))

    passages = [letters(n) for n in (380, 390, 400, 420, 700, 1500)]
    rows: list[str | None] = list(ODD_TEXTS)
    for i in range(50):
        parts = [letters(rng.randint(0, 900))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 30)
            parts.append(passage[cut:] + letters(rng.choice([0, 0, 5, 300])))
        rows.append("".join(parts))
    rows += [rows[-1], rows[-1] + "x", "ab" * 600, "a" * 3000, "a" * 401, "b" * 400, "b" * 399, letters(400)]
    return rows


@pytest.mark.parametrize("most_windows", [repeated_passages.WINDOWS_IN_SHARD, 1])
def test_report_equals_brute_force(spark, monkeypatch, most_windows):
    monkeypatch.setattr(repeated_passages, "WINDOWS_IN_SHARD", most_windows)
    rows = case()
    want = expected(rows)
    assert sum(w[1] > 0 for w in want.values()) > 20
    assert by_id(repeated_passages.passage_report(table(spark, rows))) == want


def test_texts_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_BLOCK", 500)
    rows = case()
    assert by_id(repeated_passages.passage_report(table(spark, rows))) == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    docs = table(spark, [(1, "z" * 399 + "y"), (1, "z" * 399 + "y"), (None, "short")])
    found = sorted((r.doc_id or 0, r.n_removed) for r in repeated_passages.passage_report(docs).collect())
    assert found == [(0, 0), (1, 400), (1, 400)]
    assert repeated_passages.passage_report(table(spark, [])).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 3, 200])
def test_suffix_arrays_equal_sorted_suffixes(letters):
    rng = np.random.default_rng(letters)
    for size in [1, 2, 3, 10, 257, 1500]:
        text = np.append(rng.integers(1, letters + 1, size), 0).astype(np.uint8)
        data = text.tobytes()
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        shared, before = common_prefixes(text, order, np.array([0]), len(text))
        for a, b in zip(order[1:], order):
            same = next(k for k in range(len(data)) if data[a + k : a + k + 1] != data[b + k : b + k + 1])
            assert (before[a], shared[a]) == (b, same)
