from __future__ import annotations

import hashlib
import random
import re

from made_up_texts import ODD_TEXTS, by_id, sentence, table
from pyspark.sql import functions as F

from dealscope.llm import decontamination

ITEMS = "item_id long, text string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows: list[str | None], items: list[tuple]) -> dict[int, tuple]:
    found = {}
    for i, text in enumerate(rows, 1):
        own, hit, seen = words(text), set(), set()
        for item, passage in items:
            test = words(passage)
            size = min(13, len(test))
            for start in range(len(test) - size + 1 if size else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == test[start : start + size]:
                        hit.update(range(at, at + size))
                        seen |= {item} - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, seen))).encode()).hexdigest()
        found[i] = (len(own), len(hit), len(seen), digest, bool(hit) and 20 * len(hit) >= len(own))
    return found


def case() -> tuple[list[str | None], list[tuple]]:
    rng = random.Random(5)
    items = [(i, sentence(rng, rng.choice([1, 2, 3, 12, 13, 14, 40]), 5000)) for i in range(40)]
    items += [(40, None), (41, ""), (42, "..."), (43, items[6][1]), (6, "A second text, of item six"), (None, "w1x"), (None, sentence(rng, 30, 5000))]
    rows: list[str | None] = list(ODD_TEXTS)
    for i in range(80):
        parts = [sentence(rng, rng.randint(0, 300), 5000)]
        for _ in range(rng.randint(0, 3)):
            passage = (rng.choice(items)[1] or "").split(" ")
            cut = rng.randint(0, 3)
            parts.insert(rng.randint(0, len(parts)), ", ".join(passage[cut:]).upper())
        rows.append("\n".join(parts))
    return rows, items


def test_report_equals_brute_force(spark, monkeypatch):
    rows, items = case()
    want = expected(rows, items)
    assert {w[4] for w in want.values()} == {True, False}
    docs, benchmark = table(spark, rows), spark.createDataFrame(items, ITEMS)
    assert by_id(decontamination.contamination_report(docs, benchmark)) == want
    monkeypatch.setattr(decontamination, "WINDOWS_IN_PART", 100)
    assert by_id(decontamination.contamination_report(docs, benchmark)) == want


def test_stage_drops_contaminated_only(spark, monkeypatch):
    rows, items = case()
    want = expected(rows, items)
    monkeypatch.setattr(decontamination, "WINDOWS_IN_PART", 200)
    docs = table(spark, rows).withColumns({"hits": F.lit("own"), "Items": F.lit("own")})
    kept = decontamination.without_contaminated(docs, spark.createDataFrame(items, ITEMS))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, w in want.items() if not w[4])


def test_words_of_an_item_without_id_are_hit_but_name_no_item(spark):
    passage = sentence(random.Random(9), 20, 5000)
    found = decontamination.contamination_report(table(spark, [passage]), spark.createDataFrame([(None, passage)], ITEMS))
    assert tuple(found.first())[1:] == (20, 20, 0, hashlib.sha256(b"").hexdigest(), True)


def test_empty_tables(spark):
    none = spark.createDataFrame([], ITEMS)
    assert decontamination.contamination_report(table(spark, []), none).count() == 0
    assert by_id(decontamination.contamination_report(table(spark, ["some text"]), none)) == expected(["some text"], [])
