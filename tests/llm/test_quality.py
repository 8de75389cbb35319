"""Word and line counts against plain Python, and both quality methods on made-up good and bad texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
from made_up_texts import ODD_TEXTS, by_id, sentence, table, texts
from pyspark.sql import functions as F

from dealscope.llm import quality_classifier, quality_rules
from dealscope.llm.text_statistics import text_counts


def base_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(triples)
    repeated = {i + j for i, t in enumerate(triples) if seen[t] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def good_and_bad(seed: int, n: int) -> list[str]:
    """Even texts are calm prose; odd ones shout, with symbols and repetitions."""
    rng = random.Random(seed)
    found = []
    for i in range(n):
        text = sentence(rng, rng.randint(60, 200), 2000)
        if i % 2:
            text = re.sub(r"x\b", lambda m: rng.choice(["!!!", " $$$", " BUY", " #1", "x"]), text)
        found.append(text)
    return found


def test_counts_equal_plain_python(spark):
    rows = texts(8) + ["a b c a b c", "same line\nsame line\n same line", "# * $ %", "é " * 60] + good_and_bad(8, 10)
    report = by_id(quality_rules.quality_report(table(spark, rows), spark.createDataFrame([(1,)], "doc_id long")))
    for i, text in enumerate(rows, 1):
        assert report[i][:6] == base_counts(text)
        assert not (report[i][5] and report[i][6])


def test_rules_prefer_trusted_language(spark):
    rows = good_and_bad(9, 400) + ODD_TEXTS
    trusted = spark.createDataFrame([(i + 1,) for i in range(0, 200, 2)] + [(1,), (None,)], "doc_id long")
    report = by_id(quality_rules.quality_report(table(spark, rows), trusted))
    fresh = [(i % 2, report[i + 1][6]) for i in range(200, 400)]
    assert sum(kept != bool(bad) for bad, kept in fresh) > 190
    kept = quality_rules.without_low_quality(table(spark, rows).withColumn("_id", F.lit("own")), trusted)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in report.items() if r[6])


def test_rules_without_trusted_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert quality_rules.quality_report(table(spark, []), none).count() == 0
    report = by_id(quality_rules.quality_report(table(spark, good_and_bad(1, 4)), none))
    assert all(r[6] for r in report.values() if not r[5])


def test_classifier_on_held_out_texts(spark):
    rows = good_and_bad(10, 600) + ODD_TEXTS
    labels = [(i + 1, 1 - i % 2, 0) for i in range(600)] + [(1, 1, 0), (601, None, 0), (602, 5, 0)]
    found = by_id(quality_classifier.quality_scores(table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    assert len(found) == len(rows)
    assert all(held == (crc32(str(i).encode()) % 5 == 0) for i, (held, _, _) in found.items())
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for _, score, predicted in found.values())
    right = [predicted == i % 2 for i, (held, _, predicted) in found.items() if held and i <= 600]
    assert sum(right) > 0.95 * len(right)


def test_held_out_labels_do_not_matter(spark):
    rows = good_and_bad(11, 200)
    def labels(held):
        return spark.createDataFrame([(i, held if crc32(str(i).encode()) % 5 == 0 else i % 2) for i in range(1, 201)], "doc_id long, quality int")
    one, other = (by_id(quality_classifier.quality_scores(table(spark, rows), labels(h))) for h in (0, 1))
    assert all(abs(one[i][1] - other[i][1]) < 1e-9 for i in one)


def test_classifier_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r[1] for r in by_id(quality_classifier.quality_scores(table(spark, ["a", None]), none)).values()} == {0.5}
    assert quality_classifier.quality_scores(table(spark, []), none).count() == 0


def test_text_counts_of_no_rows():
    assert all(len(v) == 0 for v in text_counts(pa.array([], pa.string())).values())
