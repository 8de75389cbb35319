"""Keeps documents that read more like trusted texts than like the raw corpus.

Every overlapping run of four bytes of a text is hashed to one of 65,536 buckets. Two multinomials over
the buckets are counted in full: one over the trusted documents, one over all. A document's ratio is
the mean over its runs of the difference in log probability, so its length does not matter. Documents
below a fixed ratio are rejected. So are those that fail the base rules: fewer than 50 words, or more
than half of the words in windows of three words that the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.text_statistics import text_counts
from dealscope.llm.words import slices, text_bytes

GRAM = 4
BUCKETS = 1 << 16
#: Mean log-likelihood ratio per run of bytes below which a text is rejected. Clean texts in a language that is
#: rare among the trusted ones stay above -0.25; junk that is mostly made of ordinary words reaches -0.7.
LEAST_RATIO = -0.45
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Trusted ids sent to every task at most (about 100 MB); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

_BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def hashed_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of bytes inside a document, and the number of runs of each document."""
    data, bounds = text_bytes(column)
    counts = np.maximum(np.diff(bounds) - GRAM + 1, 0)
    if not counts.any():
        return np.zeros(0, np.int64), counts
    value = np.zeros(len(data) - GRAM + 1, np.uint32)
    for j in range(GRAM):
        value = (value << np.uint32(8)) | data[j : len(data) - GRAM + 1 + j]
    bucket = (value * np.uint32(0x9E3779B1)) >> np.uint32(16)
    inside = np.zeros(len(data) + 1, np.int8)
    full = counts > 0
    np.add.at(inside, bounds[:-1][full], 1)
    np.add.at(inside, (bounds[:-1] + counts)[full], -1)
    return bucket[np.cumsum(inside, dtype=np.int8)[: len(bucket)] > 0].astype(np.int64), counts


def _trusted_flag(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Adds whether doc_id is among the trusted ones; sends these to every task only if they are few."""
    ids = trusted.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("_id")).distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return documents.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_id"), "left").select(
        "text", F.col("_id").isNotNull().alias("trusted")
    )


def log_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket, its log probability in trusted documents less that in all. Zeros if none is trusted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for part in slices(batches, "text"):
            bucket, counts = hashed_grams(part.column("text"))
            chosen = np.repeat(part.column("trusted").to_numpy(zero_copy_only=False), counts)
            totals[0] += np.bincount(bucket, minlength=BUCKETS)
            totals[1] += np.bincount(bucket[chosen], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), pa.array(totals[0][seen]), pa.array(totals[1][seen])],
            ["bucket", "raw", "target"],
        )

    parts = _trusted_flag(documents, trusted).mapInArrow(count, "bucket int, raw long, target long")
    sums = parts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    counts = np.ones((2, BUCKETS))
    counts[0, sums["bucket"]] += sums["raw"]
    counts[1, sums["bucket"]] += sums["target"]
    if not sums["target"].sum():
        return np.zeros(BUCKETS)
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def _judge(column: pa.Array, ratios: np.ndarray) -> dict[str, np.ndarray]:
    counts = text_counts(column)
    bucket, sizes = hashed_grams(column)
    sums = np.concatenate([[0.0], np.cumsum(ratios[bucket])])
    ends = np.cumsum(sizes)
    ratio = (sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1)
    words = counts["n_words"]
    failed = (words < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * words)
    return {k: counts[k] for k in _BASE} | {"base_failed": failed, "kept": ~failed & (ratio >= LEAST_RATIO), "ratio": ratio}


def quality_report(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Per document: doc_id, the counts behind the base rules, base_failed, kept, and its ratio.

    ``trusted`` names trusted documents by doc_id. Null and empty texts have no words and fail the
    base rules. Repeated rows count and are judged each.
    """
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(documents, trusted))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = _judge(part.column("text"), ratios.value)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    counts = ", ".join(f"{name} long" for name in _BASE)
    return documents.select("doc_id", "text").mapInArrow(
        report, f"doc_id long, {counts}, base_failed boolean, kept boolean, ratio double"
    )


def without_low_quality(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(documents, trusted))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array(_judge(part.column("text"), ratios.value)["kept"]))

    return documents.mapInArrow(keep, documents.schema)
