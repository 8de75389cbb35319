"""Removes passages of at least 400 bytes that occur anywhere else in the corpus, using suffix arrays.

Texts are treated as UTF-8 bytes. A byte is removed if it lies in a string of 400 bytes that also starts at
another place, in the same text or another one; strings never cross texts, and overlapping ones count.

A corpus has no suffix array that fits anywhere, so it is cut into shards whose strings can only repeat
within a shard:

1. Every string is named by an anchor: the 200-byte run inside it whose hash is lowest. Equal strings have
   equal anchors. Neighbouring strings share theirs, so there is about one anchor for each 100 bytes.
   An anchor that occurs once can't belong to a repeated string, and most of the corpus ends here.
2. The strings of an anchor occurrence form a window of text. Windows that are equal as a whole are repeated;
   one of them stands for all, so a passage with a million copies is looked at once.
3. Windows that share an anchor and differ come together in a shard. Its suffix array is built by
   induced sorting, and permuted common prefixes tell which strings repeat.
4. An anchor with too many different windows for one task has its strings counted by hash instead.

A text that occurs more than once is removed as a whole if it has 400 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.suffix_arrays import common_prefixes, suffix_array
from dealscope.llm.words import prefix_hashes, slices, text_bytes
from dealscope.session import written

LENGTH = 400
ANCHOR = 200
#: Bytes of windows that are sorted together, and the most different windows of an anchor that go there.
SHARD_BYTES = 1 << 20
WINDOWS_IN_SHARD = 16_384
_BLOCK = 4 << 20
_BETWEEN = 0xFF

_SPAN = "text_hash long, first int, last int"


def _lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - width + done], values[width - done :])


def _windows(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last string start, anchor hash and window hash of every anchor occurrence in a text."""
    of_range = prefix_hashes(text)
    at = np.arange(len(text) - ANCHOR + 1)
    hashes = of_range(at, at + ANCHOR)
    anchors = _lowest_within(hashes, LENGTH - ANCHOR + 1)
    # A start whose own run is the lowest is the last one of its anchor occurrence.
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (hashes[: len(anchors) - 1] == anchors[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchors)) - 1
    return first, last, anchors[first], of_range(first, last + LENGTH)


def _joined(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges in ascending order, with neighbours that touch made one."""
    new = np.append(True, first[1:] > last[:-1] + 1)[: len(first)]
    return first[new], last[np.append(new[1:], True)[: len(last)]]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different window of a text, and rows without anchor for windows that the text itself repeats."""
    for part in slices(batches, "text"):
        data, bounds = text_bytes(part.column("text"))
        found = []
        for text_hash, lo, hi in zip(part.column("text_hash").to_numpy(), bounds, bounds[1:]):
            for block in range(lo, hi - LENGTH + 1, _BLOCK):
                first, last, anchor, window = _windows(data[block : min(hi, block + _BLOCK + LENGTH - 1)])
                first, last = first + block - lo, last + block - lo
                _, pick, place, times = np.unique(window, return_index=True, return_inverse=True, return_counts=True)
                found.append((np.full(len(pick), text_hash), first[pick], last[pick], anchor[pick], window[pick], times))
                again = times[place] > 1
                if again.any():
                    a, b = _joined(first[again], last[again])
                    none = np.zeros(len(a), np.uint64)
                    found.append((np.full(len(a), text_hash), a, b, none, none, np.zeros(len(a), np.int64)))
        if found:
            text_hash, first, last, anchor, window, times = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(text_hash), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                    pa.array(anchor.view(np.int64)), pa.array(window.view(np.int64)), pa.array(times.astype(np.int32)),
                ],
                ["text_hash", "first", "last", "anchor", "window", "times"],
            )


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the chosen windows of each text."""
    names = ["anchor", "windows", "text_hash", "first", "alone", "piece"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
    for part in slices(batches, "text", 1 << 20):
        rows = []
        texts = part.column("text").cast(pa.binary()).to_pylist()
        for text, text_hash, chosen in zip(texts, part.column("text_hash").to_pylist(), part.column("chosen").to_pylist()):
            for w in chosen:
                piece = text[w["first"] : w["last"] + LENGTH]
                rows.append((w["anchor"], w["windows"], text_hash, w["first"], w["alone"], piece))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _repeated_starts(pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece of text, where strings start that also start elsewhere in the pieces."""
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes + 1) - sizes - 1
    # UTF-8 has no byte over 0xF4, so bytes can be raised by one to free the end mark.
    text = np.frombuffer(b"\xfe".join(pieces) + b"\xff", np.uint8) + np.uint8(1)
    text[begins[1:] - 1] = _BETWEEN
    shared, before = common_prefixes(text, suffix_array(text), begins, int(sizes.max()) + 8)
    whole = np.zeros(len(text), bool)
    for at, size in zip(begins, sizes):
        whole[at : at + size - LENGTH + 1] = True
    repeated = whole & (shared >= LENGTH)
    repeated[before[np.flatnonzero(repeated)]] = True
    return [np.flatnonzero(repeated[at : at + size]) for at, size in zip(begins, sizes)]


def _sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings in windows that stand alone. Rows arrive sorted by anchor."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        hashes, firsts, lasts = [], [], []
        for (_, text_hash, first, alone, _), starts in zip(rows, _repeated_starts([r[4] for r in rows])):
            if alone and len(starts):
                a, b = _joined(starts, starts)
                hashes += [text_hash] * len(a)
                firsts += (a + first).tolist()
                lasts += (b + first).tolist()
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes, pa.int64()), pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())],
            ["text_hash", "first", "last"],
        )

    shard: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SHARD_BYTES and row[0] != shard[-1][0]:
                yield spans(shard)
                shard, size = [], 0
            shard.append(row)
            size += len(row[4])
    if shard:
        yield spans(shard)


def _string_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per string start of each window."""
    for batch in batches:
        for text_hash, first, alone, piece in zip(*(batch.column(c).to_pylist() for c in ("text_hash", "first", "alone", "piece"))):
            at = np.arange(len(piece) - LENGTH + 1)
            hashes = prefix_hashes(np.frombuffer(piece, np.uint8))(at, at + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes.view(np.int64)), pa.array(np.full(len(at), text_hash)),
                    pa.array((at + first).astype(np.int32)), pa.array(np.full(len(at), alone)),
                ],
                ["string", "text_hash", "first", "alone"],
            )


def _counted_by_hash(excerpts: DataFrame) -> DataFrame:
    """Spans of repeated strings among windows whose anchor has too many of them for one task."""
    strings = excerpts.mapInArrow(_string_hashes, "string long, text_hash long, first int, alone boolean")
    again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return strings.where("alone").join(again, "string").select("text_hash", "first", F.col("first").alias("last"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(text_hash, first, last): starts of strings that occur elsewhere, for every different text."""
    texts = documents.select(F.xxhash64("text").alias("text_hash"), "text").where(F.octet_length("text") >= LENGTH)
    copies = (
        texts.groupBy("text_hash", F.octet_length("text").alias("size"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("text_hash", F.lit(0).alias("first"), (F.col("size") - LENGTH).alias("last"))
    )
    rows = written(
        texts.mapInArrow(_anchors, _SPAN + ", anchor long, window long, times int"), "text-anchors"
    )
    anchors = rows.where("times > 0")
    ends = [f(c) for c in ("text_hash", "first") for f in (F.min, F.max)]
    common = (
        anchors.groupBy("anchor")
        .agg(*[e.alias(n) for e, n in zip(ends, "abcd")], F.max("times").alias("times"))
        .where("a != b or c != d or times > 1")
        .select("anchor")
    )
    shared = written(anchors.join(common, "anchor").distinct(), "shared-anchors")
    windows = written(
        shared.groupBy("anchor", "window").agg(
            F.sum("times").alias("n"), F.min(F.struct("text_hash", "first", "last")).alias("one")
        ),
        "windows",
    )
    whole = shared.join(windows.where("n > 1").select("anchor", "window"), ["anchor", "window"])
    mixed = windows.groupBy("anchor").agg(F.count(F.lit(1)).alias("windows"), F.min("n").alias("least"))
    # Checkpointed, so that the join has its own exchange of both sides and can split a common anchor.
    mixed = mixed.where("windows > 1 and least = 1").checkpoint()
    chosen = (
        windows.join(mixed, "anchor")
        .select("one.*", "anchor", "windows", (F.col("n") == 1).alias("alone"))
        .groupBy("text_hash")
        .agg(F.collect_list(F.struct("first", "last", "anchor", "windows", "alone")).alias("chosen"))
    )
    excerpts = written(
        texts.join(chosen, "text_hash")
        .dropDuplicates(["text_hash"])
        .mapInArrow(_excerpts, "anchor long, windows long, text_hash long, first int, alone boolean, piece binary"),
        "window-texts",
    )
    in_shards = (
        excerpts.where(F.col("windows") <= WINDOWS_IN_SHARD)
        .select("anchor", "text_hash", "first", "alone", "piece")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_sort_shards, _SPAN)
    )
    by_hash = _counted_by_hash(excerpts.where(F.col("windows") > WINDOWS_IN_SHARD))
    columns = ["text_hash", "first", "last"]
    parts = [rows.where("times = 0").select(columns), whole.select(columns), in_shards, by_hash]
    spans = copies
    for part in parts:
        spans = spans.unionByName(part)
    return spans


def removed_runs(size: int, spans: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """Where removed runs of bytes begin and end in a text of that size."""
    change = np.zeros(size + 1, np.int32)
    for span in spans or []:
        change[span["first"]] += 1
        change[span["last"] + LENGTH] -= 1
    gone = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
    return np.flatnonzero(gone == 1), np.flatnonzero(gone == -1)


def _with_spans(documents: DataFrame) -> DataFrame:
    spans = repeated_spans(documents).groupBy(F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("first", "last")).alias("_spans")
    )
    return documents.join(spans, F.xxhash64("text") == F.col("_hash"), "left").drop("_hash")


def kept_bytes(text: str | None, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """What stays of a text, its size in bytes, and the number of removed runs."""
    data = (text or "").encode()
    begins, ends = removed_runs(len(data), spans)
    kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)]))
    return kept, len(data), len(begins)


def passage_report(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (runs removed) and the SHA-256 of the bytes that stay.

    Null texts are empty. Repeated rows are copies of each other, so they are removed as a whole.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for text, spans in zip(part.column("text").to_pylist(), part.column("_spans").to_pylist()):
                kept, size, runs = kept_bytes(text, spans)
                rows.append((size, size - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            )

    return _with_spans(documents.select("doc_id", "text")).mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
