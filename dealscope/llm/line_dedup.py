r"""Removes lines that many documents share, keeping them in one document.

Texts are split at \n; a null or empty text is one empty line. A line's key is the line without
ASCII white space at both ends, with A-Z read as a-z. A key of at least 20 code points found in
at least 3 documents stays only in the largest doc_id that holds it, on all its lines there.

Only hashes are shuffled, never text. They are range-partitioned and sorted by (key, document from
the largest, position), so a key that a third of all documents share is spread over many tasks.
Each task streams through its range with constant memory: the first document of a key keeps its
lines, later ones lose theirs. Only a key at the edge of a range needs more than its own task;
its few facts are combined afterwards. The result is a compressed bitmap per document, which a
last pass applies to the texts.

Documents are told apart by doc_id when they are counted, and by doc_id and text when a bitmap is
applied, so rows that repeat a doc_id each keep their own lines. A null doc_id counts as the
smallest. Keys are compared by a 128-bit hash.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.columns import unused_name
from dealscope.llm.words import slices
from dealscope.session import written

LEAST_CODE_POINTS = 20
LEAST_DOCUMENTS = 3

_SPACE = " \t\n\x0b\x0c\r"
_LINE = "key_a long, key_b long, doc_id long, text_hash long, position int"


def line_hashes(documents: DataFrame) -> DataFrame:
    """One row per line long enough to be removed: key hash, document and position."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")))
    key = F.translate(F.btrim("col", F.lit(_SPACE)), upper, lower)
    return (
        lines.select("doc_id", "text_hash", F.col("pos").alias("position"), key.alias("key"))
        .where(F.length("key") >= LEAST_CODE_POINTS)
        .select(F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b"), "doc_id", "text_hash", "position")
    )


def _stream_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to remove, and with ``edge`` the lines of keys that other ranges may hold too.

    Rows arrive sorted. For each key only a line of each of its first three documents is held,
    and the lines that wait for the third.
    """
    key, first_run = None, False
    witnesses: list[tuple] = []
    waiting: list[tuple] = []
    for batch in batches:
        out: list[tuple] = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:2] != key:
                first_run = key is None
                key, last, witnesses, waiting = row[:2], row[2], [row], []
            elif row[2] != last:
                last = row[2]
                if len(witnesses) < LEAST_DOCUMENTS:
                    witnesses.append(row)
            if first_run:
                out.append((*row, True))
            elif row[2] != witnesses[0][2]:
                waiting.append(row)
                if len(witnesses) == LEAST_DOCUMENTS:
                    out.extend((*line, False) for line in waiting)
                    waiting = []
        yield _line_batch(out)
    if not first_run:
        yield _line_batch([(*line, True) for line in witnesses + waiting])


def _line_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_()]
    names = ["key_a", "key_b", "doc_id", "text_hash", "position", "edge"]
    columns = list(zip(*rows)) or [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, position) of every line to remove."""
    order = ["key_a", "key_b", F.desc_nulls_last("doc_id")]
    streamed = written(
        line_hashes(documents)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "text_hash", "position")
        .mapInArrow(_stream_ranges, _LINE + ", edge boolean"),
        "repeated-lines",
    )
    edges = streamed.where("edge")
    # One row per key at the edge of a range: at most two for each task of the stream.
    common = (
        edges.groupBy("key_a", "key_b")
        .agg(F.max("doc_id").alias("top"), F.count_distinct(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("n"))
        .where(F.col("n") >= LEAST_DOCUMENTS)
        .select("key_a", "key_b", "top")
    )
    late = edges.join(F.broadcast(common), ["key_a", "key_b"]).where(~F.col("doc_id").eqNullSafe(F.col("top")))
    columns = ["doc_id", "text_hash", "position"]
    return streamed.where("not edge").select(columns).unionByName(late.select(columns))


def _pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for gone in batch.column("gone").to_pylist():
            keep = np.ones((max(gone) // 8 + 1) * 8, bool)
            keep[gone] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(maps, pa.binary())],
            ["doc_id", "text_hash", "keep"],
        )


def keep_bitmaps(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, keep) of each document that loses lines.

    keep is a zlib-compressed bitmap, one bit per line from the first on, 1 for lines to keep;
    lines beyond its last zero are kept.
    """
    gone = repeated_lines(documents).groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("gone"))
    return gone.mapInArrow(_pack_bitmaps, "doc_id long, text_hash long, keep binary")


def kept_lines(text: str | None, keep: bytes | None) -> tuple[list[str], int]:
    """The lines that a bitmap leaves of a text, and how many there were."""
    lines = (text or "").split("\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    gone = set(np.flatnonzero(bits == 0).tolist())
    return [line for i, line in enumerate(lines) if i not in gone], len(lines)


def _with_bitmaps(documents: DataFrame, keep: str) -> DataFrame:
    """Adds each document's bitmap, or null, as column ``keep``."""
    map_id, map_hash = unused_name(documents, "map_id"), unused_name(documents, "map_hash")
    maps = keep_bitmaps(documents.select("doc_id", "text")).toDF(map_id, map_hash, keep)
    same = F.col("doc_id").eqNullSafe(F.col(map_id)) & (F.xxhash64("text") == F.col(map_hash))
    return documents.join(maps, same, "left").drop(map_id, map_hash)


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The same rows and columns with repeated lines removed from text. Null texts become empty."""
    shape, keep = documents.schema, unused_name(documents, "keep")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            pairs = zip(part.column("text").to_pylist(), part.column(keep).to_pylist())
            texts = pa.array(["\n".join(kept_lines(t, k)[0]) for t, k in pairs], pa.string())
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "text", texts).drop_columns([keep])

    return _with_bitmaps(documents, keep).mapInArrow(cut, shape)


def line_dedup_report(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_lines before removal, n_dropped, and the SHA-256 of the text that stays."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lines, dropped, digests = [], [], []
            for text, keep in zip(part.column("text").to_pylist(), part.column("keep").to_pylist()):
                stay, n = kept_lines(text, keep)
                lines.append(n)
                dropped.append(n - len(stay))
                digests.append(hashlib.sha256("\n".join(stay).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
            )

    return _with_bitmaps(documents.select("doc_id", "text"), "keep").mapInArrow(
        report, "doc_id long, n_lines long, n_dropped long, kept_sha256 string"
    )
