"""Finds benchmark passages in documents by Wu-Manber multi-pattern search over words.

Words are runs of letters, digits and non-ASCII characters, A-Z read as a-z. A test string is a
window of 13 consecutive words of a benchmark item; an item with fewer words is one window, one
without words has none. A document word inside any occurrence of a window is hit, and a document
is contaminated if at least one word in 20 is hit.

The search keeps, for windows of one length, a table that says for each block of two words how far
ahead the next possible end of a window is. Most positions are skipped. Where the table says zero,
the hashes of the block and of the first two words select the test strings to compare, word by word.

The benchmark is a query set of any size: its windows are cut into parts of a bounded number, and all
documents are searched for one part after the other, so that memory doesn't grow with the benchmark.
Documents are scanned in place and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.columns import unused_name
from dealscope.llm.versions import Versions
from dealscope.llm.words import mix, slices, split_words, text_bytes
from dealscope.session import written

WINDOW = 13
#: A document is contaminated if this many times its hit words are at least its words.
HIT_FRACTION = 20
#: Most (window, item) pairs in one set of search tables, about 30 MB.
WINDOWS_IN_PART = 200_000
_LANE = 512
_NO_SEPARATOR = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


class Patterns(NamedTuple):
    """Search tables for windows of one length."""

    size: int
    shift: np.ndarray
    keys: np.ndarray
    words: np.ndarray
    first_item: np.ndarray
    items: np.ndarray


def _blocks(words: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Hash of the last two words up to each end; of the last word for windows of one word."""
    last = words[end]
    return mix(last) if size == 1 else mix(last ^ mix(words[end - 1]))


def _selectors(words: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Hash of the last and the first block of the windows that stop at each end."""
    head = end - size + min(2, size)
    return mix(_blocks(words, end, size) * np.uint64(3) + _blocks(words, head, size))


def search_tables(windows: list[tuple[bytes, int | None]]) -> list[Patterns]:
    """Tables for (word hashes of a window, item) pairs, one set for each window length.

    Windows of items without an id are searched too, but name no item.
    """
    items_of: dict[bytes, set[int]] = {}
    for window, item in windows:
        items_of.setdefault(window, set()).update([] if item is None else [item])
    tables = []
    for size in sorted({len(w) // 8 for w in items_of}):
        own = [w for w in items_of if len(w) == 8 * size]
        words = np.frombuffer(b"".join(own), np.uint64)
        ends = np.arange(len(own)) * size + size - 1
        block = min(2, size)
        shift = np.full(1 << max(10, int(len(words) * 8).bit_length()), size - block + 1, np.uint8)
        for back in range(size - block, -1, -1):
            shift[_blocks(words, ends - back, size) & np.uint64(len(shift) - 1)] = back
        keys = _selectors(words, ends, size)
        order = np.argsort(keys)
        items = [sorted(items_of[own[i]]) for i in order]
        first = np.concatenate([[0], np.cumsum([len(x) for x in items])])
        flat = np.array([i for x in items for i in x], np.int64)
        tables.append(Patterns(size, shift, keys[order], words.reshape(-1, size)[order], first, flat))
    return tables


def occurrences(words: np.ndarray, tables: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, window number) of every occurrence in a row of word hashes.

    The row is searched in many lanes side by side, each of which skips ahead on its own.
    """
    size = tables.size
    at = np.arange(size - 1, len(words), _LANE)
    stop = np.minimum(at + _LANE, len(words))
    possible = [np.zeros(0, np.int64)]
    while len(at):
        skip = tables.shift[_blocks(words, at, size) & np.uint64(len(tables.shift) - 1)]
        possible.append(at[skip == 0])
        at = at + np.maximum(skip, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    ends = np.concatenate(possible)
    key = _selectors(words, ends, size)
    lo, hi = np.searchsorted(tables.keys, key), np.searchsorted(tables.keys, key, "right")
    found = hi > lo
    ends, lo, hi = ends[found], lo[found], hi[found]
    window = np.arange((hi - lo).sum()) - np.repeat(np.cumsum(hi - lo) - hi, hi - lo)
    ends = np.repeat(ends, hi - lo)
    same = np.ones(len(ends), bool)
    for j in range(size):
        same &= words[ends - size + 1 + j] == tables.words[window, j]
    return ends[same] - size + 1, window[same]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        words = split_words(*text_bytes(part.column("text")), _NO_SEPARATOR)
        for item, lo, hi in zip(part.column("item_id").to_pylist(), words.first, words.first[1:]):
            size = min(WINDOW, hi - lo)
            starts = range(lo, hi - size + 1) if size else []
            windows = [words.hash[i : i + size].tobytes() for i in starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows, pa.binary()), pa.array([item] * len(windows), pa.int64())], ["words", "item_id"]
            )


def benchmark_tables(benchmark: DataFrame) -> Iterator[tuple[list[Patterns], bool]]:
    """Search tables of the whole benchmark, one part of bounded size after the other, and whether it is the last."""
    items = benchmark.select("item_id", "text")
    windows = written(items.mapInArrow(_item_windows, "words binary, item_id long").distinct(), "benchmark-windows")
    parts = max(1, -(-windows.count() // WINDOWS_IN_PART))
    part = F.pmod(F.xxhash64("words", "item_id"), F.lit(parts))
    for i in range(parts):
        yield search_tables([(bytes(r.words), r.item_id) for r in windows.where(part == i).collect()]), i == parts - 1


def _search(part: pa.RecordBatch, tables: list[Patterns]) -> tuple[np.ndarray, list[np.ndarray], list[set[int]]]:
    """Per document: number of words, which are hit, and the items found."""
    words = split_words(*text_bytes(part.column("text")), _NO_SEPARATOR)
    document = words.document()
    cover = np.zeros(len(words.hash) + 1, np.int64)
    items: list[set[int]] = [set() for _ in range(part.num_rows)]
    for own in tables:
        at, window = occurrences(words.hash, own)
        inside = document[at] == document[at + own.size - 1]
        at, window = at[inside], window[inside]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + own.size, -1)
        pairs = np.unique(np.stack([document[at], window]), axis=1) if len(at) else np.zeros((2, 0), np.int64)
        for row, w in pairs.T.tolist():
            items[row].update(own.items[own.first_item[w] : own.first_item[w + 1]].tolist())
    hit = np.cumsum(cover)[:-1] > 0
    return np.diff(words.first), np.split(hit, words.first[1:-1]), items


def _scan(documents: DataFrame, benchmark: DataFrame, finish, schema) -> DataFrame:
    """Searches every document for one part of the benchmark after the other; ``finish`` gets all findings.

    Only one part's tables are in memory at a time. What earlier parts found is written beside the documents.
    """
    context = documents.sparkSession.sparkContext
    hits_so_far, items_so_far = unused_name(documents, "hits"), unused_name(documents, "items")
    carried = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    found, searched = documents, Versions("searched-documents")
    for tables, last in benchmark_tables(benchmark):
        shared, first = context.broadcast(tables), found is documents

        def search(batches: Iterator[pa.RecordBatch], shared=shared, first=first, last=last) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                sizes, hits, items = _search(part, shared.value)
                if not first:
                    for row, (bits, more) in enumerate(zip(part.column(hits_so_far), part.column(items_so_far))):
                        hits[row] |= np.unpackbits(np.frombuffer(bits.as_py(), np.uint8))[: sizes[row]].astype(bool)
                        items[row].update(more.as_py())
                    part = part.drop_columns([hits_so_far, items_so_far])
                if last:
                    yield finish(part, sizes, np.array([int(h.sum()) for h in hits], np.int64), items)
                else:
                    bits = pa.array([np.packbits(h).tobytes() for h in hits], pa.binary())
                    lists = pa.array([sorted(x) for x in items], pa.list_(pa.int64()))
                    yield part.append_column(hits_so_far, bits).append_column(items_so_far, lists)

        if last:
            return found.mapInArrow(search, schema)
        found = searched.replace(found.mapInArrow(search, f"{carried}, `{hits_so_far}` binary, `{items_so_far}` array<bigint>"))
        shared.destroy()


def _contaminated(sizes: np.ndarray, hits: np.ndarray) -> np.ndarray:
    return (hits > 0) & (HIT_FRACTION * hits >= sizes)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items with a window in it, digest of their ids, contaminated.

    The digest is the SHA-256 of the item ids, sorted as strings and joined by commas. Words in items
    without an id are hit too, but such items are neither counted nor listed. Null and
    empty texts have no words and are not contaminated. Repeated rows are judged each.
    """

    def finish(part, sizes, hits, items):
        digests = [hashlib.sha256(",".join(sorted(map(str, x))).encode()).hexdigest() for x in items]
        return pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()),
                pa.array([len(x) for x in items], pa.int64()), pa.array(digests, pa.string()),
                pa.array(_contaminated(sizes, hits)),
            ],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
        )

    schema = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    return _scan(documents.select("doc_id", "text"), benchmark, finish, schema)


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""

    def finish(part, sizes, hits, items):
        return part.filter(pa.array(~_contaminated(sizes, hits)))

    return _scan(documents, benchmark, finish, documents.schema)
