"""Packs tokenized documents into sequences of a fixed length, mixing sources in target proportions.

Each source is a queue of documents, in an order shuffled by a hash. Deficit round robin serves the
queues: in every round, as long as a sequence, a source earns its share of the sequence's tokens and
sends as many of its next tokens, cutting documents where its savings end; the fraction it can't send
is carried to later rounds. A source that earns less than 1/32 of a sequence in a round saves until it
has as much, so that documents aren't cut to shreds. The tokens sent follow each other without a gap,
and the stream is cut at every sequence end, so only the last sequence needs padding. While all queues
last, each full sequence so holds every source in its proportion, give or take the turns of such savers.

What a source has sent after r rounds is r times its share, so the rounds that send a document follow
from its place in its queue. That makes the whole schedule two running totals over small rows (document
or piece, source, length), which are computed range by range: no queue, window or partition has to wait
for an earlier one, and a source with a third of all documents is spread over many tasks.

A null source is the same queue as an empty one. A null or empty text has the end token only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.token_ids import encoder
from dealscope.llm.words import slices
from dealscope.operators.ordering import running_total
from dealscope.session import written

SEQUENCE = 4096
END = 2
#: A source sends at least this part of a sequence at a time.
LEAST_TURN = 1 / 32
_PART_BYTES = 8 << 20
#: The documents of one source meet its share in so many groups, as a source may hold a third of them.
_SPREAD = 32


def default_tokenizer() -> str:
    """The tokenizer file used if none is named: word_bpe_49k.json in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized(documents: DataFrame, tokenizer: str, end: int = END) -> DataFrame:
    """(row, doc_id, source, tokens, width, ids): a document's ids with the end token, ``width`` bytes each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        own = encoder(tokenizer)
        for part in slices(batches, "text", _PART_BYTES):
            ids, counts = own.encode(part.column("text"))
            stops = np.cumsum(counts)
            full = np.insert(ids, stops, end)
            bounds = np.concatenate([[0], stops + np.arange(1, len(stops) + 1)]) * full.itemsize
            offsets = pa.py_buffer(bounds.astype(np.int64).tobytes())
            packed = pa.Array.from_buffers(pa.large_binary(), len(stops), [None, offsets, pa.py_buffer(full.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + len(stops))), part.column("doc_id"), part.column("source"),
                    pa.array(counts + 1), pa.array(np.full(len(stops), full.itemsize, np.int32)), packed.cast(pa.binary()),
                ],
                ["row", "doc_id", "source", "tokens", "width", "ids"],
            )
            row += len(stops)

    source = F.coalesce("source", F.lit("")).alias("source")
    return documents.select("doc_id", "text", source).mapInArrow(
        encode, "row long, doc_id long, source string, tokens long, width int, ids binary"
    )


def _weight(factors: dict[str, float] | None) -> Column:
    factor = F.lit(1.0)
    for source, value in (factors or {}).items():
        factor = F.when(F.col("source") == source, F.lit(float(value))).otherwise(factor)
    return F.col("queue_tokens") * factor


def schedule(lengths: DataFrame, sequence: int = SEQUENCE, factors: dict[str, float] | None = None) -> DataFrame:
    """(row, start, length, at): the parts in which each document of (row, doc_id, source, tokens) is sent.

    ``start`` counts the document's tokens before the part, ``at`` all tokens sent before it.
    """
    if any(factor <= 0 for factor in (factors or {}).values()):
        raise ValueError("factors must be above 0")
    queued = running_total(
        lengths.withColumn("shuffled", F.xxhash64("doc_id")), ["source"], ["shuffled", "row"], "tokens", "upto"
    )
    totals = lengths.groupBy("source").agg(F.sum("tokens").alias("queue_tokens")).withColumn("weight", _weight(factors))
    whole = totals.agg(F.sum("weight").alias("all_weights"))
    earned = F.col("weight") / F.col("all_weights") * sequence
    shares = (
        totals.crossJoin(F.broadcast(whole))
        .withColumn("every", F.ceil(sequence * LEAST_TURN / earned))
        .select(F.col("source").alias("queue"), "every", (earned * F.col("every")).alias("turn_tokens"))
        .withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    )
    # A source has a turn in every ``every``-th round. Up to turn t it has sent the whole part of t * turn_tokens.
    begin = F.col("upto") - F.col("tokens")
    turns = F.sequence(
        F.greatest(F.lit(1).cast("long"), F.floor(begin / F.col("turn_tokens"))),
        F.ceil(F.col("upto") / F.col("turn_tokens")) + 1,
    )
    sent = (
        queued.join(shares, (F.col("source") == F.col("queue")) & (F.pmod("row", F.lit(_SPREAD)) == F.col("spread")))
        .select("row", "source", "every", "turn_tokens", "upto", begin.alias("begin"), F.explode(turns).alias("turn"))
        .withColumn("from", F.greatest("begin", F.floor((F.col("turn") - 1) * F.col("turn_tokens"))))
        .withColumn("length", F.least("upto", F.floor(F.col("turn") * F.col("turn_tokens"))) - F.col("from"))
        .where("length > 0")
        .withColumn("round", F.col("turn") * F.col("every") - F.pmod(F.xxhash64("source"), "every"))
        .select("row", "source", "round", "from", "length", (F.col("from") - F.col("begin")).alias("start"))
    )
    stream = running_total(sent, [], ["round", "source", "from"], "length", "end")
    return stream.select("row", "start", "length", (F.col("end") - F.col("length")).alias("at"))


def packed_pieces(
    documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE, factors: dict[str, float] | None = None
) -> DataFrame:
    """The pieces that fill the sequences.

    Columns: doc_id; start, the ids of its document before it; length; ids, as little-endian 32-bit
    numbers; doc_tokens, its document's ids with the end token; sequence_id and offset, where it stands.
    Each source takes part in proportion to its tokens, times its entry in ``factors`` if it has one.
    Repeated rows are packed each. An empty table gives no pieces.
    """
    tokens = written(tokenized(documents, tokenizer), "token-ids")
    parts = schedule(tokens.select("row", "doc_id", "source", "tokens"), sequence, factors)
    places = parts.groupBy("row").agg(F.collect_list(F.struct("start", "length", "at")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids"):
            pieces = []
            columns = (part.column(c).to_pylist() for c in ("doc_id", "tokens", "width", "ids", "places"))
            for doc_id, n, width, ids, places in zip(*columns):
                full = np.frombuffer(ids, np.uint16 if width == 2 else np.uint32).astype("<u4").tobytes()
                for place in places:
                    start, at, end = place["start"], place["at"], place["start"] + place["length"]
                    while start < end:
                        number, offset = divmod(at, sequence)
                        length = min(end - start, sequence - offset)
                        pieces.append((doc_id, start, length, full[4 * start : 4 * (start + length)], n, number, offset))
                        start, at = start + length, at + length
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names)

    # The places grow with the documents, so they are never sent whole to every task.
    return tokens.join(places.hint("merge"), "row").select("doc_id", "tokens", "width", "ids", "places").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packing_report(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return packed_pieces(documents, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def padded_sequences(pieces: DataFrame, sequence: int = SEQUENCE, pad: int = 0) -> DataFrame:
    """(sequence_id, tokens, ids): whole sequences; the last is padded to a power of two, if it isn't one."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), ordered.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    size = F.least(F.lit(sequence), F.pow(F.lit(2), F.ceil(F.log2("tokens"))).cast("int"))
    return joined.select("sequence_id", "tokens", F.rpad(ids, size * 4, F.lit(pad.to_bytes(4, "little"))).alias("ids"))
