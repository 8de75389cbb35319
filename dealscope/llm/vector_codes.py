"""Short codes for embedding vectors: each of 8 parts is named by its nearest entry in a learned codebook.

The codebooks are learned by k-means in exact integers, over metric trees (``dealscope.llm.ball_trees``).
Each Arrow batch of vectors gets one tree for each part, once; the trees are written under the
checkpoint folder. A round reads their balls and points, and gives back sums and counts by entry, which
Spark adds up. Only these and the codebooks, whose size is fixed, pass through the driver.

Vectors that ``dealscope.llm.vectors`` doesn't keep are left out. Repeated rows count each. Vectors
without a vec_id get codes but start no codebook entry. Fewer vectors than entries give shorter
codebooks; without any there are no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm import ball_trees
from dealscope.llm.vectors import LARGEST_LONG, integer_vectors, matrix, summed
from dealscope.session import written

DIMENSIONS, SCALE = 64, 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Vectors in one tree at most.
_BLOCK = 4096
#: Over how many tasks the rows of one label are spread when they meet the label's sum.
_SALTS = 64


def _grown(vectors: DataFrame) -> DataFrame:
    """One row per block of vectors: their ids and labels, and for each part the points, their order and the balls."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _BLOCK):
                batch = whole.slice(start, _BLOCK)
                points, orders, balls = [], [], []
                for part in np.split(matrix(batch.column("x"), DIMENSIONS), PARTS, axis=1):
                    order, tree = ball_trees.build(part)
                    points.append(part[order].tobytes())
                    orders.append(order.astype(np.int32).tobytes())
                    balls.append(tree.tobytes())
                bounds = pa.array([0, batch.num_rows], pa.int32())
                carried = [pa.ListArray.from_arrays(bounds, batch.column(c)) for c in ("vec_id", "label")]
                trees = [pa.array([x], pa.list_(pa.binary())) for x in (points, orders, balls)]
                yield pa.RecordBatch.from_arrays([*carried, *trees], ["vec_ids", "labels", "points", "orders", "balls"])

    kinds = ", ".join(f"{c}s array<{vectors.schema[c].dataType.simpleString()}>" for c in ("vec_id", "label"))
    return vectors.mapInArrow(grow, f"{kinds}, points array<binary>, orders array<binary>, balls array<binary>")


def _tree(points: bytes, balls: bytes) -> tuple[np.ndarray, np.ndarray]:
    width = DIMENSIONS // PARTS
    return np.frombuffer(points, np.int32).reshape(-1, width), np.frombuffer(balls, ball_trees.ball_type(width))


def _refined(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the floored mean of the parts nearest to it; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for points, balls in zip(batch.column("points").to_pylist(), batch.column("balls").to_pylist()):
                for part in range(parts):
                    totals[part] += ball_trees.entry_sums(*_tree(points[part], balls[part]), codebooks[part])
        at = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([*map(pa.array, at), pa.array(totals[at])], ["part", "entry", "place", "total"])

    found = trees.select("points", "balls").mapInArrow(add, "part long, entry long, place long, total long")
    sums = summed(found, "part", "entry", "place")
    refined = codebooks.copy()
    for part, entry in np.ndindex(parts, entries):
        if count := sums.get((part, entry, width), 0):
            refined[part, entry] = [sums.get((part, entry, place), 0) // count for place in range(width)]
    return refined


def _coded(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error) for every vector in the trees."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (points, orders, balls) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("points", "orders", "balls")))):
                ids, labels = (batch.column(c).slice(i, 1).flatten() for c in ("vec_ids", "labels"))
                names, errors = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for part, codebook in enumerate(codebooks):
                    own, tree = _tree(points[part], balls[part])
                    nearest = ball_trees.nearest_entries(own, tree, codebook)
                    order = np.frombuffer(orders[part], np.int32)
                    names[order, part] = nearest
                    errors[order] += ((own - codebook[nearest]) ** 2).sum(axis=1)
                codes = [row.tobytes().hex() for row in names]
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(codes, pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    kinds = ", ".join(f"{c} {trees.schema[c + 's'].dataType.elementType.simpleString()}" for c in ("vec_id", "label"))
    return trees.mapInArrow(encode, f"{kinds}, code string, error long")


def _with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the sum of errors over all rows of the same label; rows without one share a sum.

    The labels may be many, so their sums are joined as a table. Each is repeated for every salt, so
    that a label with most of the rows is spread over as many tasks.
    """
    total = F.least(F.sum(F.col("error").cast("decimal(20,0)")), F.lit(LARGEST_LONG)).cast("long")
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(total.alias("label_error"))
    repeated = sums.withColumn("of_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(_SALTS)).cast("int"))
    return salted.join(repeated, F.col("label").eqNullSafe(F.col("of_label")) & (F.col("salt") == F.col("of_salt")))


def vector_codes(embeddings: DataFrame) -> DataFrame:
    """Per kept vector its code, two hexadecimal digits a part, and how far the code is from it.

    Columns: vec_id; code; error, the squared distances of all parts to their entries; label_error, the
    error summed over equal labels, the largest long if beyond 64 bits; codebooks_sha256, a digest of
    all entries. Each codebook starts as the parts of the vectors with the smallest vec_ids.
    """
    vectors = integer_vectors(embeddings, SCALE, DIMENSIONS, "label")
    first = vectors.where("vec_id is not null").select("vec_id", "x").orderBy("vec_id", "x").limit(ENTRIES).collect()
    entries = np.array([row["x"] for row in first], np.int64).reshape(len(first), PARTS, DIMENSIONS // PARTS)
    codebooks = entries.transpose(1, 0, 2)
    trees = written(_grown(vectors if first else vectors.limit(0)), "vector-trees")
    for _ in range(ROUNDS if first else 0):
        refined = _refined(trees, codebooks)
        if (refined == codebooks).all():
            break
        codebooks = refined
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = written(_coded(trees, codebooks), "vector-codes")
    return _with_label_errors(coded).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
