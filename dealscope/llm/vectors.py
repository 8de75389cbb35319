"""Embedding vectors as exact integers, in numpy form inside Arrow batches.

A vector is kept if it has the stated number of components, none of them null, NaN or infinite. Each
component x becomes floor(scale * x). Components beyond ``LIMIT`` steps either way count as the limit,
so that squared distances of up to 64 components fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT = 1 << 27
LARGEST_LONG = (1 << 63) - 1


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose rows all have ``width`` numbers, as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists(rows: np.ndarray) -> pa.Array:
    """The reverse of ``matrix``."""
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(rows.ravel()))


def integer_vectors(embeddings: DataFrame, scale: int, dimensions: int, *others: str) -> DataFrame:
    """(vec_id, the ``others``, x): the kept vectors with integer components. Repeated rows stay."""
    carried = ["vec_id", *others]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("embedding")
            batch = batch.filter(pc.equal(pc.fill_null(pc.list_value_length(given), -1), dimensions))
            x = matrix(batch.column("embedding").cast(pa.list_(pa.float64())), dimensions)
            finite = np.isfinite(x).all(axis=1)
            steps = np.clip(np.floor(x[finite] * scale), -LIMIT, LIMIT).astype(np.int32)
            batch = batch.filter(pa.array(finite))
            yield pa.RecordBatch.from_arrays([*map(batch.column, carried), lists(steps)], [*carried, "x"])

    chosen = embeddings.select(*carried, "embedding")
    kinds = ", ".join(f"`{c}` {chosen.schema[c].dataType.simpleString()}" for c in carried)
    return chosen.mapInArrow(convert, f"{kinds}, x array<int>")


def summed(totals: DataFrame, *keys: str) -> dict[tuple, int]:
    """Exact sums of the column ``total`` by key. The keys must be few at any input size."""
    sums = totals.groupBy(*keys).agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
    return {tuple(row)[:-1]: int(row["total"]) for row in sums.collect()}
