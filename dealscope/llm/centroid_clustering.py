"""K-means with an incremental distance matrix, exact in integers.

Every vector carries its dot products with all centroids from round to round. When centroids move, a dot
product changes only by the components that moved, so only those are multiplied. Squared distances
follow from the dot products and the lengths of vector and centroid, without rounding.

The vectors with their dot products are one table, written anew each round under the checkpoint
folder; the version before is then deleted. A lost executor costs its tasks of one round. Only
centroids and their sums pass through the driver. Rounds that move no centroid end the work early.

Vectors that ``dealscope.llm.vectors`` doesn't keep are left out. Repeated rows count each. Vectors
without a vec_id are clustered but start no centroid. Fewer vectors than clusters give fewer
clusters; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.vectors import LARGEST_LONG, integer_vectors, lists, matrix, summed
from dealscope.llm.versions import Versions

CLUSTERS, ROUNDS, SEED = 8, 10, 3
DIMENSIONS, SCALE = 64, 1024
_STATE = "vec_id long, x array<int>, dots array<long>, cluster int, distance long"


def _moved(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The state with dot products, nearest centroids and distances for the centroids ``after``."""
    moves = [(at, (new - old)[at]) for old, new in zip(before, after) for at in [np.flatnonzero(new != old)]]
    squares = (after * after).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), after.shape[1]).astype(np.int64)
            dots = matrix(batch.column("dots"), len(after)).copy()
            for number, (at, change) in enumerate(moves):
                if len(at):
                    dots[:, number] += x[:, at] @ change
            distances = (x * x).sum(axis=1)[:, None] - 2 * dots + squares
            nearest = distances.argmin(axis=1)
            columns = [
                batch.column("vec_id"), batch.column("x"), lists(dots), pa.array(nearest.astype(np.int32)),
                pa.array(distances[np.arange(len(x)), nearest]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "x", "dots", "cluster", "distance"])

    return state.mapInArrow(update, _STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each cluster's vectors; a cluster without any keeps its centroid."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            x, cluster = matrix(batch.column("x"), width), batch.column("cluster").to_numpy()
            for number in range(k):
                own = x[cluster == number]
                sums[number, :width] += own.sum(axis=0, dtype=np.int64)
                sums[number, width] += len(own)
        number, place = np.nonzero(sums)
        columns = [pa.array(number), pa.array(place), pa.array(sums[number, place])]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "place", "total"])

    sums = summed(state.select("x", "cluster").mapInArrow(add, "cluster long, place long, total long"), "cluster", "place")
    means = centroids.copy()
    for number in range(k):
        if count := sums.get((number, width), 0):
            means[number] = [sums.get((number, place), 0) // count for place in range(width)]
    return means


def vector_clusters(
    embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
    dimensions: int = DIMENSIONS, scale: int = SCALE,
) -> DataFrame:
    """Per kept vector its cluster, its squared distance, the sums of distances, and a digest of its centroid.

    Columns: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256. The centroids start as
    the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Ties go to the smaller cluster number.
    Sums of distances beyond 64 bits are given as the largest long.
    """
    vectors = integer_vectors(embeddings, scale, dimensions)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(drawn, "x").limit(clusters).collect()
    centroids = np.array([row["x"] for row in first], np.int64).reshape(len(first), dimensions)
    origin = np.zeros_like(centroids)
    versions = Versions("vector-clusters")
    start = vectors.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(first)))
    if not first:  # nothing to measure distances to
        start = start.limit(0)
        centroids = origin = np.zeros((1, dimensions), np.int64)
    state = versions.replace(_moved(start, origin, centroids))
    for _ in range(rounds):
        means = _means(state, centroids)
        if (means == centroids).all():
            break
        state, centroids = versions.replace(_moved(state, centroids, means)), means

    inertia = summed(state.select("cluster", F.col("distance").alias("total")), "cluster")
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    by_cluster = state.sparkSession.createDataFrame(
        [
            (number, min(inertia.get((number,), 0), LARGEST_LONG), min(sum(inertia.values()), LARGEST_LONG), digest)
            for number, digest in enumerate(digests)
        ],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row for each centroid, however many vectors there are.
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(by_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
