"""Vector codes and clusters against plain loops over Python integers, on made-up vectors with odd rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from dealscope.llm import ball_trees
from dealscope.llm.centroid_clustering import vector_clusters
from dealscope.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, X string, Entry long"


def made_up_vectors(n: int = 150) -> list[tuple]:
    rng = random.Random(7)
    centers = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(6)]
    rows = []
    for i in range(n):
        center = centers[rng.randrange(6)]
        vector = centers[0] if i % 3 == 0 else [c + rng.gauss(0, 0.2) for c in center]
        rows.append((1000 - i, [float(np.float32(v)) for v in vector], rng.choice([None, 1, 1, 2]), "x", 1))
    odd = [None, [], [0.5] * 63, [None] + [0.5] * 63, [math.nan] * 64, [math.inf] + [0.0] * 63]
    return rows + [(i, v, 1, None, None) for i, v in enumerate(odd)] + [(None, rows[5][1], 2, "x", 1), rows[7], rows[7]]


def kept(rows: list[tuple], scale: int) -> list[tuple]:
    """(vec_id, label, integer components) of the vectors that count."""
    whole = [r for r in rows if r[1] is not None and len(r[1]) == 64 and all(v is not None and math.isfinite(v) for v in r[1])]
    return [(r[0], r[2], [math.floor(scale * v) for v in r[1]]) for r in whole]


def nearest(point: list[int], centers: list[list[int]]) -> tuple[int, int]:
    return min((sum((a - b) ** 2 for a, b in zip(point, c)), i) for i, c in enumerate(centers))[::-1]


def refined(points: list[list[int]], centers: list[list[int]], rounds: int) -> list[list[int]]:
    for _ in range(rounds):
        groups: list[list] = [[] for _ in centers]
        for p in points:
            groups[nearest(p, centers)[0]].append(p)
        centers = [[sum(column) // len(g) for column in zip(*g)] if g else c for g, c in zip(groups, centers)]
    return centers


def ordered(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_codes_match_plain_k_means_of_each_part(spark):
    rows = made_up_vectors()
    vectors = kept(rows, 4096)
    first = sorted((v for v in vectors if v[0] is not None), key=lambda v: (v[0], v[2]))[:16]
    names, errors, books = [""] * len(vectors), [0] * len(vectors), []
    for at in range(0, 64, 8):
        parts = [x[at : at + 8] for _, _, x in vectors]
        book = refined(parts, [x[at : at + 8] for _, _, x in first], 6)
        books += [v for entry in book for v in entry]
        for i, part in enumerate(parts):
            entry, distance = nearest(part, book)
            names[i] += f"{entry:02x}"
            errors[i] += distance
    by_label: dict = {}
    for (_, label, _), error in zip(vectors, errors):
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    want = [(v[0], name, error, by_label[v[1]], digest) for v, name, error in zip(vectors, names, errors)]
    found = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert ordered(map(tuple, found.collect())) == ordered(want)


def test_clusters_match_plain_k_means(spark):
    rows = made_up_vectors()
    vectors = kept(rows, 1024)
    drawn = sorted((hashlib.sha256(f"3:{v[0]}".encode()).hexdigest(), v[2]) for v in vectors if v[0] is not None)[:8]
    centers = refined([x for _, _, x in vectors], [x for _, x in drawn], 10)
    assigned = [nearest(x, centers) for _, _, x in vectors]
    sums = [sum(d for c, d in assigned if c == number) for number in range(8)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    want = [(v[0], c, d, sums[c], sum(sums), digests[c]) for v, (c, d) in zip(vectors, assigned)]
    found = vector_clusters(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert ordered(map(tuple, found.collect())) == ordered(want)


@pytest.mark.parametrize("job", [vector_codes, vector_clusters])
def test_few_and_no_vectors(spark, job):
    rows = made_up_vectors()
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
    assert job(spark.createDataFrame(rows[-9:-3], SCHEMA)).count() == 0  # none is whole
    single = job(spark.createDataFrame([rows[1]], SCHEMA)).first()
    assert (single["vec_id"], single[2]) == (999, 0)


@pytest.mark.parametrize("job", [vector_codes, vector_clusters])
def test_huge_components_are_bounded(spark, job):
    rows = [(1, [3e38] * 64, 1, "", 1), (2, [-3e38] * 64, 1, "", 1), (3, [0.0] * 64, 1, "", 1)]
    assert job(spark.createDataFrame(rows, SCHEMA)).count() == 3


def test_trees_find_the_nearest_entry_of_every_point():
    """Also with many equal points, equal entries and exact ties."""
    rng = np.random.default_rng(1)
    for trial in range(60):
        n, width, k = rng.integers(1, [500, 9, 17])
        reach = int(rng.choice([2, 100, 1 << 27]))
        points = rng.integers(-reach, reach + 1, (n, width)).astype(np.int32)
        if trial % 3 == 0:
            points[rng.random(n) < 0.5] = points[0]
        entries = points[rng.integers(0, n, k)].astype(np.int64) if trial % 2 else rng.integers(-reach, reach + 1, (k, width))
        order, balls = ball_trees.build(points)
        own = points[order].astype(np.int64)
        want = ((own[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
        assert sorted(order) == list(range(n))
        assert (ball_trees.nearest_entries(own, balls, entries) == want).all()
        for entry, sums in enumerate(ball_trees.entry_sums(own, balls, entries)):
            assert [*own[want == entry].sum(axis=0), (want == entry).sum()] == list(sums)
