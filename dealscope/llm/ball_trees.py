"""Metric trees by the anchors hierarchy (Moore, 2000), and the nearest of a few entries for all their points.

A tree is built from the middle out. About the square root of n anchors are picked, each the point
farthest from its anchor so far, and each takes over the points nearer to it. Anchors are then joined
in pairs, always those that fit the smallest ball, up to one root; and each anchor's points are
divided in the same way, down to small balls. Every ball keeps the sum and number of its points.

To find each point's nearest entry, balls are visited from the root with a list of entries that can
still be nearest. A ball inherits the list of the ball around it and strikes entries that are farther
than another one for every point inside. Once a single entry is left, it owns the whole ball, and its
points need not be looked at. Points of the smallest balls are compared with the entries left over.

Points and entries are integers. Balls are measured in floating point, but an entry is only struck by a
clear margin, and points are compared exactly; ties go to the smaller entry number.
"""

from __future__ import annotations

import numpy as np

#: Points in the smallest balls.
LEAF = 32
_MARGIN = 1e-9


def ball_type(width: int) -> np.dtype:
    """start, stop: the ball's points; left, right: the two balls inside it, or -1; sums: of its points."""
    return np.dtype([("start", "i4"), ("stop", "i4"), ("left", "i4"), ("right", "i4"), ("radius", "f8"), ("sums", "i8", width)])


def _anchored(points: np.ndarray) -> list[np.ndarray]:
    """The points in groups around anchors, as row numbers; one group if all points are equal."""
    anchors = [0]
    owner = np.zeros(len(points), np.int64)
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(anchors) ** 2 < len(points):
        farthest = int(distance.argmax())
        if distance[farthest] == 0:
            break
        apart = np.sqrt(((points[anchors] - points[farthest]) ** 2).sum(axis=1))
        # A point nearer to its anchor than half the way to the new one can't change over.
        asked = np.flatnonzero(distance > apart[owner] / 2)
        offered = np.sqrt(((points[asked] - points[farthest]) ** 2).sum(axis=1))
        won = offered < distance[asked]
        owner[asked[won]], distance[asked[won]] = len(anchors), offered[won]
        anchors.append(farthest)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.cumsum(np.bincount(owner, minlength=len(anchors)))[:-1])


def _joined(points: np.ndarray, groups: list[np.ndarray]):
    """The groups as nested pairs, joined from the smallest common ball up."""
    centers = np.array([points[g].mean(axis=0) for g in groups])
    radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centers)])
    weights = np.array([len(g) for g in groups], float)
    trees: list = list(groups)
    size = np.sqrt(((centers[:, None] - centers) ** 2).sum(axis=2)) + radii[:, None] + radii
    np.fill_diagonal(size, np.inf)
    for _ in range(len(groups) - 1):
        a, b = divmod(int(size.argmin()), len(groups))
        radii[a] = max(size[a, b] / 2, radii[a], radii[b])
        centers[a] = (centers[a] * weights[a] + centers[b] * weights[b]) / (weights[a] + weights[b])
        weights[a] += weights[b]
        trees[a], trees[b] = (trees[a], trees[b]), None
        gone = np.isinf(size[a])
        size[a] = np.sqrt(((centers - centers[a]) ** 2).sum(axis=1)) + radii + radii[a]
        size[a, gone] = np.inf
        size[:, a] = size[a]
        size[b] = size[:, b] = np.inf
    return next(tree for tree in trees if tree is not None)


def build(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, balls): the points' row numbers, ball by ball, and the tree's balls, the root first."""
    measured = points.astype(float)
    order: list[np.ndarray] = []
    balls: list[list[int]] = []
    placed = 0

    def place(tree) -> int:
        """Adds the ball of a pair of trees, or of a group of points, with all balls inside it."""
        nonlocal placed
        if not isinstance(tree, tuple) and len(tree) > LEAF:
            groups = _anchored(measured[tree])
            if len(groups) > 1:
                return place(_joined(measured, [tree[g] for g in groups]))
        number = len(balls)
        balls.append([placed, 0, -1, -1])
        if isinstance(tree, tuple):
            balls[number][2:] = place(tree[0]), place(tree[1])
        else:
            order.append(tree)
            placed += len(tree)
        balls[number][1] = placed
        return number

    place(np.arange(len(points)))
    rows = np.concatenate(order)
    table = np.zeros(len(balls), ball_type(points.shape[1]))
    table["start"], table["stop"], table["left"], table["right"] = np.array(balls).T
    upto = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[rows], axis=0, dtype=np.int64)])
    table["sums"] = upto[table["stop"]] - upto[table["start"]]
    _measure(table, measured[rows])
    return rows, table


def _centers(balls: np.ndarray) -> np.ndarray:
    return balls["sums"] / (balls["stop"] - balls["start"])[:, None]


def _measure(balls: np.ndarray, points: np.ndarray) -> None:
    """Sets the radii, one level of the tree at a time, as balls of one level hold different points."""
    level = np.zeros(1, np.int64)
    while len(level):
        own = balls[level]
        inside, ball = _inside(own)
        far = ((points[inside] - _centers(own)[ball]) ** 2).sum(axis=1)
        balls["radius"][level] = np.sqrt(np.maximum.reduceat(far, np.searchsorted(ball, np.arange(len(own)))))
        level = np.concatenate([own["left"], own["right"]])
        level = level[level >= 0]


def _inside(balls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all points of the balls, and which of the balls each belongs to."""
    counts = balls["stop"] - balls["start"]
    ball = np.repeat(np.arange(len(balls)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(ball)) + (balls["start"] - before)[ball], ball


def _nearest(points: np.ndarray, entries: np.ndarray, able: np.ndarray) -> np.ndarray:
    distances = ((points.astype(np.int64)[:, None] - entries) ** 2).sum(axis=2)
    return np.where(able, distances, np.iinfo(np.int64).max).argmin(axis=1)


def owned(points: np.ndarray, balls: np.ndarray, entries: np.ndarray):
    """Yields (balls, entries): balls that one entry owns each; then, last, (places, entries) of single points."""
    apart = np.sqrt(((entries[:, None] - entries).astype(float) ** 2).sum(axis=2))
    able = np.zeros((1, len(entries)), bool)
    able[0, np.unique(entries, axis=0, return_index=True)[1]] = True  # of equal entries, the first takes all
    level = np.zeros(1, np.int64)
    places, able_there = [np.zeros(0, np.int64)], [np.zeros((0, len(entries)), bool)]
    while len(level):
        own = balls[level]
        far = ((_centers(own)[:, None] - entries) ** 2).sum(axis=2)
        far[~able] = np.inf
        best = far.argmin(axis=1)
        lead = far[np.arange(len(own)), best][:, None]
        able = far - lead <= 2 * own["radius"][:, None] * apart[best] * (1 + _MARGIN) + _MARGIN * (1 + lead + np.where(able, far, 0))
        able &= np.isfinite(far)
        whole = able.sum(axis=1) == 1
        yield level[whole], best[whole]
        leaf = ~whole & (own["left"] < 0)
        inside, ball = _inside(own[leaf])
        places.append(inside)
        able_there.append(able[leaf][ball])
        inner = ~whole & ~leaf
        level = np.concatenate([own["left"][inner], own["right"][inner]])
        able = np.concatenate([able[inner], able[inner]])
    singles = np.concatenate(places)
    yield singles, _nearest(points[singles], entries, np.concatenate(able_there))


def entry_sums(points: np.ndarray, balls: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each entry, the sum of the points nearest to it and, last, their number."""
    totals = np.zeros((len(entries), points.shape[1] + 1), np.int64)
    *owners, (places, nearest) = owned(points, balls, entries)
    for balls_owned, entry in owners:
        own = balls[balls_owned]
        np.add.at(totals, entry, np.column_stack([own["sums"], own["stop"] - own["start"]]))
    np.add.at(totals, nearest, np.column_stack([points[places], np.ones(len(places), np.int64)]))
    return totals


def nearest_entries(points: np.ndarray, balls: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each point, the number of its nearest entry."""
    found = np.zeros(len(points), np.int64)
    *owners, (places, nearest) = owned(points, balls, entries)
    for balls_owned, entry in owners:
        inside, ball = _inside(balls[balls_owned])
        found[inside] = entry[ball]
    found[places] = nearest
    return found
