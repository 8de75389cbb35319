"""SuperMinHash signatures (Ertl, 2017) of many sets at once.

Each element visits the positions of a signature in a random order of its own, offering
rank 0, 1, 2, ... plus a random fraction. As an element's offers all go to different
positions, equal positions of two signatures estimate the Jaccard similarity with less
variance than independent minima. An element stops as soon as its next rank can lower no
position, which for sets larger than the signature happens after a few steps.
"""

from __future__ import annotations

import numpy as np

from dealscope.llm.words import mix

_STEPS = np.arange(1, 256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_PART = 1 << 17


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """One row of ``size`` values per set; ``owner`` gives each element hash's set. Empty sets keep the largest value.

    ``size`` is at most 255. Elements are taken in parts of bounded size, so a set may be of any size.
    """
    lowest = np.full((sets, size), _EMPTY)
    flat = lowest.reshape(-1)
    for lo in range(0, len(elements), _PART):
        seed, row = elements[lo : lo + _PART], owner[lo : lo + _PART].astype(np.int64)
        order = None
        for rank in range(size):
            if rank:
                open_sets = lowest.max(axis=1) >= np.uint64(rank << 56)
                going = open_sets[row]
                if not going.any():
                    break
                if not going.all():
                    seed, row = seed[going], row[going]
                    order = order[going]
            draw = mix(seed + _STEPS[rank])
            pick = rank + (draw % np.uint64(size - rank)).astype(np.int64)
            if order is None:
                order = np.tile(np.arange(size, dtype=np.uint8), (len(seed), 1))
            each = np.arange(len(seed))
            at = order[each, pick]
            order[each, pick] = order[each, rank]
            np.minimum.at(flat, row * size + at, np.uint64(rank << 56) | (mix(draw) >> np.uint64(8)))
    return lowest
