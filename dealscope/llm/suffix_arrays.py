"""Suffix arrays by induced sorting (Nong, Zhang and Chan, 2009), and permuted common prefixes, in numpy.

A suffix is smaller (S) or larger (L) than the one that follows it. The leftmost S suffixes after an L are
sorted first; all others follow from them in two passes over the buckets of the first byte, one forward and
one backward. The passes take a whole bucket at a time, so their cost is a few vector operations per byte.
"""

from __future__ import annotations

import numpy as np

from dealscope.llm.words import mix

END = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next. The end mark is."""
    differs = np.flatnonzero(text[:-1] != text[1:])
    at = np.searchsorted(differs, np.arange(len(text) - 1))
    found = differs[np.minimum(at, len(differs) - 1)]
    return np.append(text[found] < text[found + 1], True)


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _order_names(names: np.ndarray, step: int = 1) -> np.ndarray:
    """Rank of each suffix of a row of names, from the ranks of their first ``step`` names, recursively."""
    if step >= len(names) or names.max() == len(names) - 1:
        return names
    later = np.zeros(len(names), np.int64)
    later[:-step] = names[step:] + 1
    return _order_names(_ranks(names * (len(names) + 1) + later), 2 * step)


def _induce(text: np.ndarray, smaller: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost S suffixes in the order given."""
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    order = np.full(len(text), -1, np.int64)

    def send(found: np.ndarray, wanted: bool, free: np.ndarray) -> None:
        """Puts the suffixes before ``found`` that are of the wanted kind into the next free places."""
        before = found[found > 0] - 1
        before = before[smaller[before] == wanted]
        letters = text[before]
        by_letter = np.argsort(letters, kind="stable")
        counts = np.bincount(letters, minlength=256)
        place = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        ordered = letters[by_letter]
        if wanted:
            order[free[ordered] - 1 - place] = before[by_letter]
            free -= counts
        else:
            order[free[ordered] + place] = before[by_letter]
            free += counts

    letters = text[first]
    firsts = first[np.argsort(letters, kind="stable")]
    counts = np.bincount(letters, minlength=256)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    free = begins.copy()
    for letter in np.flatnonzero(sizes):
        done = begins[letter]
        while done < free[letter]:
            upto = free[letter]
            send(order[done:upto], False, free)
            done = upto
        send(firsts[bounds[letter] : bounds[letter + 1]], False, free)
    larger_ends, free = free, ends.copy()
    for letter in np.flatnonzero(sizes)[::-1]:
        if letter == END:
            order[0] = len(text) - 1
            break
        done = ends[letter]
        while done > free[letter]:
            downto = free[letter]
            send(order[downto:done][::-1], True, free)
            done = downto
        send(order[begins[letter] : larger_ends[letter]][::-1], True, free)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of every suffix of a row of bytes, in order. The last byte is 0, and no other."""
    if len(text) < 3:
        return np.arange(len(text))[::-1]
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ordered = order[is_leftmost[order]]
    # Substrings between leftmost S suffixes are equal if their lengths and hashes are.
    powers = np.multiply.accumulate(np.full(len(text), _BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * powers)])
    stop = np.append(leftmost[1:], len(text) - 1) + 1
    place = np.searchsorted(leftmost, ordered)
    ends = stop[place]
    # Equal substrings at other places have sums that differ by a power of the base.
    value = mix((sums[ends] - sums[ordered]) * powers[len(text) - 1 - ordered]) + (ends - ordered).astype(np.uint64)
    names = np.empty(len(leftmost), np.int64)
    names[place] = np.cumsum(np.concatenate([[False], value[1:] != value[:-1]]))
    return _induce(text, smaller, leftmost[np.argsort(_order_names(names), kind="stable")])


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Per suffix by position: its common prefix with the suffix before it in order, and that suffix.

    A prefix is one shorter than that of the position before, unless the bytes in front of the two
    suffixes differ; only there, and at the given ``starts``, are bytes compared. Lengths over ``most``
    are cut to it there.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = n - 1
    compared = np.ones(n, bool)
    compared[1:] = (before[1:] == 0) | (text[:-1] != text[before[1:] - 1])
    compared[starts] = True
    at = np.flatnonzero(compared)
    padded = np.concatenate([text, np.zeros(most + 16, np.uint8)])
    eights = np.ndarray((len(padded) - 7,), "<u8", padded.tobytes(), strides=(1,))
    lengths = np.zeros(len(at), np.int64)
    going = np.arange(len(at))
    while len(going):
        a, b = at[going] + lengths[going], before[at[going]] + lengths[going]
        apart = eights[np.minimum(a, n)] ^ eights[np.minimum(b, n)]
        low = apart & (~apart + np.uint64(1))
        same = np.where(apart == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        lengths[going] += same
        going = going[(same == 8) & (lengths[going] < most)]
    base = np.searchsorted(at, np.arange(n), "right") - 1
    return np.maximum(lengths[base] - (np.arange(n) - at[base]), 0), before
