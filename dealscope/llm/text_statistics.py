r"""Counts over the words, lines and characters of whole texts, for many documents at once.

Words are what stands between ASCII white space, compared exactly. Lines are split at \n.
A null text counts as empty; its only line has no word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from dealscope.llm.words import mix, split_words, text_bytes, window_hashes

SYMBOLS = b"#*$%&|<>"
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines", "n_line_words",
    "n_upper", "n_digits", "n_marks", "n_alone", "squared_lengths",
]


def _duplicate_lines(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Lines with a word that repeat an earlier line of their document."""
    counts = []
    for lo, hi in zip(bounds, bounds[1:]):
        lines = [x for x in data[lo:hi].split(b"\n") if x and not x.isspace()]
        counts.append(len(lines) - len(set(lines)))
    return np.array(counts, np.int64)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    again = np.zeros(len(keys), bool)
    same = ordered[1:] == ordered[:-1]
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """One array per name in COUNTS, with a value per document.

    n_repeat_words counts words inside windows of three words found twice or more in the text;
    n_alone counts words without a letter or digit; n_marks counts ``!``; squared_lengths is the
    sum of squared word lengths in bytes; n_line_words counts lines that have a word.
    """
    data, bounds = text_bytes(column)
    words = split_words(data, bounds, fold=False)
    document = words.document()

    def per_document(at: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(at, bounds))

    def of_bytes(chosen: np.ndarray) -> np.ndarray:
        return per_document(np.flatnonzero(chosen[data]))

    def of_words(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[words.first[1:]] - sums[words.first[:-1]]

    byte = np.arange(256)
    space = np.isin(byte, [0x20, *range(0x09, 0x0E)])
    continued = (byte >= 0x80) & (byte < 0xC0)
    letter = (byte >= 0x80) | np.array([chr(b).isalnum() for b in range(256)])
    hashes, at = window_hashes(words, 3)
    owner = document[at].astype(np.uint64)
    start = at[_repeated(mix(hashes + mix(owner)))]
    covered = np.zeros(len(words.hash), bool)
    for j in range(3):
        covered[start + j] = True
    order = np.lexsort((words.hash, document))
    new = np.ones(len(order), bool)
    new[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (document[order][1:] != document[order][:-1])
    letters = np.concatenate([[0], np.cumsum(letter[data], dtype=np.int64)])
    lengths = words.end - words.start
    breaks = np.flatnonzero(data == 10)
    line = document + np.searchsorted(breaks, words.start)
    return {
        "n_words": np.diff(words.first),
        "word_chars": of_bytes(~space & ~continued),
        "n_symbols": of_bytes(np.isin(byte, list(SYMBOLS))),
        "n_dup_lines": _duplicate_lines(data.tobytes(), bounds),
        "n_repeat_words": of_words(covered),
        "n_distinct_words": of_words(new),
        "n_lines": per_document(breaks) + 1,
        "n_line_words": of_words(np.diff(line, prepend=-1) > 0),
        "n_upper": of_bytes((byte >= 65) & (byte <= 90)),
        "n_digits": of_bytes((byte >= 48) & (byte <= 57)),
        "n_marks": of_bytes(byte == 33),
        "n_alone": of_words(letters[words.end] == letters[words.start]),
        "squared_lengths": of_words(lengths * lengths),
    }
