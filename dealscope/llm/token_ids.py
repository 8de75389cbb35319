"""Token ids of text columns with a tokenizer file, encoding each distinct word once where that gives the same ids."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from dealscope.llm.words import split_words, text_bytes

#: Words that a worker remembers at most, about 60 MB; the limit only costs time.
_MOST_WORDS = 2_000_000
#: Words that are encoded as one text, and texts that are encoded at once.
_WORDS_IN_TEXT = 500
_TEXTS_AT_ONCE = 50


class TextEncoder:
    """Encodes whole texts without special tokens. Null texts have no ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.by_word = self._ids("a b c") == self._ids("a") + self._ids("\nb") + self._ids("c ")
        self.mark, self.mark_id = self._find_mark()
        self._forget()

    def _find_mark(self) -> tuple[str, int]:
        """A special token that can stand between words without changing their ids; an empty text if there is none."""
        for number, token in self.tokenizer.get_added_tokens_decoder().items():
            if self._ids(f"a{token.content}b") == [*self._ids("a"), number, *self._ids("b")]:
                return token.content, number
        return "", -1

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.kind)

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.array([len(x) for x in lists], np.int64)
        flat = np.fromiter((i for x in lists for i in x), self.kind, int(counts.sum()))
        return flat, counts

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_all`` for single words, which are encoded many to a text, with marks between them."""
        if not self.mark:
            return self._encode_all(words)
        groups = [words[i : i + _WORDS_IN_TEXT] for i in range(0, len(words), _WORDS_IN_TEXT)]
        found = []
        for i in range(0, len(groups), _TEXTS_AT_ONCE):
            texts = [self.mark.join(group) for group in groups[i : i + _TEXTS_AT_ONCE]]
            for group, done in zip(groups[i:], self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(done.ids, np.int64)
                marks = np.flatnonzero(ids == self.mark_id)
                if len(marks) == len(group) - 1:
                    counts = np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
                    found.append((np.delete(ids, marks).astype(self.kind), counts))
                else:  # a word holds the mark itself
                    found.append(self._encode_all(group))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        """Remembers the ids of new words, given by ascending hash."""
        if len(self.known) + len(hashes) > _MOST_WORDS:
            self._forget()
        text = data.tobytes()
        ids, counts = self._encode_words([text[a:b].decode() for a, b in zip(start.tolist(), end.tolist())])
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.begin = np.insert(self.begin, place, len(self.ids) + np.cumsum(counts) - counts)
        self.count = np.insert(self.count, place, counts)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one row, and how many each text has."""
        if not self.by_word:
            return self._encode_all([t or "" for t in column.to_pylist()])
        data, bounds = text_bytes(column)
        words = split_words(data, bounds, fold=False)
        distinct, first, place = np.unique(words.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != distinct[~new]
        if new.any():
            if len(self.known) + new.sum() > _MOST_WORDS:
                new[:] = True
            self._learn(data, words.start[first[new]], words.end[first[new]], distinct[new])
        at = np.searchsorted(self.known, distinct)
        counts = self.count[at][place].astype(np.int64)
        ends = np.cumsum(counts)
        pick = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begin[at][place] - ends + counts, counts)
        totals = np.concatenate([[0], ends])
        return self.ids[pick], totals[words.first[1:]] - totals[words.first[:-1]]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
