"""Token counts of whole texts with a byte-level BPE tokenizer file, without encoding most of the text.

Before any text is read, every string of the vocabulary is encoded alone. Those that come out as the
one token they name are proven whole tokens. A text is then only split into its pre-tokens: a proven
one counts as one token, and merges run for the others alone, once for each that a worker remembers.

Special tokens that occur in a text count as one each and part the text there, as the library reads
them by default. Nothing is added, cut off or padded. A null text counts as an empty one: 0 tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.words import slices

#: What byte-level BPE splits texts by, before it merges anything.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A place where no pre-token goes on: white space after something else.
_SAFE_CUT = regex.compile(r"(?<=\S)\s")
_PART = 1 << 20
#: Pre-tokens that a worker remembers at most, and their greatest length; the limits only cost time.
_MOST_REMEMBERED = 1_000_000
_LONGEST_REMEMBERED = 64


def default_tokenizer() -> str:
    """The tokenizer file used if none is named: byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _load(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings that are a pre-token of their own and encode as one token."""
    tokenizer = _load(path)
    rules = json.loads(tokenizer.to_str())
    split = rules["pre_tokenizer"] or {}
    if rules["normalizer"] or (split.get("type"), split.get("use_regex"), split.get("add_prefix_space")) != ("ByteLevel", True, False):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    numbers = sorted(set(tokenizer.get_vocab().values()) - set(tokenizer.get_added_tokens_decoder()))
    strings = tokenizer.decode_batch([[n] for n in numbers], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(
        text for text, n, found in zip(strings, numbers, encoded) if found.ids == [n] and PRE_TOKENS.findall(text) == [text]
    )


class _UnknownCharacter(Exception):
    """A pre-token holds a character that Unicode versions may classify differently."""


class TokenCounter(dict):
    """Tokens by pre-token: 1 for the proven ones, the others merged when they are first asked for."""

    def __init__(self, path: str, proven: Iterable[str]):
        super().__init__(dict.fromkeys(proven, 1))
        from tokenizers.pre_tokenizers import ByteLevel

        self.proven = proven
        self.tokenizer = _load(path)
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def _merged(self, piece: str) -> int:
        return sum(len(self.tokenizer.model.tokenize(text)) for text, _ in self.as_bytes.pre_tokenize_str(piece))

    def __missing__(self, piece: str) -> int:
        if not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in piece):
            raise _UnknownCharacter
        tokens = self._merged(piece)
        if len(piece) <= _LONGEST_REMEMBERED:
            if len(self) > _MOST_REMEMBERED:
                self.clear()
                self.update(dict.fromkeys(self.proven, 1))
            self[piece] = tokens
        return tokens

    def _count_part(self, text: str) -> int:
        try:
            return sum(map(self.__getitem__, PRE_TOKENS.findall(text)))
        except _UnknownCharacter:  # then only the tokenizer itself can say where its pre-tokens end
            return sum(len(self.tokenizer.model.tokenize(piece)) for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _count_plain(self, text: str) -> int:
        """Long texts are counted part by part, so that their pre-tokens never stand in memory all at once."""
        total = start = 0
        while len(text) - start > _PART:
            cut = _SAFE_CUT.search(text, start + _PART)
            if not cut:
                break
            total += self._count_part(text[start : cut.start()])
            start = cut.start()
        return total + self._count_part(text[start:] if start else text)

    def count(self, text: str) -> int:
        if not self.special or not self.special.search(text):
            return self._count_plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))


_counters: dict[str, TokenCounter] = {}


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): a text's UTF-8 bytes, its tokens, and whether they exceed ``limit``.

    One row per input row, repeated ones and those without doc_id included; other columns play no part.
    """
    proven = documents.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _counters:
            _counters[tokenizer] = TokenCounter(tokenizer, proven.value)
        own = _counters[tokenizer]
        for part in slices(batches, "text"):
            tokens = pa.array([own.count(text) for text in part.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    counted = documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
