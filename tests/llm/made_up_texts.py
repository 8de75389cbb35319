"""Small made-up document tables for tests: random words, shared lines, edited copies and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Null, empty, blank, one word, other white space, control characters, non-ASCII letters.
ODD_TEXTS = [None, "", " \n\t ", "word", "\n\n", "a\x0bb\x0cc\rd", "\x00 \x01", "Ünï çödé ÀÉ àé 漢字 漢字", "A a A a A a"]


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"W{rng.randrange(vocabulary)}x" if rng.random() < 0.1 else f"w{rng.randrange(vocabulary)}x" for _ in range(words))


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Random texts in several lines, among them exact copies, edited copies and shared lines, and the odd ones."""
    rng = random.Random(seed)
    shared = [sentence(rng, rng.randint(2, 12)) for _ in range(6)]
    found: list[str | None] = []
    for i in range(n):
        lines = [sentence(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
        for line in rng.sample(shared, 2):
            lines.insert(rng.randint(0, len(lines)), rng.choice([line, f" {line.upper()}\t", line]))
        found.append("\n".join(lines))
        if i % 6 == 0:
            found.append(found[-1])
        if i % 4 == 0:
            words = found[-1].split(" ")
            for _ in range(rng.randint(1, 6)):
                words[rng.randrange(len(words))] = "edited"
            found.append(" ".join(words))
    return found + ODD_TEXTS


def table(spark: SparkSession, rows: list[str | None] | list[tuple]) -> DataFrame:
    """Documents of texts, numbered from 1, or of (doc_id, text) pairs."""
    pairs = [r if isinstance(r, tuple) else (i + 1, r) for i, r in enumerate(rows)]
    full = [(i, t, "en", "web" if (i or 0) % 3 else "books", len(t or "")) for i, t in pairs]
    return spark.createDataFrame(full, DOCUMENTS)


def by_id(df: DataFrame) -> dict[int, tuple]:
    """The rows of a result by doc_id, without it."""
    return {r[0]: tuple(r)[1:] for r in df.collect()}
