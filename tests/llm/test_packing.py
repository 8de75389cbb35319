from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from made_up_texts import table, texts
from pyspark.sql import functions as F

from dealscope.llm import packing


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer()


def plain_ids(path: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, packing.END]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_hold_every_token_once(spark, tokenizer, file):
    path = os.path.join(os.path.dirname(tokenizer), file)
    rows = texts(7, 40) + ["<|endoftext|> it's DON'T 12345 e\u0301 \u00e9 \u2028 x\u00a0y\u3000z \x1c \x85", "long " * 9000]
    pieces = packing.packed_pieces(table(spark, rows), path, 512).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert sorted(documents) == list(range(1, len(rows) + 1))
    for i, text in enumerate(rows, 1):
        own = sorted(documents[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == plain_ids(path, text)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert sorted(sequences) == list(range(len(sequences)))
    for number, own in sequences.items():
        own.sort(key=lambda p: p.offset)
        sizes = [p.length for p in own]
        assert [p.offset for p in own] == [0, *np.cumsum(sizes)[:-1]]
        assert sum(sizes) == 512 or number == len(sequences) - 1


def test_sources_keep_their_proportions(spark, tokenizer):
    rows = [(i, "some words of one text " * 20, "a" if i % 4 else "b") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.packed_pieces(docs, tokenizer, 1024).join(docs.select("doc_id", "source"), "doc_id")
    shares = pieces.groupBy("sequence_id").pivot("source", ["a", "b"]).agg(F.sum("length")).orderBy("sequence_id").collect()
    assert all(0.15 < (r.b or 0) / 1024 < 0.35 for r in shares[1:-1])


def test_every_window_has_the_target_proportions(spark, tokenizer):
    """Documents far longer than a window, one source with twice its share, and one too small for a turn a round."""
    sources = ["a"] * 4 + ["b"] * 3 + ["c"] * 2 + ["d"]
    rows = [(i, "some words of one text " * (1200 if s != "d" else 60), s) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {r.source: r.n for r in packing.tokenized(docs, tokenizer).groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    for factors in (None, {"b": 2.0}):
        weights = {s: n * (factors or {}).get(s, 1.0) for s, n in sizes.items()}
        pieces = packing.packed_pieces(docs, tokenizer, 1024, factors).join(docs.select("doc_id", "source"), "doc_id")
        found = pieces.groupBy("sequence_id").pivot("source", list("abcd")).agg(F.sum("length")).orderBy("sequence_id").collect()
        all_last = int(min(sizes[s] / weights[s] for s in sizes) * sum(weights.values()) / 1024) - 1
        assert all_last > 20
        for window in found[:all_last]:
            for s in sizes:
                assert abs((window[s] or 0) - 1024 * weights[s] / sum(weights.values())) <= 1024 / 32 + len(sizes)


def test_factors_must_be_positive(spark, tokenizer):
    with pytest.raises(ValueError):
        packing.packed_pieces(table(spark, ["one"]), tokenizer, 64, {"web": 0.0})


def test_checksums_repeated_rows_and_empty_table(spark, tokenizer):
    docs = table(spark, [(1, "one text"), (1, "one text"), (None, None)])
    found = packing.packing_report(docs, tokenizer).collect()
    ids = np.array(plain_ids(tokenizer, "one text"), "<u4").tobytes()
    assert sorted((r.doc_id or 0, r.ids_crc32) for r in found) == [
        (0, zlib.crc32(np.array([2], "<u4").tobytes())), (1, zlib.crc32(ids)), (1, zlib.crc32(ids))
    ]
    assert packing.packing_report(table(spark, []), tokenizer).count() == 0


def test_padded_sequences(spark, tokenizer):
    pieces = packing.packed_pieces(table(spark, ["one two three four five " * 40, "six"]), tokenizer, 64)
    whole = packing.padded_sequences(pieces, 64).orderBy("sequence_id").collect()
    assert [len(r.ids) for r in whole[:-1]] == [256] * (len(whole) - 1)
    last = whole[-1]
    assert len(last.ids) // 4 in (1, 2, 4, 8, 16, 32, 64) and len(last.ids) // 4 >= last.tokens
    assert last.ids[last.tokens * 4 :] == bytes(len(last.ids) - last.tokens * 4)
