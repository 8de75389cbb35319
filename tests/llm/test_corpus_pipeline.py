from __future__ import annotations

import os
from collections import Counter

import pytest
from made_up_texts import table, texts
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("rows", [texts(9, 30), []], ids=["odd rows", "empty table"])
def test_stages_keep_the_columns_and_pack_what_is_left(spark, scratch, rows):
    """Null and empty texts, repeated rows and columns named like the stages' own."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = table(spark, rows)
    docs = docs.unionByName(docs.where("doc_id < 4")).withColumns({c: F.lit("own") for c in ("kept", "n_words", "component_id")})
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).distinct()
    labels.write.parquet(f"{scratch}/labels.parquet")
    items = spark.createDataFrame([(1, "no document has these words"), (None, None)], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = Counter(r.doc_id for r in left.select("doc_id").collect())
        left = stage(spark, left, scratch).checkpoint()
        assert left.columns == docs.columns
        assert Counter(r.doc_id for r in left.select("doc_id").collect()) <= before
    pieces = corpus_pipeline.STAGES[-1][1](spark, left, scratch)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in left.collect()}
    assert left.isEmpty() == (not rows)
