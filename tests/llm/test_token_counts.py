"""Token counts against the tokenizer library on odd texts, and the classes of all known characters."""

from __future__ import annotations

import os
import sys
import unicodedata

import pytest
from made_up_texts import by_id, table, texts

from dealscope.llm import token_counts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")

#: Special tokens inside texts, white space of all kinds, contractions, unassigned and rare characters.
ODD = [
    "<|endoftext|>", " a <|endoftext|> b<|endoftext|><|endoftext|>\n", "<|endoftext", "  two   spaces  ", "\n\n \t end \n",
    "it's WE'LL don't 'twas 's", "x²³ ½ ٣٤ 漢字かな 한국어", " wide spaces ", "a՘b \U0003d000c", "😀👍🏽 é", "'" * 300, "z" * 5000,
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_counts.default_tokenizer())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_those_of_the_library(spark, library):
    rows = [*texts(), *ODD, "word " * 200_000, " \n" * 300_000]
    documents = table(spark, rows).withColumnRenamed("lang", "N_Tokens").repartition(3)
    found = by_id(token_counts.token_counts(documents, token_counts.default_tokenizer(), limit=100))
    want = {i + 1: (len((t or "").encode()), n, n > 100) for i, t in enumerate(rows) for n in [library(t)]}
    assert found == want


def test_empty_table_and_repeated_rows(spark, library):
    path = token_counts.default_tokenizer()
    assert token_counts.token_counts(table(spark, []), path).count() == 0
    twice = token_counts.token_counts(table(spark, [(None, "a b"), (None, "a b")]), path).collect()
    assert [tuple(r) for r in twice] == [(None, 3, library("a b"), False)] * 2


def test_all_assigned_characters_part_texts_as_in_the_library():
    from tokenizers.pre_tokenizers import ByteLevel

    library = ByteLevel(add_prefix_space=False)
    known = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) not in ("Cn", "Cs", "Co")]
    for at in range(0, len(known), 5000):
        text = "".join(f"a{c}a1{c}1!{c}! {c} " for c in known[at : at + 5000])
        ends = [match.end() for match in token_counts.PRE_TOKENS.finditer(text)]
        assert ends == [end for _, (_, end) in library.pre_tokenize_str(text)]


def test_whole_tokens_encode_alone(library):
    proven = token_counts.whole_tokens(token_counts.default_tokenizer())
    assert len(proven) > 40_000
    assert all(library(text) == 1 for text in list(proven)[::50])


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.whole_tokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
