"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealscope.schema import MISSING_TOKENS, UNICODE_WHITESPACE

# Regex class of the same white space, for folding inner runs.
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in UNICODE_WHITESPACE) + "]+"


def null_missing_tokens(col: Column) -> Column:
    """Null when the text is null or exactly one of the missing-value tokens."""
    return F.when(~col.isin(MISSING_TOKENS), col)


def strip_unicode(col: Column) -> Column:
    """Remove Unicode white space at both ends, as Python's ``str.strip()`` does."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def canonical_text(col: Column) -> Column:
    """Fold case and white space: strip both ends, collapse inner runs, lower-case."""
    return F.lower(F.regexp_replace(strip_unicode(col), _WS_CLASS, " "))
