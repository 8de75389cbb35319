"""Column expressions used by the operators; all built from JVM-side Spark functions."""

from dealscope.functions.coerce import iso_date_text, parse_flag, parse_iso_date, parse_number
from dealscope.functions.formatting import format_money, format_share
from dealscope.functions.ranking import first_by, utc_day
from dealscope.functions.text import canonical_text, null_missing_tokens, strip_unicode

__all__ = [
    "canonical_text",
    "first_by",
    "format_money",
    "format_share",
    "iso_date_text",
    "null_missing_tokens",
    "parse_flag",
    "parse_iso_date",
    "parse_number",
    "strip_unicode",
    "utc_day",
]
