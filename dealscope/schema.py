"""Column names, Spark schemas and value domains of the deal data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 deal fields in stored order; the stored table adds announced_year.
DEAL_FIELDS = [
    "deal_id",
    "announced_date",
    "deal_name",
    "acquirer",
    "target_or_partner",
    "deal_type",
    "capability_area",
    "region",
    "deal_value_usd_m",
    "deal_value_disclosed",
    "strategic_rationale",
    "build_buy_partner",
    "source_name",
    "source_url",
    "status",
]
STORED_COLUMNS = DEAL_FIELDS + ["announced_year"]
# Stored columns apart from the key: what two rows must share to be the same deal.
STORED_FACTS = [c for c in STORED_COLUMNS if c != "deal_id"]

# Fields that describe a deal apart from its key.
FACT_FIELDS = [c for c in DEAL_FIELDS if c != "deal_id"]

# The four facets a dashboard filters on, in display order.
FACETS = ["deal_type", "region", "capability_area", "build_buy_partner"]

# Allowed values of the enumerated fields, matched exactly.
DEAL_TYPES = ["Acquisition", "Joint Venture", "Codeshare", "Equity Stake", "Tech Partnership"]
POSTURES = ["Build", "Buy", "Partner"]
STATUSES = ["Completed", "Pending", "Blocked", "Unwound", "Explored"]
ENUM_DOMAINS = {
    "deal_type": DEAL_TYPES,
    "build_buy_partner": POSTURES,
    "status": STATUSES,
}

# Rationales shorter than this (after stripping white space) are rejected.
MIN_RATIONALE_LENGTH = 20

# Cell texts that delivery files use for a missing value (the pandas CSV defaults).
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Unicode white space as Python's str.strip() removes it: tab, line feed, vertical tab,
# form feed, carriage return, the four information separators U+001C..U+001F, space,
# next line, no-break space, ogham space mark, U+2000..U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted spellings of the disclosure flag, compared after lower-casing.
TRUE_TOKENS = ["true", "t", "yes", "y", "on", "1"]
FALSE_TOKENS = ["false", "f", "no", "n", "off", "0"]

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in DEAL_FIELDS]
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Raw feed columns in the order the validation outputs present them.
RAW_ROW_COLUMNS = ["batch_id", "row_index", "received_at"] + DEAL_FIELDS

_STORED_TYPES = {
    "announced_date": T.DateType(),
    "deal_value_usd_m": T.DoubleType(),
    "deal_value_disclosed": T.BooleanType(),
    "announced_year": T.IntegerType(),
}
STORED_SCHEMA = T.StructType(
    [T.StructField(c, _STORED_TYPES.get(c, T.StringType())) for c in STORED_COLUMNS]
)

PRESET_SCHEMA = T.StructType(
    [
        T.StructField("preset_id", T.LongType()),
        T.StructField("preset_name", T.StringType()),
        T.StructField("year_from", T.IntegerType()),
        T.StructField("year_to", T.IntegerType()),
        T.StructField("deal_types", T.ArrayType(T.StringType())),
        T.StructField("regions", T.ArrayType(T.StringType())),
        T.StructField("capability_areas", T.ArrayType(T.StringType())),
        T.StructField("postures", T.ArrayType(T.StringType())),
        T.StructField("companies", T.ArrayType(T.StringType())),
    ]
)

# Which deal column each preset list constrains.
PRESET_FACET_LISTS = {
    "deal_types": "deal_type",
    "regions": "region",
    "capability_areas": "capability_area",
    "postures": "build_buy_partner",
}

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("preset_id", T.LongType()),
        T.StructField("deal_name", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)
