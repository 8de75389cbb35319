"""The stored deals as CSV files, to edit, share or load again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.coerce import iso_date_text
from dealscope.schema import DEAL_FIELDS

#: Stands for a null when files are read back; no cell holds it, so that empty cells stay empty.
_NEVER = "\x00"


def deals_as_text(deals: DataFrame) -> DataFrame:
    """The 15 deal columns as text that the field parsers turn back into the same values."""
    written_as = {
        "announced_date": iso_date_text(F.col("announced_date")),
        "deal_value_usd_m": F.col("deal_value_usd_m").cast("string"),
        "deal_value_disclosed": F.when(F.col("deal_value_disclosed"), "True").otherwise("False"),
    }
    return deals.select(*[written_as.get(c, F.col(c)).alias(c) for c in DEAL_FIELDS])


def write_deal_files(deals: DataFrame, folder: str) -> None:
    """Writes the deals to CSV files in a new folder, each with a header. Every cell is quoted and kept as it is."""
    deals_as_text(deals).write.options(
        header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(folder)


def read_deal_files(spark: SparkSession, folder: str) -> DataFrame:
    """The text of files that ``write_deal_files`` wrote."""
    schema = ", ".join(f"{c} string" for c in DEAL_FIELDS)
    return spark.read.schema(schema).options(header=True, escape='"', multiLine=True, lineSep="\n", nullValue=_NEVER).csv(folder)
