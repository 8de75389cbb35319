"""Jobs around the stored deal table: publish, serve, read, and its data-quality checks.

Each job takes the session and the folder of Parquet tables, where ``deal_book``
plays the stored table, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import validation
from dealscope.plans.dashboard import deals_of
from dealscope.session import fresh_folder
from dealscope.sources import deal_files, deal_table, feed
from dealscope.sources.tables import table_path
from dealscope.schema import STORED_COLUMNS

STORED_SQL = f"SELECT {', '.join(STORED_COLUMNS)} FROM deal_book"


def write_deal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored deals as a fresh table (full refresh, by year) and read it back."""
    path = fresh_folder(spark, "deal-table")
    deal_table.write_deal_table(deals_of(spark, tables_dir), path)
    return deal_table.read_deal_table(spark, path)


WRITE_DEAL_TABLE_SQL = STORED_SQL


def ensure_deal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the stored table, loading it from the feed first only when no complete table exists."""
    path = table_path(tables_dir, "deal_book")

    def load() -> None:
        rows = feed.scan_raw_feed(feed.read_feed(spark, table_path(tables_dir, "deal_feed")))
        validation.require_loaded(validation.full_refresh_load(spark, rows, path))

    return deal_table.ensure_deal_table(spark, path, load)


ENSURE_DEAL_TABLE_SQL = STORED_SQL


def read_deal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table with its declared schema, columns in stored order."""
    return deals_of(spark, tables_dir)


READ_DEAL_TABLE_SQL = STORED_SQL


def export_deals_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored deals written as CSV files with headers, and the text read back from them."""
    folder = fresh_folder(spark, "deal-files")
    deal_files.write_deal_files(deals_of(spark, tables_dir), folder)
    return deal_files.read_deal_files(spark, folder)


EXPORT_DEALS_CSV_SQL = """
SELECT deal_id, strftime(announced_date, '%Y-%m-%d') AS announced_date, deal_name, acquirer, target_or_partner, deal_type,
       capability_area, region, CAST(deal_value_usd_m AS VARCHAR) AS deal_value_usd_m,
       CASE WHEN deal_value_disclosed THEN 'True' ELSE 'False' END AS deal_value_disclosed,
       strategic_rationale, build_buy_partner, source_name, source_url, status
FROM deal_book"""


def check_min_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the stored table holds at least 50 deals."""
    return validation.check_min_rows(deals_of(spark, tables_dir, "deal_id"))


CHECK_MIN_ROWS_SQL = "SELECT count(*) AS row_count, CAST(50 AS INTEGER) AS min_rows, count(*) >= 50 AS passed FROM deal_book"


def check_flag_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored deals whose disclosure flag disagrees with their value."""
    return validation.check_flag_value(deals_of(spark, tables_dir, "deal_id", "deal_value_usd_m", "deal_value_disclosed"))


CHECK_FLAG_VALUE_SQL = """
SELECT deal_id, deal_value_usd_m, deal_value_disclosed FROM deal_book
WHERE NOT coalesce((deal_value_disclosed AND deal_value_usd_m > 0) OR (NOT deal_value_disclosed AND deal_value_usd_m = 0), false)"""
