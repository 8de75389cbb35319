"""Readers and writers: the raw delivery feed, the stored deal table and the dashboard tables."""

from dealscope.sources.deal_table import (
    ensure_deal_table,
    read_deal_table,
    table_is_complete,
    write_deal_table,
)
from dealscope.sources.feed import read_feed, read_feed_csv, scan_raw_feed
from dealscope.sources.tables import read_lookups, read_presets, table_path

__all__ = [
    "ensure_deal_table",
    "read_deal_table",
    "read_feed",
    "read_feed_csv",
    "read_lookups",
    "read_presets",
    "scan_raw_feed",
    "table_is_complete",
    "table_path",
    "write_deal_table",
]
