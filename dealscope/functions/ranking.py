"""Deterministic arg-max helpers and time bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_by(value: Column, *keys: Column) -> Column:
    """Aggregate: the ``value`` of the row with the smallest ``keys`` tuple.

    A plain ``min`` over a struct, so it runs as a partial/final hash aggregate
    and stays deterministic on ties when the last key is the value itself.
    """
    packed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)], value.alias("v"))
    return F.min(packed).getField("v")


def newest_first(date_col: Column) -> Column:
    """Sort key that puts later dates first inside ``first_by``."""
    return F.lit(0) - F.unix_date(date_col)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
