"""Paths and declared-schema readers of the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.schema import LOOKUP_SCHEMA, PRESET_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_presets(spark: SparkSession, path: str) -> DataFrame:
    """Saved filter presets with their declared schema."""
    return spark.read.schema(PRESET_SCHEMA).parquet(path)


def read_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Deal detail requests with their declared schema."""
    return spark.read.schema(LOOKUP_SCHEMA).parquet(path)
