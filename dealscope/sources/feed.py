"""The raw delivery feed: every deal column is text exactly as delivered."""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.text import null_missing_tokens
from dealscope.schema import DEAL_FIELDS, FEED_SCHEMA, RAW_ROW_COLUMNS
from dealscope.session import written

ROW_KEY = ["batch_id", "row_index"]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Delivered rows with a declared all-text schema (no inference), copies included."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def csv_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, header, line_end, whole): the first line with text of every CSV file, and how the file must be read.

    A file must be read as a whole if a quoted cell runs over a line break, so that a line holds an
    odd number of quotes, or if a carriage return stands anywhere but before a line feed.
    """
    line = F.rtrim("value", F.lit("\r"))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_line"),
        F.substring_index("value", "\r", 1).alias("header"),
        F.when(~F.contains("value", F.lit("\r")), F.lit("\n"))
        .when(F.locate("\r", "value") == F.length("value"), F.lit("\r\n"))
        .otherwise(F.lit("\r"))
        .alias("line_end"),
        (F.contains(line, F.lit("\r")) | ((F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2 == 1)).alias("_whole"),
    )
    first = F.when((F.col("_start") == 0) & (F.trim("header") != ""), F.struct("_line", "header", "line_end"))
    return (
        lines.groupBy("file").agg(F.min(first).alias("first"), F.max("_whole").alias("whole"))
        .where("first is not null").select("file", "first.header", "first.line_end", "whole")
    )


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files as raw feed rows, each file bound by its own header.

    Files may differ in column order, extra columns are ignored and a missing deal column comes back
    as nulls (failing the required rule). Every deal column is text; quoted commas, doubled quotes
    and quoted line breaks are honoured. Each file is a batch: batch_id is a hash of its path,
    row_index rises with the place in the file and received_at is when the file was last written.

    Plain files are split over many tasks, however large. Only a file with line breaks inside cells is
    one task. All files are read by position, and a table of files says which deal column stands where.
    """
    files = written(csv_files(spark, path), "csv-files")
    headers = [row["header"] for row in files.select("header").distinct().collect()]  # one for each order of columns
    # Some tools start a file with a byte order mark.
    names = {header: [c.removeprefix("\ufeff") for c in next(csv.reader([header.removeprefix("\ufeff")]))] for header in headers}
    places = F.lit(None)
    for header, columns in names.items():
        own = F.array(*[F.lit(columns.index(f) if f in columns else None).cast("int") for f in DEAL_FIELDS])
        places = F.when(F.col("header") == header, own).otherwise(places)
    bound = files.select("file", "whole", places.alias("places"))
    cells = [f"c{i}" for i in range(max(map(len, names.values()), default=0))]

    def rows(source: str | list[str], whole: bool, **options: str) -> DataFrame:
        reader = spark.read.schema(", ".join(f"{c} string" for c in cells))
        raw = reader.options(header=True, escape='"', multiLine=whole, **options).csv(source).select(
            F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file"),
            F.monotonically_increasing_id().alias("row_index"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        )
        return raw.join(bound.where(F.col("whole") == whole), "file").select(
            *[F.get("cells", F.get("places", F.lit(i))).alias(f) for i, f in enumerate(DEAL_FIELDS)],
            F.xxhash64("file").alias("batch_id"), "row_index", "received_at",
        )

    parts = [rows(path, False)] if not files.where("not whole").isEmpty() else []
    for line_end in ("\n", "\r\n", "\r"):  # a guessed line end would also be changed inside quoted cells
        own = [unquote(row["file"]) for row in files.where(F.col("whole") & (F.col("line_end") == line_end)).select("file").collect()]
        parts += [rows(own, True, lineSep=line_end)] if own else []
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], FEED_SCHEMA))


def null_tokens(feed: DataFrame) -> DataFrame:
    """Replace missing-value tokens by nulls in the 15 deal columns; keep everything else."""
    return feed.select(
        "batch_id",
        "row_index",
        "received_at",
        *[null_missing_tokens(F.col(c)).alias(c) for c in DEAL_FIELDS],
    )


def redelivered_batches(feed: DataFrame) -> DataFrame:
    """(batch_id): batches of which some row came more than once.

    A row is known by its place in the batch, so the places seen fit a bitmap. A batch has copies if
    it has more rows than bits set. Bitmaps are built where the rows are read: what is exchanged are
    a few kilobytes per batch, not its rows.
    """
    places = F.bitmap_construct_agg(F.bitmap_bit_position("row_index"))
    ranges = feed.groupBy("batch_id", F.bitmap_bucket_number("row_index").alias("_range")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bitmap_count(places).alias("_places")
    )
    return ranges.where("_rows > _places").select("batch_id").distinct()


def scan_raw_feed(feed: DataFrame) -> DataFrame:
    """One row per delivered (batch_id, row_index), missing-value tokens as nulls.

    A batch delivered twice yields identical copies. Only the rows of such batches are shuffled to fold
    the copies. All other rows are read in place, so filters on them reach the scan.
    """
    repeated = written(redelivered_batches(feed).withColumnRenamed("batch_id", "_repeated"), "redelivered-batches")
    same = F.col("batch_id").eqNullSafe(F.col("_repeated"))
    once = feed.join(repeated, same, "left_anti")
    again = feed.join(repeated, same, "left_semi").dropDuplicates(ROW_KEY)
    return null_tokens(once.unionByName(again)).select(*RAW_ROW_COLUMNS)
