"""Ordered numbering and top-k that never gather a whole group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a
group to one task; with one group holding a third of the data that task becomes
the job. These helpers rank over a range-partitioned global sort instead, or
keep a bounded candidate set per hash bucket before the final ranking.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.session import checkpoint_root, written

_LOCAL_BITS = 33  # monotonically_increasing_id = partition << 33 | row within partition


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    name: str = "position",
) -> DataFrame:
    """Adds ``name``: 1, 2, 3 ... within each group in the given total order.

    The rows are range-partitioned on (group, order) so a large group is spread
    over many tasks; the order must be total (end it with a unique key). Each task
    numbers its rows locally, a small table of per-(partition, group) counts gives
    every partition its offset, and a reliable checkpoint pins the partitioning
    between the two passes.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(g) for g in group_cols] + [_as_column(o) for o in order_cols]
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    tagged = tagged.withColumn(
        "_idx", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS)
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        tagged.groupBy("_part", *group_cols)
        .agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select(
            F.col("_part").alias("_o_part"),
            *[F.col(g).alias(f"_o_{g}") for g in group_cols],
            "_first",
            "_before",
        )
    )
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group_cols]
    joined = tagged.join(offsets, cond, "inner")
    position = (F.col("_before") + F.col("_idx") - F.col("_first") + 1).alias(name)
    return joined.select(*df.columns, position)


def number_selections(
    df: DataFrame, order_cols: list, select: Callable[[DataFrame], DataFrame], selection_col: str, name: str = "position"
) -> DataFrame:
    """The rows that each of many overlapping selections takes, numbered 1, 2, 3 ... within it in one common order.

    ``select`` gets the rows with a column ``_row`` and returns one row per selection and row it takes,
    with both ``selection_col`` and ``_row``. The rows are sorted once for all selections. A row's place
    in a selection follows from its place among the selected rows of its range and from the counts of
    earlier ranges; for this only row numbers are exchanged, not the other columns.
    """
    order = [_as_column(o) for o in order_cols]
    ordered = written(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()),
        "ordered",
    )
    taken = select(ordered).select(selection_col, "_row", F.shiftright("_row", _LOCAL_BITS).alias("_range"))
    inside = Window.partitionBy(selection_col, "_range").orderBy("_row")
    earlier = Window.partitionBy("_of").orderBy("_after").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        taken.groupBy(F.col(selection_col).alias("_of"), F.col("_range").alias("_after"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_of", "_after", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    same = F.col(selection_col).eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_after"))
    places = taken.withColumn("_place", F.row_number().over(inside)).join(before, same)
    numbered = places.select(selection_col, "_row", (F.col("_before") + F.col("_place")).alias(name))
    return numbered.join(ordered, "_row").select(selection_col, name, *df.columns)


def top_k_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    k: int,
    spread_col: str,
    name: str = "rank",
    buckets: int = 256,
) -> DataFrame:
    """Rows ranked 1..k per group (ties broken by the total ``order_cols``).

    First each (group, hash bucket of ``spread_col``) keeps its own top k, so a hot
    group is ranked by many tasks; only k rows per bucket reach the final ranking.
    """
    order = [_as_column(o) for o in order_cols]
    spread = F.pmod(F.xxhash64(spread_col), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn("_bucket", spread)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
        .withColumn(name, F.row_number().over(final))
        .where(F.col(name) <= k)
        .drop("_bucket", "_r")
    )


def running_total(df: DataFrame, group_cols: list[str], order_cols: list, value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` within the group, up to and with this row, in the given total order.

    Rows are range-partitioned on (group, order) and summed inside each range; a table with one
    row per range and group says what came before. So a group may hold most rows, or all of them.
    """
    keys = [F.col(g) for g in group_cols] + [_as_column(o) for o in order_cols]
    ranges = written(df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy("_range", *group_cols).orderBy(*[_as_column(o) for o in order_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranges.groupBy("_range", *group_cols)
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .select(F.col("_range").alias("_r"), *[F.col(g).alias(f"_g_{g}") for g in group_cols], "_before")
    )
    same = [F.col("_range") == F.col("_r")] + [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group_cols]
    summed = ranges.withColumn("_own", F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    return summed.join(before, same).select(*df.columns, (F.col("_own") + F.col("_before")).alias(name))


def large_groups(df: DataFrame, group_cols: list[str], most: int = 100_000) -> DataFrame:
    """(group columns): the groups with more rows than one task should hold. Groups with a null are left out."""
    counts = df.dropna(subset=group_cols).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    return written(counts.where(F.col("_n") > most).select(*group_cols), "large-groups")


def with_neighbours(
    df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str], large: DataFrame | None = None
) -> DataFrame:
    """Adds ``position`` (1, 2, 3 ... within the group) and ``previous`` and ``next``: structs of
    ``value_cols`` of the rows before and after, null at the ends.

    The order is ascending and total. Rows are exchanged once, by group, except those of ``large`` groups
    (by default what :func:`large_groups` finds), which are spread over many tasks.
    """
    if large is None:
        large = large_groups(df, group_cols)
    if large.isEmpty():
        return _neighbours_in_group(df, group_cols, order_cols, value_cols)
    usual = _neighbours_in_group(df.join(large, group_cols, "left_anti"), group_cols, order_cols, value_cols)
    return usual.unionByName(
        _neighbours_in_ranges(df.join(large, group_cols, "left_semi"), group_cols, order_cols, value_cols)
    )


def _neighbours_in_group(df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    value, group = F.struct(*value_cols), Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.select(
        *df.columns,
        F.row_number().over(group).cast("long").alias("position"),
        F.lag(value).over(group).alias("previous"),
        F.lead(value).over(group).alias("next"),
    )


def _neighbours_in_ranges(df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Neighbours in groups of any size, whose columns are never null.

    Rows are range-partitioned on (group, order), so a group may hold most rows. Only a group that runs on
    into another range needs anything from outside its range, and there are fewer such groups than ranges:
    their edges make a table that small.
    """
    ranges = written(
        df.repartitionByRange(*group_cols, *order_cols).withColumn("_range", F.spark_partition_id()), "ranges"
    )
    value, order = F.struct(*value_cols), F.struct(*order_cols)
    inside = Window.partitionBy("_range", *group_cols).orderBy(*order_cols)
    split = ranges.groupBy(*group_cols).agg(F.countDistinct("_range").alias("_n")).where("_n > 1").drop("_n")
    across = Window.partitionBy(*group_cols).orderBy("_range")
    edges = (
        ranges.join(split, group_cols, "left_semi")
        .groupBy("_range", *group_cols)
        .agg(F.count(F.lit(1)).alias("_n"), F.min_by(value, order).alias("_head"), F.max_by(value, order).alias("_tail"))
        .select(
            "_range",
            *group_cols,
            F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
            F.lag("_tail").over(across).alias("_tail"),
            F.lead("_head").over(across).alias("_head"),
        )
    )
    numbered = ranges.select(
        "*",
        F.row_number().over(inside).alias("_row"),
        F.lag(value).over(inside).alias("_lag"),
        F.lead(value).over(inside).alias("_lead"),
    )
    return numbered.join(edges, ["_range", *group_cols], "left").select(
        *df.columns,
        (F.col("_row") + F.coalesce("_before", F.lit(0))).alias("position"),
        F.coalesce("_lag", "_tail").alias("previous"),
        F.coalesce("_lead", "_head").alias("next"),
    )
