"""Approximate distinct counts, quantiles and heavy hitters as mergeable aggregates.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task folds its
rows into one sketch per group, only sketches cross the exchange, and the sketch
keeps exact coupons while a group is small, so small groups are counted exactly.
Quantiles use ``percentile_approx`` (a mergeable quantile summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.operators.profiles import company_sides

# log2 of the number of HLL registers: 2^16 registers give about 0.4% relative error.
PRESET_SKETCH_LG_K = 16
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(col: str, lg_k: int):
    """Estimated number of distinct non-null values of ``col`` in a group, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_companies_by_preset(selected: DataFrame, presets: DataFrame) -> DataFrame:
    """Per preset: exact selected deals and an estimate of the distinct companies on either side."""
    deals = selected.groupBy("preset_id").agg(F.count(F.lit(1)).alias("deal_count"))
    companies = company_sides(selected, "preset_id").groupBy("preset_id").agg(
        approx_distinct("company", PRESET_SKETCH_LG_K).alias("companies")
    )
    return (
        presets.select("preset_id")
        .join(deals, "preset_id", "left")
        .join(companies, "preset_id", "left")
        .select(
            "preset_id",
            F.coalesce("deal_count", F.lit(0)).cast("long").alias("deal_count"),
            F.coalesce("companies", F.lit(0.0)).alias("companies"),
        )
    )


def approx_distinct_targets(deals: DataFrame) -> DataFrame:
    """Per (acquirer, year): deals and distinct targets.

    Each (acquirer, year, target) is counted first. A target is one row of each task at most,
    so the count can be exact at about the cost of a sketch for each of the many small groups.
    """
    per_target = deals.groupBy("acquirer", "announced_year", "target_or_partner").agg(F.count(F.lit(1)).alias("_n"))
    return per_target.groupBy("acquirer", "announced_year").agg(
        F.sum("_n").alias("deal_count"), F.count("target_or_partner").cast("double").alias("distinct_targets")
    )


def approx_value_quantiles(deals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per area with disclosed deals: their number and approximate 50th and 90th percentile values."""
    disclosed = deals.where(F.col("deal_value_disclosed") & F.col("deal_value_usd_m").isNotNull())
    q = F.percentile_approx("deal_value_usd_m", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return disclosed.groupBy("capability_area").agg(
        F.count(F.lit(1)).alias("disclosed_count"), q.alias("_q")
    ).select(
        "capability_area",
        "disclosed_count",
        F.col("_q")[0].alias("p50_usd_m"),
        F.col("_q")[1].alias("p90_usd_m"),
    )


def frequent_acquirers(deals: DataFrame, support: float = 0.01) -> DataFrame:
    """Acquirers with at least ``support`` of all deals, with their deal count and share.

    Counts come from a hash aggregate with map-side combining, so they are exact;
    only acquirers over the threshold leave the aggregate.
    """
    total = deals.select(F.count(F.lit(1))).scalar()
    counts = deals.where(F.col("acquirer").isNotNull()).groupBy("acquirer").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(support) * total).select(
        "acquirer",
        F.col("_n").cast("double").alias("est_deals"),
        (F.col("_n") / total).alias("est_share"),
    )
