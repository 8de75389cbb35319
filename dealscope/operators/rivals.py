"""A company's way of doing deals beside that of everyone else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.ranking import first_by, newest_first

_KIND = ["capability_area", "build_buy_partner"]


def _dominant(count: str, newest: str) -> Column:
    """The posture with most deals, then the newest deal, then the smaller text."""
    posture = F.col("build_buy_partner")
    return first_by(posture, F.lit(0) - F.col(count), newest_first(F.col(newest)), posture)


def posture_vs_rivals(deals: DataFrame) -> DataFrame:
    """Per acquirer and capability area: own deals and posture, and those of all other companies.

    Areas in which a company has no deal are listed too. What rivals did is never gathered per
    company: it is the total of all deals less the company's own. Only the date of the rivals' newest
    deal, which settles ties, can't be subtracted. It is the first day, from the newest back, on which
    not every deal is the company's own.
    """
    companies = deals.select(F.col("acquirer").alias("company")).distinct()
    parties = F.explode(F.array_distinct(F.array("acquirer", "target_or_partner"))).alias("company")
    own_days = (
        deals.select(parties, *_KIND, "announced_date")
        .groupBy("company", *_KIND, "announced_date")
        .agg(F.count(F.lit(1)).alias("_own"))
        .join(companies, "company", "left_semi")
    )
    own_kinds = own_days.groupBy("company", *_KIND).agg(
        F.sum("_own").alias("_own"), F.max("announced_date").alias("_own_newest")
    )
    own = own_kinds.groupBy("company", "capability_area").agg(
        F.sum("_own").alias("own_deals"), _dominant("_own", "_own_newest").alias("own_posture")
    )

    # At most one row per calendar day and kind of deal, so these windows don't grow with the deals.
    from_newest = Window.partitionBy(*_KIND).orderBy(F.col("announced_date").desc())
    days = (
        deals.groupBy(*_KIND, "announced_date")
        .agg(F.count(F.lit(1)).alias("_all"))
        .withColumn("_day", F.row_number().over(from_newest))
    )
    kinds = days.groupBy(*_KIND).agg(F.sum("_all").alias("_all"), F.max("announced_date").alias("_newest"))
    in_turn = Window.partitionBy("company", *_KIND).orderBy("_day")
    own_alone = (
        own_days.join(days, [*_KIND, "announced_date"])
        .where(F.col("_own") == F.col("_all"))
        .withColumn("_turn", F.row_number().over(in_turn))
        .where(F.col("_turn") == F.col("_day"))
        .groupBy("company", *_KIND)
        .agg((F.max("_day") + 1).alias("_day"))
    )
    rivals_newest = own_alone.join(days, [*_KIND, "_day"]).select(
        "company", *_KIND, F.col("announced_date").alias("_rival_newest")
    )
    rivals = (
        own.select("company", "capability_area")
        .join(kinds, "capability_area")
        .join(own_kinds, ["company", *_KIND], "left")
        .join(rivals_newest, ["company", *_KIND], "left")
        .withColumn("_rival", F.col("_all") - F.coalesce("_own", F.lit(0)))
        .withColumn("_rival_newest", F.coalesce("_rival_newest", "_newest"))
        .where(F.col("_rival") > 0)
        .groupBy("company", "capability_area")
        .agg(_dominant("_rival", "_rival_newest").alias("_rival_posture"))
    )

    area = kinds.groupBy("capability_area").agg(
        F.sum("_all").alias("_deals"), _dominant("_all", "_newest").alias("_posture")
    )
    areas = area.agg(F.collect_list(F.struct("capability_area", "_deals", "_posture")).alias("_areas"))
    every_area = companies.withColumn("_areas", areas.scalar()).select("company", F.inline("_areas"))
    has_own = F.col("own_deals").isNotNull()
    return (
        every_area.join(own, ["company", "capability_area"], "left")
        .join(rivals, ["company", "capability_area"], "left")
        .select(
            "company",
            "capability_area",
            F.coalesce("own_deals", F.lit(0)).alias("own_deals"),
            "own_posture",
            (F.col("_deals") - F.coalesce("own_deals", F.lit(0))).alias("rival_deals"),
            F.when(has_own, F.col("_rival_posture")).otherwise(F.col("_posture")).alias("rival_posture"),
        )
    )
