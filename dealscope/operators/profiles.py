"""Profiles of the whole stored deal table: breakdowns, rankings, data-quality finds.

All are aggregates with partial steps before their exchange. Rankings inside a group
(top acquirers per year, largest deals per year) keep a bounded candidate set per
hash bucket before the final ranking, so a hot year or acquirer is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.text import canonical_text
from dealscope.operators.cells import MONEY, money_parts
from dealscope.operators.metrics import dominant_value, exact_sum
from dealscope.operators.ordering import top_k_within_groups
from dealscope.schema import FACETS, STORED_FACTS
from dealscope.functions.ranking import first_by, newest_first


def year_bounds(deals: DataFrame) -> DataFrame:
    """One row: smallest and largest announced_year (nulls on an empty table)."""
    return deals.agg(
        F.min("announced_year").cast("int").alias("year_min"),
        F.max("announced_year").cast("int").alias("year_max"),
    )


def facet_long(deals: DataFrame) -> DataFrame:
    """(facet, value) per deal and facet, as one narrow unpivot."""
    return deals.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in FACETS]
            )
        )
    )


def facet_values(deals: DataFrame) -> DataFrame:
    """Distinct non-null values of each facet, compared exactly."""
    return facet_long(deals).where(F.col("value").isNotNull()).distinct()


def company_sides(deals: DataFrame, *extra: str) -> DataFrame:
    """(company, side) per named party of each deal; side is 'acquirer' or 'target'."""
    sides = F.array(
        F.struct(F.col("acquirer").alias("company"), F.lit("acquirer").alias("side")),
        F.struct(F.col("target_or_partner").alias("company"), F.lit("target").alias("side")),
    )
    return deals.select(*extra, F.inline(sides)).where(F.col("company").isNotNull())


def company_list(deals: DataFrame) -> DataFrame:
    """Every distinct acquirer or target text, exactly as stored (slash-joined names unsplit)."""
    return company_sides(deals).select("company").distinct()


def company_activity(deals: DataFrame) -> DataFrame:
    """Per company: deals as acquirer and as target, disclosed value as acquirer, first and last year."""
    sides = company_sides(deals, "announced_year", "deal_value_usd_m", "deal_value_disclosed")
    as_acq = F.col("side") == F.lit("acquirer")
    return sides.groupBy("company").agg(
        F.count_if(as_acq).alias("as_acquirer"),
        F.count_if(~as_acq).alias("as_target"),
        F.coalesce(
            exact_sum(F.when(as_acq & F.col("deal_value_disclosed"), F.col("deal_value_usd_m"))),
            F.lit(0.0),
        ).alias("disclosed_value_usd_m"),
        F.min("announced_year").cast("int").alias("first_year"),
        F.max("announced_year").cast("int").alias("last_year"),
    )


def posture_trend_by_year(deals: DataFrame) -> DataFrame:
    """Per (year, area): deals per posture, all deals, and the dominant posture."""
    keys = ["announced_year", "capability_area"]
    dominant = dominant_value(deals, keys, "build_buy_partner", "dominant_posture")
    counts = deals.groupBy(*keys).agg(
        F.count_if(F.col("build_buy_partner") == "Build").alias("build_count"),
        F.count_if(F.col("build_buy_partner") == "Buy").alias("buy_count"),
        F.count_if(F.col("build_buy_partner") == "Partner").alias("partner_count"),
    )
    return counts.join(dominant, keys).select(
        *keys, "build_count", "buy_count", "partner_count", "deal_count", "dominant_posture"
    )


def top_acquirers_by_year(deals: DataFrame, k: int = 10) -> DataFrame:
    """The k acquirers with most deals per year (ties: acquirer text), ranked 1..k."""
    counts = deals.groupBy("announced_year", "acquirer").agg(F.count(F.lit(1)).alias("deal_count"))
    ranked = top_k_within_groups(
        counts,
        ["announced_year"],
        [F.col("deal_count").desc(), F.col("acquirer").asc()],
        k,
        spread_col="acquirer",
    )
    return ranked.select("announced_year", F.col("rank").cast("int"), "acquirer", "deal_count")


def largest_deals_by_year(deals: DataFrame, k: int = 5) -> DataFrame:
    """The k disclosed deals of highest value per year (ties: newer date, then deal_id)."""
    disclosed = deals.where(F.col("deal_value_disclosed"))
    ranked = top_k_within_groups(
        disclosed.select(
            "announced_year", "deal_id", "deal_name", "acquirer", "target_or_partner", "deal_value_usd_m", "announced_date"
        ),
        ["announced_year"],
        [F.col("deal_value_usd_m").desc(), F.col("announced_date").desc(), F.col("deal_id").asc()],
        k,
        spread_col="deal_id",
        buckets=1024,
    )
    return ranked.select(
        "announced_year",
        F.col("rank").cast("int"),
        "deal_id",
        "deal_name",
        "acquirer",
        "target_or_partner",
        "deal_value_usd_m",
    )


def duplicate_deal_reports(deals: DataFrame) -> DataFrame:
    """Deals equal to another deal in all 15 non-key columns, with their group's smallest id and size.

    Groups are found by a hash aggregate on the fact columns, then joined back to the
    deals with null-safe equality; nothing is dropped from the table.
    """
    groups = (
        deals.groupBy(*STORED_FACTS)
        .agg(F.min("deal_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    cond = [deals[c].eqNullSafe(groups[c]) for c in STORED_FACTS]
    return deals.join(groups, cond, "inner").select(deals["deal_id"], "group_id", "group_size")


def facet_variants(deals: DataFrame) -> DataFrame:
    """Raw facet values that share their case- and space-folded form with another raw value."""
    per_value = (
        facet_long(deals)
        .where(F.col("value").isNotNull())
        .groupBy("facet", "value")
        .agg(F.count(F.lit(1)).alias("deal_count"))
        .withColumn("canonical", canonical_text(F.col("value")))
    )
    shared = (
        per_value.groupBy("facet", "canonical")
        .agg(F.count(F.lit(1)).alias("_spellings"))
        .where(F.col("_spellings") >= 2)
    )
    return per_value.join(shared, ["facet", "canonical"]).select("facet", "value", "canonical", "deal_count")


def canonical_capability_counts(deals: DataFrame) -> DataFrame:
    """Deals per folded capability area, with its most used raw spelling and number of spellings."""
    per_spelling = (
        deals.groupBy("capability_area")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("canonical", canonical_text(F.col("capability_area")))
    )
    return per_spelling.groupBy("canonical").agg(
        first_by(F.col("capability_area"), F.lit(0) - F.col("_n"), F.col("capability_area")).alias("label"),
        F.sum("_n").alias("deal_count"),
        F.count(F.lit(1)).alias("spellings"),
    )


def value_stats_by_capability(deals: DataFrame) -> DataFrame:
    """Per area: deals, disclosed deals, and the sum, min, max and mean of disclosed values."""
    disclosed = F.col("deal_value_disclosed")
    value = F.when(disclosed, F.col("deal_value_usd_m"))
    stats = deals.groupBy("capability_area").agg(
        F.count(F.lit(1)).alias("deal_count"),
        F.count_if(disclosed).alias("disclosed_count"),
        exact_sum(value).alias("_sum"),
        F.min(value).alias("min_value_usd_m"),
        F.max(value).alias("max_value_usd_m"),
    )
    return stats.select(
        "capability_area",
        "deal_count",
        "disclosed_count",
        F.coalesce("_sum", F.lit(0.0)).alias("disclosed_value_usd_m"),
        "min_value_usd_m",
        "max_value_usd_m",
        F.when(F.col("disclosed_count") > 0, F.col("_sum") / F.col("disclosed_count")).alias(
            "mean_value_usd_m"
        ),
    )


def status_by_capability(deals: DataFrame) -> DataFrame:
    """Deals per observed (area, status) and their share of the area's deals."""
    counts = deals.groupBy("capability_area", "status").agg(F.count(F.lit(1)).alias("count"))
    area_total = F.sum("count").over(Window.partitionBy("capability_area"))
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("count") / area_total)


def partner_share_by_region(deals: DataFrame) -> DataFrame:
    """Per (region, year): deals, partner-led deals and their share by count."""
    return deals.groupBy("region", "announced_year").agg(
        F.count(F.lit(1)).alias("deal_count"),
        F.count_if(F.col("build_buy_partner") == "Partner").alias("partner_count"),
    ).withColumn("partner_share_pct", F.lit(100.0) * F.col("partner_count") / F.col("deal_count"))


def ambiguous_deal_names(deals: DataFrame) -> DataFrame:
    """Names carried by several deals, with the newest of them (ties: smallest deal_id)."""
    newest = F.min(F.struct(newest_first(F.col("announced_date")).alias("k"), "deal_id", "announced_date"))
    return (
        deals.groupBy("deal_name")
        .agg(F.count(F.lit(1)).alias("deal_count"), newest.alias("_newest"))
        .where(F.col("deal_count") >= 2)
        .select(
            "deal_name",
            "deal_count",
            F.col("_newest.deal_id").alias("newest_deal_id"),
            F.col("_newest.announced_date").alias("newest_date"),
        )
    )


def monthly_volume(deals: DataFrame) -> DataFrame:
    """Deals and disclosed value per (calendar month, deal type)."""
    return deals.groupBy(F.trunc("announced_date", "month").alias("month"), "deal_type").agg(
        F.count(F.lit(1)).alias("deal_count"),
        F.coalesce(exact_sum(F.when(F.col("deal_value_disclosed"), F.col("deal_value_usd_m"))), F.lit(0.0)).alias(
            "disclosed_value_usd_m"
        ),
    )


def repeat_partners(deals: DataFrame) -> DataFrame:
    """Unordered company pairs with two or more deals: years and number of deal types."""
    a, t = F.col("acquirer"), F.col("target_or_partner")
    pairs = deals.where(a.isNotNull() & t.isNotNull() & (a != t)).select(
        F.least(a, t).alias("company_a"), F.greatest(a, t).alias("company_b"), "announced_year", "deal_type"
    )
    return (
        pairs.groupBy("company_a", "company_b")
        .agg(
            F.count(F.lit(1)).alias("deal_count"),
            F.min("announced_year").cast("int").alias("first_year"),
            F.max("announced_year").cast("int").alias("last_year"),
            F.count_distinct("deal_type").alias("distinct_types"),
        )
        .where(F.col("deal_count") >= 2)
    )


def capability_yoy_growth(deals: DataFrame) -> DataFrame:
    """Per (area, year): deals, the previous calendar year's deals (0 if none) and the change in percent.

    The previous year is found by an equi-join on (area, year - 1) rather than a lag,
    so a gap year counts as zero.
    """
    counts = deals.groupBy("capability_area", "announced_year").agg(F.count(F.lit(1)).alias("deal_count"))
    prev = counts.select(
        "capability_area",
        (F.col("announced_year") + 1).alias("announced_year"),
        F.col("deal_count").alias("prev_count"),
    )
    joined = counts.join(prev, ["capability_area", "announced_year"], "left")
    prev_count = F.coalesce(F.col("prev_count"), F.lit(0)).cast("long")
    return joined.select(
        "capability_area",
        F.col("announced_year").cast("int"),
        "deal_count",
        prev_count.alias("prev_count"),
        F.when(prev_count > 0, F.lit(100.0) * (F.col("deal_count") - prev_count) / prev_count).alias("growth_pct"),
    )



def region_value_trend(deals: DataFrame) -> DataFrame:
    """Per (region, year): deals, disclosed deals and value, the previous calendar year's value and the change.

    Every (region, year) with a deal appears, with a disclosed value of 0 when none is
    disclosed. The previous year is an equi-join on (region, year - 1), so a gap year
    counts as zero and the change against it stays null. Sums are exact decimals.
    """
    disclosed = F.col("deal_value_disclosed")
    exact, rest = money_parts(F.when(disclosed, F.col("deal_value_usd_m")))
    per_year = deals.groupBy("region", "announced_year").agg(
        F.count(F.lit(1)).alias("deal_count"),
        F.count_if(disclosed).alias("disclosed_count"),
        F.coalesce(F.sum(exact), F.lit(0).cast(MONEY)).alias("_value"),
        F.coalesce(F.sum(rest), F.lit(0.0)).alias("_rest"),
    )
    prev = per_year.select(
        "region",
        (F.col("announced_year") + 1).alias("announced_year"),
        F.col("_value").alias("_prev"),
        F.col("_rest").alias("_prev_rest"),
    )
    joined = per_year.join(prev, ["region", "announced_year"], "left")
    prev_exact, prev_rest = F.coalesce("_prev", F.lit(0).cast(MONEY)), F.coalesce("_prev_rest", F.lit(0.0))
    prev_value = prev_exact.cast("double") + prev_rest
    change = (F.col("_value") - prev_exact).cast("double") + (F.col("_rest") - prev_rest)
    return joined.select(
        "region",
        F.col("announced_year").cast("int"),
        "deal_count",
        "disclosed_count",
        (F.col("_value").cast("double") + F.col("_rest")).alias("disclosed_value_usd_m"),
        prev_value.alias("prev_value_usd_m"),
        change.alias("change_usd_m"),
        F.when(prev_value > 0, F.lit(100.0) * change / prev_value).alias("change_pct"),
    )


def source_coverage(deals: DataFrame) -> DataFrame:
    """Per source site: deals, links to its front page, links that several deals share, distinct links.

    The site is the lower-cased host part of an http(s) link, null for any other text. Deals are
    counted per link first, so a link that very many deals carry is combined before it is shuffled.
    """
    links = deals.groupBy("source_url").agg(F.count(F.lit(1)).alias("_n"))
    site = F.lower(F.regexp_extract("source_url", r"(?i)^https?://([^/?#]+)", 1))
    front = F.col("source_url").rlike(r"(?i)^https?://[^/?#]+/?\z")
    return (
        links.select(F.when(site != "", site).alias("site"), front.alias("_front"), "_n")
        .groupBy("site")
        .agg(
            F.sum("_n").alias("deal_count"),
            F.coalesce(F.sum(F.when(F.col("_front"), F.col("_n"))), F.lit(0)).alias("front_page_count"),
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("shared_count"),
            F.count(F.lit(1)).alias("distinct_links"),
        )
    )


def partner_to_buy(deals: DataFrame) -> DataFrame:
    """Company pairs that partnered first and did a buy deal later, with the days between.

    Deals are first combined per pair and day, so the windows over a pair hold one row per
    calendar day at most, however many deals the pair did.
    """
    one, other = F.col("acquirer"), F.col("target_or_partner")
    posture = F.col("build_buy_partner")
    days = (
        deals.where((one != other) & posture.isin("Partner", "Buy"))
        .groupBy(F.least(one, other).alias("company_a"), F.greatest(one, other).alias("company_b"), "announced_date")
        .agg(
            F.count_if(posture == "Partner").alias("_partner"),
            F.min(F.when(posture == "Buy", F.col("deal_id"))).alias("buy_deal_id"),
        )
    )
    pair = Window.partitionBy("company_a", "company_b")
    day = F.col("announced_date")
    later_buy = F.col("buy_deal_id").isNotNull() & (day > F.col("partner_since"))
    return (
        days.withColumn("partner_since", F.min(F.when(F.col("_partner") > 0, day)).over(pair))
        .withColumn("bought_on", F.min(F.when(later_buy, day)).over(pair))
        .withColumn("partner_deals", F.sum(F.when(day < F.col("bought_on"), F.col("_partner"))).over(pair))
        .where(day == F.col("bought_on"))
        .select(
            "company_a",
            "company_b",
            "partner_since",
            "bought_on",
            F.datediff("bought_on", "partner_since").alias("days_between"),
            "partner_deals",
            "buy_deal_id",
        )
    )


def comparable_deals(deals: DataFrame, k: int = 5) -> DataFrame:
    """Per deal, the k latest earlier deals of its type and area with a known price, and their median.

    Each (type, area, day) keeps its first k priced deals by id. Windows then run over these days, so
    their length is bounded by the calendar, not by the deals of a busy area.
    """
    kind = ["deal_type", "capability_area"]
    known = deals.where(F.col("deal_value_disclosed") & (F.col("deal_value_usd_m") > 0))
    first = top_k_within_groups(
        known.select(*kind, "announced_date", "deal_id", "deal_value_usd_m"),
        [*kind, "announced_date"], ["deal_id"], k, spread_col="deal_id",
    )
    priced = first.groupBy(*kind, "announced_date").agg(
        F.sort_array(F.collect_list(F.struct("deal_id", "deal_value_usd_m"))).alias("_own")
    )
    # The k latest priced deals up to and with a day lie within the last k days that have any.
    recent = Window.partitionBy(*kind).orderBy(F.col("announced_date"))
    up_to = F.slice(F.flatten(F.reverse(F.collect_list("_own").over(recent.rowsBetween(1 - k, 0)))), 1, k)
    states = priced.select(*kind, "announced_date", up_to.alias("_latest"))
    days = deals.select(*kind, "announced_date").distinct().join(states, [*kind, "announced_date"], "left")
    before = F.last("_latest", ignorenulls=True).over(recent.rowsBetween(Window.unboundedPreceding, -1))
    earlier = days.select(*kind, "announced_date", before.alias("_found"))
    values, n = F.sort_array(F.col("_found.deal_value_usd_m")), F.size("_found")
    middle = (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2
    return deals.select("deal_id", *kind, "announced_date").join(earlier, [*kind, "announced_date"]).select(
        "deal_id",
        F.coalesce("_found.deal_id", F.array().cast("array<string>")).alias("comparable_ids"),
        F.when(n > 0, middle).alias("median_value_usd_m"),
    )
