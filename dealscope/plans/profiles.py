"""Whole-table profile jobs over the stored deals: breakdowns, rankings, quality finds,
sketches and company clusters.

Each job takes the session and the folder of Parquet tables and returns a
DataFrame; each ``*_SQL`` constant states the same result over the ``deal_book``
view, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import graph, ownership, profiles, rivals, sketches
from dealscope.plans.dashboard import deals_of


def posture_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (year, area): deals by posture and the dominant posture."""
    deals = deals_of(spark, tables_dir, "announced_year", "capability_area", "build_buy_partner", "announced_date")
    return profiles.posture_trend_by_year(deals)


POSTURE_TREND_BY_YEAR_SQL = """
WITH pc AS (
  SELECT announced_year, capability_area, build_buy_partner, count(*) AS n, max(announced_date) AS newest
  FROM deal_book GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY announced_year, capability_area
                               ORDER BY n DESC, newest DESC, build_buy_partner) AS r
  FROM pc
)
SELECT announced_year, capability_area,
       CAST(sum(CASE WHEN build_buy_partner = 'Build' THEN n ELSE 0 END) AS BIGINT) AS build_count,
       CAST(sum(CASE WHEN build_buy_partner = 'Buy' THEN n ELSE 0 END) AS BIGINT) AS buy_count,
       CAST(sum(CASE WHEN build_buy_partner = 'Partner' THEN n ELSE 0 END) AS BIGINT) AS partner_count,
       CAST(sum(n) AS BIGINT) AS deal_count,
       max(CASE WHEN r = 1 THEN build_buy_partner END) AS dominant_posture
FROM ranked GROUP BY ALL"""


def company_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: deals on each side, disclosed value as acquirer, active years."""
    deals = deals_of(
        spark, tables_dir, "acquirer", "target_or_partner", "announced_year", "deal_value_usd_m", "deal_value_disclosed"
    )
    return profiles.company_activity(deals)


COMPANY_ACTIVITY_SQL = """
WITH sides AS (
  SELECT acquirer AS company, 1 AS acq, deal_value_usd_m, deal_value_disclosed, announced_year FROM deal_book
  UNION ALL
  SELECT target_or_partner, 0, deal_value_usd_m, deal_value_disclosed, announced_year FROM deal_book
)
SELECT company, count_if(acq = 1) AS as_acquirer, count_if(acq = 0) AS as_target,
       coalesce(CAST(sum(CASE WHEN acq = 1 AND deal_value_disclosed THEN CAST(deal_value_usd_m AS DECIMAL(28,6)) END)
                     AS DOUBLE), 0.0) AS disclosed_value_usd_m,
       min(announced_year) AS first_year, max(announced_year) AS last_year
FROM sides WHERE company IS NOT NULL GROUP BY company"""


def top_acquirers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten acquirers with most deals in each year."""
    return profiles.top_acquirers_by_year(deals_of(spark, tables_dir, "announced_year", "acquirer"))


TOP_ACQUIRERS_BY_YEAR_SQL = """
WITH c AS (SELECT announced_year, acquirer, count(*) AS deal_count FROM deal_book GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY announced_year ORDER BY deal_count DESC, acquirer) AS INTEGER) AS rank
      FROM c)
SELECT announced_year, rank, acquirer, deal_count FROM r WHERE rank <= 10"""


def largest_deals_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest disclosed deals of each year."""
    return profiles.largest_deals_by_year(deals_of(spark, tables_dir))


LARGEST_DEALS_BY_YEAR_SQL = """
WITH r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY announced_year
                                    ORDER BY deal_value_usd_m DESC, announced_date DESC, deal_id) AS INTEGER) AS rank
  FROM deal_book WHERE deal_value_disclosed
)
SELECT announced_year, rank, deal_id, deal_name, acquirer, target_or_partner, deal_value_usd_m FROM r WHERE rank <= 5"""


def duplicate_deal_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals stored twice under different ids."""
    return profiles.duplicate_deal_reports(deals_of(spark, tables_dir))


_FACTS = (
    "announced_date, deal_name, acquirer, target_or_partner, deal_type, capability_area, region, deal_value_usd_m, "
    "deal_value_disclosed, strategic_rationale, build_buy_partner, source_name, source_url, status, announced_year"
)

DUPLICATE_DEAL_REPORTS_SQL = f"""
WITH g AS (
  SELECT deal_id, min(deal_id) OVER (PARTITION BY {_FACTS}) AS group_id,
         count(*) OVER (PARTITION BY {_FACTS}) AS group_size
  FROM deal_book
)
SELECT deal_id, group_id, group_size FROM g WHERE group_size >= 2"""


def facet_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facet values that differ from another value only in case or white space."""
    return profiles.facet_variants(deals_of(spark, tables_dir, "deal_type", "region", "capability_area", "build_buy_partner"))


# Unicode white space as Python's str.strip() knows it, for the folding in SQL.
_WS = (
    "\\x{0009}\\x{000A}\\x{000B}\\x{000C}\\x{000D}\\x{001C}\\x{001D}\\x{001E}\\x{001F}\\x{0020}\\x{0085}\\x{00A0}"
    "\\x{1680}\\x{2000}\\x{2001}\\x{2002}\\x{2003}\\x{2004}\\x{2005}\\x{2006}\\x{2007}\\x{2008}\\x{2009}\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)


def canonical_sql(col: str) -> str:
    """SQL folding ``col``: strip white space, collapse inner runs to one space, lower-case."""
    return f"lower(regexp_replace(regexp_replace({col}, '^[{_WS}]+|[{_WS}]+$', '', 'g'), '[{_WS}]+', ' ', 'g'))"

FACET_VARIANTS_SQL = f"""
WITH v AS (
  SELECT facet, value, count(*) AS deal_count FROM (
    SELECT 'deal_type' AS facet, deal_type AS value FROM deal_book
    UNION ALL SELECT 'region', region FROM deal_book
    UNION ALL SELECT 'capability_area', capability_area FROM deal_book
    UNION ALL SELECT 'build_buy_partner', build_buy_partner FROM deal_book
  ) WHERE value IS NOT NULL GROUP BY ALL
), c AS (SELECT *, {canonical_sql("value")} AS canonical FROM v)
SELECT facet, value, canonical, deal_count FROM (
  SELECT *, count(*) OVER (PARTITION BY facet, canonical) AS spellings FROM c
) WHERE spellings >= 2"""


def canonical_capability_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals per capability area after folding case and white space."""
    return profiles.canonical_capability_counts(deals_of(spark, tables_dir, "capability_area"))


CANONICAL_CAPABILITY_COUNTS_SQL = f"""
WITH s AS (
  SELECT capability_area, count(*) AS n, {canonical_sql("capability_area")} AS canonical
  FROM deal_book GROUP BY capability_area
), r AS (SELECT *, row_number() OVER (PARTITION BY canonical ORDER BY n DESC, capability_area) AS k FROM s)
SELECT canonical, max(CASE WHEN k = 1 THEN capability_area END) AS label, CAST(sum(n) AS BIGINT) AS deal_count,
       count(*) AS spellings
FROM r GROUP BY canonical"""


def value_stats_by_capability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: deals, disclosed deals and disclosed value statistics."""
    deals = deals_of(spark, tables_dir, "capability_area", "deal_value_disclosed", "deal_value_usd_m")
    return profiles.value_stats_by_capability(deals)


VALUE_STATS_BY_CAPABILITY_SQL = """
SELECT capability_area, count(*) AS deal_count, count_if(deal_value_disclosed) AS disclosed_count,
       coalesce(CAST(sum(CASE WHEN deal_value_disclosed THEN CAST(deal_value_usd_m AS DECIMAL(28,6)) END) AS DOUBLE), 0.0)
         AS disclosed_value_usd_m,
       min(CASE WHEN deal_value_disclosed THEN deal_value_usd_m END) AS min_value_usd_m,
       max(CASE WHEN deal_value_disclosed THEN deal_value_usd_m END) AS max_value_usd_m,
       CAST(sum(CASE WHEN deal_value_disclosed THEN CAST(deal_value_usd_m AS DECIMAL(28,6)) END) AS DOUBLE)
         / nullif(count_if(deal_value_disclosed), 0) AS mean_value_usd_m
FROM deal_book GROUP BY capability_area"""


def status_by_capability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (area, status): deals and their share of the area."""
    return profiles.status_by_capability(deals_of(spark, tables_dir, "capability_area", "status"))


STATUS_BY_CAPABILITY_SQL = """
WITH c AS (SELECT capability_area, status, count(*) AS count FROM deal_book GROUP BY ALL)
SELECT *, CAST(100 AS DOUBLE) * count / sum(count) OVER (PARTITION BY capability_area) AS share_pct FROM c"""


def partner_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (region, year): deals, partner-led deals and their share."""
    return profiles.partner_share_by_region(deals_of(spark, tables_dir, "region", "announced_year", "build_buy_partner"))


PARTNER_SHARE_BY_REGION_SQL = """
SELECT region, announced_year, count(*) AS deal_count, count_if(build_buy_partner = 'Partner') AS partner_count,
       CAST(100 AS DOUBLE) * count_if(build_buy_partner = 'Partner') / count(*) AS partner_share_pct
FROM deal_book GROUP BY ALL"""


def ambiguous_deal_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal names shared by several deals, with the newest of them."""
    return profiles.ambiguous_deal_names(deals_of(spark, tables_dir, "deal_name", "deal_id", "announced_date"))


AMBIGUOUS_DEAL_NAMES_SQL = """
WITH r AS (
  SELECT deal_name, deal_id, announced_date,
         row_number() OVER (PARTITION BY deal_name ORDER BY announced_date DESC, deal_id) AS k,
         count(*) OVER (PARTITION BY deal_name) AS deal_count
  FROM deal_book
)
SELECT deal_name, deal_count, deal_id AS newest_deal_id, announced_date AS newest_date
FROM r WHERE k = 1 AND deal_count >= 2"""


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (month, deal type): deals and disclosed value."""
    deals = deals_of(spark, tables_dir, "announced_date", "deal_type", "deal_value_disclosed", "deal_value_usd_m")
    return profiles.monthly_volume(deals)


MONTHLY_VOLUME_SQL = """
SELECT CAST(date_trunc('month', announced_date) AS DATE) AS month, deal_type, count(*) AS deal_count,
       coalesce(CAST(sum(CASE WHEN deal_value_disclosed THEN CAST(deal_value_usd_m AS DECIMAL(28,6)) END) AS DOUBLE), 0.0)
         AS disclosed_value_usd_m
FROM deal_book GROUP BY ALL"""


def repeat_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company pairs with more than one deal together."""
    deals = deals_of(spark, tables_dir, "acquirer", "target_or_partner", "announced_year", "deal_type")
    return profiles.repeat_partners(deals)


REPEAT_PARTNERS_SQL = """
SELECT least(acquirer, target_or_partner) AS company_a, greatest(acquirer, target_or_partner) AS company_b,
       count(*) AS deal_count, min(announced_year) AS first_year, max(announced_year) AS last_year,
       count(DISTINCT deal_type) AS distinct_types
FROM deal_book
WHERE acquirer IS NOT NULL AND target_or_partner IS NOT NULL AND acquirer <> target_or_partner
GROUP BY ALL HAVING count(*) >= 2"""


def capability_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (area, year): deals against the previous calendar year."""
    return profiles.capability_yoy_growth(deals_of(spark, tables_dir, "capability_area", "announced_year"))


CAPABILITY_YOY_GROWTH_SQL = """
WITH c AS (SELECT capability_area, announced_year, count(*) AS deal_count FROM deal_book GROUP BY ALL)
SELECT c.capability_area, c.announced_year, c.deal_count, coalesce(p.deal_count, 0) AS prev_count,
       CASE WHEN coalesce(p.deal_count, 0) > 0
            THEN CAST(100 AS DOUBLE) * (c.deal_count - p.deal_count) / p.deal_count END AS growth_pct
FROM c LEFT JOIN c p ON p.capability_area = c.capability_area AND p.announced_year = c.announced_year - 1"""


def region_value_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (region, year): disclosed deal value against the previous calendar year."""
    deals = deals_of(spark, tables_dir, "region", "announced_year", "deal_value_disclosed", "deal_value_usd_m")
    return profiles.region_value_trend(deals)


REGION_VALUE_TREND_SQL = """
WITH v AS (
  SELECT region, announced_year, count(*) AS deal_count,
         count(*) FILTER (WHERE deal_value_disclosed) AS disclosed_count,
         coalesce(sum(CASE WHEN deal_value_disclosed THEN CAST(deal_value_usd_m AS DECIMAL(28,6)) END), 0) AS val
  FROM deal_book GROUP BY ALL)
SELECT v.region, v.announced_year, v.deal_count, v.disclosed_count,
       CAST(v.val AS DOUBLE) AS disclosed_value_usd_m,
       CAST(coalesce(p.val, 0) AS DOUBLE) AS prev_value_usd_m,
       CAST(v.val - coalesce(p.val, 0) AS DOUBLE) AS change_usd_m,
       CASE WHEN coalesce(p.val, 0) > 0
            THEN CAST(100 AS DOUBLE) * CAST(v.val - p.val AS DOUBLE) / CAST(p.val AS DOUBLE) END AS change_pct
FROM v LEFT JOIN v p ON p.region = v.region AND p.announced_year = v.announced_year - 1"""


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: approximate median and 90th percentile of disclosed values."""
    deals = deals_of(spark, tables_dir, "capability_area", "deal_value_disclosed", "deal_value_usd_m")
    return sketches.approx_value_quantiles(deals)


def approx_distinct_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (acquirer, year): deals and an estimate of distinct targets."""
    return sketches.approx_distinct_targets(deals_of(spark, tables_dir, "acquirer", "announced_year", "target_or_partner"))


def frequent_acquirers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquirers holding at least one percent of all deals."""
    return sketches.frequent_acquirers(deals_of(spark, tables_dir, "acquirer"))


def party_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of companies linked through chains of deals."""
    return graph.party_components(deals_of(spark, tables_dir, "acquirer", "target_or_partner"))


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source site, how many deals rest on it and how many links lead to no page of their own."""
    return profiles.source_coverage(deals_of(spark, tables_dir, "source_url"))


SOURCE_COVERAGE_SQL = """
WITH l AS (
  SELECT source_url, count(*) OVER (PARTITION BY source_url) AS n,
         nullif(lower(regexp_extract(source_url, '^https?://([^/?#]*)', 1, 'i')), '') AS site FROM deal_book
)
SELECT site, count(*) AS deal_count,
       count_if(site IS NOT NULL AND substr(source_url, strpos(source_url, '://') + 3 + length(site)) IN ('', '/')) AS front_page_count,
       count_if(n > 1) AS shared_count, count(DISTINCT source_url) AS distinct_links
FROM l GROUP BY site"""


def partner_to_buy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company pairs that first partnered and later did a buy deal, and how long that took."""
    deals = deals_of(spark, tables_dir, "deal_id", "acquirer", "target_or_partner", "build_buy_partner", "announced_date")
    return profiles.partner_to_buy(deals)


PARTNER_TO_BUY_SQL = """
WITH d AS (
  SELECT least(acquirer, target_or_partner) AS a, greatest(acquirer, target_or_partner) AS b,
         announced_date AS day, build_buy_partner AS posture, deal_id
  FROM deal_book WHERE acquirer <> target_or_partner
), p AS (SELECT a, b, min(day) AS since FROM d WHERE posture = 'Partner' GROUP BY ALL),
buys AS (
  SELECT a, b, since, day, deal_id, row_number() OVER (PARTITION BY a, b ORDER BY day, deal_id) AS r
  FROM d JOIN p USING (a, b) WHERE posture = 'Buy' AND day > since
)
SELECT a AS company_a, b AS company_b, since AS partner_since, day AS bought_on,
       CAST(day - since AS INTEGER) AS days_between,
       (SELECT count(*) FROM d WHERE d.a = x.a AND d.b = x.b AND d.posture = 'Partner' AND d.day < x.day) AS partner_deals,
       deal_id AS buy_deal_id
FROM buys x WHERE r = 1"""


def comparable_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every deal, the five latest earlier deals of its kind with a known price, and their median."""
    return profiles.comparable_deals(
        deals_of(
            spark, tables_dir, "deal_id", "deal_type", "capability_area", "announced_date", "deal_value_disclosed", "deal_value_usd_m"
        )
    )


COMPARABLE_DEALS_SQL = """
WITH c AS (
  SELECT d.deal_id, e.deal_id AS other, e.deal_value_usd_m AS v,
         row_number() OVER (PARTITION BY d.deal_id ORDER BY e.announced_date DESC, e.deal_id) AS r
  FROM deal_book d JOIN deal_book e ON e.deal_type = d.deal_type AND e.capability_area = d.capability_area
   AND e.deal_value_disclosed AND e.deal_value_usd_m > 0 AND e.announced_date < d.announced_date
), t AS (SELECT deal_id, list(other ORDER BY r) AS ids, median(v) AS m FROM c WHERE r <= 5 GROUP BY deal_id)
SELECT deal_id, coalesce(ids, []) AS comparable_ids, m AS median_value_usd_m
FROM deal_book LEFT JOIN t USING (deal_id)"""


def ultimate_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who stands behind each company, from buyer to buyer of completed acquisitions."""
    return ownership.ultimate_owners(deals_of(spark, tables_dir))


ULTIMATE_OWNERS_SQL = """
WITH RECURSIVE own AS (
  SELECT target_or_partner AS company, acquirer AS owner, announced_date AS owned_since FROM deal_book
  WHERE deal_type = 'Acquisition' AND status = 'Completed' AND acquirer <> target_or_partner
  QUALIFY row_number() OVER (PARTITION BY target_or_partner ORDER BY announced_date DESC, deal_id) = 1
), walk AS (
  SELECT company, owner AS reached, 1 AS levels, [company] AS passed FROM own
  UNION ALL
  SELECT w.company, o.owner, w.levels + 1, list_append(w.passed, w.reached)
  FROM walk w JOIN own o ON o.company = w.reached WHERE NOT list_contains(w.passed, w.reached)
), top AS (SELECT company, reached, levels FROM walk WHERE reached NOT IN (SELECT company FROM own)),
everyone AS (SELECT acquirer AS company FROM deal_book UNION SELECT target_or_partner FROM deal_book)
SELECT company, owner, owned_since, CASE WHEN owner IS NULL THEN company ELSE reached END AS ultimate_owner,
       CASE WHEN owner IS NULL THEN 0 ELSE levels END AS levels
FROM everyone LEFT JOIN own USING (company) LEFT JOIN top USING (company)"""


def consolidate_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of one deal that are stored under several ids, as one row each."""
    return ownership.consolidate_deals(deals_of(spark, tables_dir))


CONSOLIDATE_DEALS_SQL = f"""
WITH d AS (
  SELECT *, least({canonical_sql("acquirer")}, {canonical_sql("target_or_partner")}) AS one,
         greatest({canonical_sql("acquirer")}, {canonical_sql("target_or_partner")}) AS other FROM deal_book
), b AS (
  SELECT *, CASE WHEN announced_date - lag(announced_date) OVER w <= 90 THEN 0 ELSE 1 END AS begins
  FROM d WINDOW w AS (PARTITION BY one, other, deal_type ORDER BY announced_date, deal_id)
), n AS (SELECT *, sum(begins) OVER (PARTITION BY one, other, deal_type ORDER BY announced_date, deal_id) AS number FROM b)
SELECT first(deal_id ORDER BY announced_date DESC, deal_id) AS deal_id, max(announced_date) AS announced_date,
       first(status ORDER BY announced_date DESC, deal_id) AS status, min(announced_date) AS first_announced,
       list(deal_id ORDER BY deal_id) AS report_ids,
       coalesce(first(deal_value_usd_m ORDER BY announced_date DESC, deal_id) FILTER (deal_value_disclosed), 0.0) AS disclosed_value_usd_m
FROM n GROUP BY one, other, deal_type, number"""


def posture_vs_rivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per acquirer and area: its own deals and posture beside those of all other companies."""
    columns = ["acquirer", "target_or_partner", "capability_area", "build_buy_partner", "announced_date"]
    return rivals.posture_vs_rivals(deals_of(spark, tables_dir, *columns))


POSTURE_VS_RIVALS_SQL = """
WITH company AS (SELECT DISTINCT acquirer AS company FROM deal_book),
counted AS (
  SELECT company, capability_area, build_buy_partner, acquirer = company OR target_or_partner = company AS own,
         count(*) AS n, max(announced_date) AS newest
  FROM company CROSS JOIN deal_book GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company, capability_area, own ORDER BY n DESC, newest DESC, build_buy_partner) AS r
  FROM counted
)
SELECT company, capability_area, CAST(coalesce(sum(n) FILTER (own), 0) AS BIGINT) AS own_deals,
       max(build_buy_partner) FILTER (own AND r = 1) AS own_posture,
       CAST(coalesce(sum(n) FILTER (NOT own), 0) AS BIGINT) AS rival_deals,
       max(build_buy_partner) FILTER (NOT own AND r = 1) AS rival_posture
FROM ranked GROUP BY company, capability_area"""
