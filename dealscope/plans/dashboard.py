"""Dashboard jobs: every saved filter preset's selection and the metrics shown for it.

Each job takes the session and the folder holding the Parquet tables ``deal_book``,
``filter_presets`` and ``deal_lookups``, and returns a DataFrame. Deals are read with
only the columns the job needs, so the scan prunes the rest.

Each ``*_SQL`` constant states the same result in plain SQL over those tables (as
views of the same names); tests compare the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import cells, metrics, selection
from dealscope.operators.profiles import company_list as _company_list
from dealscope.operators.profiles import facet_values as _facet_values
from dealscope.operators.profiles import year_bounds as _year_bounds
from dealscope.operators.sketches import approx_companies_by_preset as _approx_companies
from dealscope.sources.deal_table import read_deal_table
from dealscope.sources.tables import read_lookups, read_presets, table_path


def deals_of(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The stored deals, typed, pruned to ``columns`` (all when none are given)."""
    deals = read_deal_table(spark, table_path(tables_dir, "deal_book"))
    return deals.select(*columns) if columns else deals


def presets_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_presets(spark, table_path(tables_dir, "filter_presets"))


def lookups_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lookups(spark, table_path(tables_dir, "deal_lookups"))


SELECTION_COLUMNS = ["announced_year", "deal_type", "region", "capability_area", "build_buy_partner", "acquirer", "target_or_partner"]


def selected_deals(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """(preset_id, columns...) for every deal each preset selects."""
    needed = list(dict.fromkeys(["deal_id", *SELECTION_COLUMNS, *columns]))
    chosen = selection.select_deals(deals_of(spark, tables_dir, *needed), presets_of(spark, tables_dir))
    return chosen.select("preset_id", *dict.fromkeys(["deal_id", *columns]))


def cells_by_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selected deals of each preset, summed up by year and facets."""
    return cells.selected_cells(deals_of(spark, tables_dir), presets_of(spark, tables_dir))


# A preset's selection in SQL: year bounds, four facet lists (null = any, empty = none)
# and a company list (null or empty = any) on either party.
SELECTION_SQL = """
sel AS (
  SELECT p.preset_id, d.*
  FROM filter_presets p
  JOIN deal_book d ON
        (p.year_from IS NULL OR d.announced_year >= p.year_from)
    AND (p.year_to IS NULL OR d.announced_year <= p.year_to)
    AND (p.deal_types IS NULL OR list_contains(p.deal_types, d.deal_type))
    AND (p.regions IS NULL OR list_contains(p.regions, d.region))
    AND (p.capability_areas IS NULL OR list_contains(p.capability_areas, d.capability_area))
    AND (p.postures IS NULL OR list_contains(p.postures, d.build_buy_partner))
    AND (p.companies IS NULL OR len(p.companies) = 0
         OR list_contains(p.companies, d.acquirer) OR list_contains(p.companies, d.target_or_partner))
)"""


def preset_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(preset_id, deal_id) for every deal each preset selects."""
    return selection.preset_selection(deals_of(spark, tables_dir), presets_of(spark, tables_dir))


PRESET_SELECTION_SQL = f"WITH {SELECTION_SQL} SELECT preset_id, deal_id FROM sel"


def filter_year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(preset_id, deal_id) for deals inside each preset's inclusive year range."""
    return selection.filter_year_range(deals_of(spark, tables_dir), presets_of(spark, tables_dir))


FILTER_YEAR_RANGE_SQL = """
SELECT p.preset_id, d.deal_id FROM filter_presets p JOIN deal_book d ON
      (p.year_from IS NULL OR d.announced_year >= p.year_from)
  AND (p.year_to IS NULL OR d.announced_year <= p.year_to)"""


def filter_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(preset_id, deal_id) for deals matching each preset's four facet lists."""
    return selection.filter_facets(deals_of(spark, tables_dir), presets_of(spark, tables_dir))


FILTER_FACETS_SQL = """
SELECT p.preset_id, d.deal_id FROM filter_presets p JOIN deal_book d ON
      (p.deal_types IS NULL OR list_contains(p.deal_types, d.deal_type))
  AND (p.regions IS NULL OR list_contains(p.regions, d.region))
  AND (p.capability_areas IS NULL OR list_contains(p.capability_areas, d.capability_area))
  AND (p.postures IS NULL OR list_contains(p.postures, d.build_buy_partner))"""


def filter_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(preset_id, deal_id) for deals where a listed company is either party."""
    return selection.filter_party(deals_of(spark, tables_dir), presets_of(spark, tables_dir))


FILTER_PARTY_SQL = """
SELECT p.preset_id, d.deal_id FROM filter_presets p JOIN deal_book d ON
      (p.companies IS NULL OR len(p.companies) = 0
       OR list_contains(p.companies, d.acquirer) OR list_contains(p.companies, d.target_or_partner))"""


def filter_disclosed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(preset_id, deal_id, deal_value_usd_m) of selected deals whose value is disclosed."""
    return selection.filter_disclosed(selected_deals(spark, tables_dir, "deal_value_disclosed", "deal_value_usd_m"))


FILTER_DISCLOSED_SQL = f"WITH {SELECTION_SQL} SELECT preset_id, deal_id, deal_value_usd_m FROM sel WHERE deal_value_disclosed"


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset: deal count, disclosed value, most active area, partner-led share."""
    return metrics.kpi_summary(cells_by_preset(spark, tables_dir), presets_of(spark, tables_dir))


# The most active area of a group: most deals, then newest deal, then smaller text.
TOP_AREA_SQL = """
area AS (
  SELECT {keys}, capability_area, count(*) AS n, max(announced_date) AS newest FROM {src} GROUP BY ALL
), top_area AS (
  SELECT {keys}, capability_area AS top_capability_area FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, newest DESC, capability_area) AS r FROM area
  ) WHERE r = 1
), kpi AS (
  SELECT {keys}, count(*) AS deal_count,
         coalesce(CAST(sum(CASE WHEN deal_value_disclosed THEN CAST(deal_value_usd_m AS DECIMAL(28,6)) END) AS DOUBLE), 0.0)
           AS disclosed_value_usd_m,
         CAST(100 AS DOUBLE) * count_if(build_buy_partner = 'Partner') / count(*) AS partner_share_pct
  FROM {src} GROUP BY ALL
)"""

KPI_SUMMARY_SQL = f"""
WITH {SELECTION_SQL}, {TOP_AREA_SQL.format(keys="preset_id", src="sel")}
SELECT p.preset_id, CAST(coalesce(k.deal_count, 0) AS BIGINT) AS deal_count,
       coalesce(k.disclosed_value_usd_m, 0.0) AS disclosed_value_usd_m,
       t.top_capability_area, k.partner_share_pct
FROM filter_presets p LEFT JOIN kpi k USING (preset_id) LEFT JOIN top_area t USING (preset_id)"""


def kpi_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset: the headline metrics as display text."""
    return metrics.kpi_labels(kpi_summary(spark, tables_dir))


KPI_LABELS_SQL = f"""
WITH summary AS ({KPI_SUMMARY_SQL})
SELECT preset_id,
       '$' || format('{{:,.0f}}', round_even(disclosed_value_usd_m, 0)) || 'M' AS value_label,
       coalesce(top_capability_area, '—') AS top_label,
       coalesce(format('{{:,.0f}}', round_even(partner_share_pct, 0)) || '%', '—') AS share_label
FROM summary"""


def count_by_capability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset: deals per area, numbered from the fewest."""
    return metrics.count_by_capability(cells_by_preset(spark, tables_dir))


COUNT_BY_CAPABILITY_SQL = f"""
WITH {SELECTION_SQL}, c AS (SELECT preset_id, capability_area, count(*) AS deal_count FROM sel GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY preset_id ORDER BY deal_count, capability_area) AS INTEGER) AS position
FROM c"""


def posture_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset: deals per observed (area, posture)."""
    return metrics.posture_mix(cells_by_preset(spark, tables_dir))


POSTURE_MIX_SQL = f"""
WITH {SELECTION_SQL}
SELECT preset_id, capability_area, build_buy_partner, count(*) AS count FROM sel GROUP BY ALL"""


def volume_by_year_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset: deals per observed (year, deal type)."""
    return metrics.volume_by_year_type(cells_by_preset(spark, tables_dir))


VOLUME_BY_YEAR_TYPE_SQL = f"""
WITH {SELECTION_SQL}
SELECT preset_id, announced_year, deal_type, count(*) AS count FROM sel GROUP BY ALL"""


def value_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset: disclosed value per region that has a disclosed deal."""
    return metrics.value_by_region(cells_by_preset(spark, tables_dir))


VALUE_BY_REGION_SQL = f"""
WITH {SELECTION_SQL}
SELECT preset_id, region, CAST(sum(CAST(deal_value_usd_m AS DECIMAL(28,6))) AS DOUBLE) AS deal_value_usd_m
FROM sel WHERE deal_value_disclosed GROUP BY ALL"""


def dominant_posture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset and area: the most frequent posture."""
    return metrics.dominant_posture(cells_by_preset(spark, tables_dir))


# Most frequent posture per group: most deals, then newest deal, then smaller text.
_DOMINANT_SQL = """
pc AS (
  SELECT {keys}, build_buy_partner, count(*) AS n, max(announced_date) AS newest FROM {src} GROUP BY ALL
), dom AS (
  SELECT {keys}, build_buy_partner AS dominant_posture, total AS deal_count FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, newest DESC, build_buy_partner) AS r,
           sum(n) OVER (PARTITION BY {keys}) AS total
    FROM pc
  ) WHERE r = 1
)"""

DOMINANT_POSTURE_SQL = f"""
WITH {SELECTION_SQL}, {_DOMINANT_SQL.format(keys="preset_id, capability_area", src="sel")}
SELECT preset_id, capability_area, dominant_posture FROM dom"""


def posture_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset and area: dominant posture and deal count, busiest areas first."""
    return metrics.posture_readout(cells_by_preset(spark, tables_dir))


POSTURE_READOUT_SQL = f"""
WITH {SELECTION_SQL}, {_DOMINANT_SQL.format(keys="preset_id, capability_area", src="sel")}
SELECT preset_id, capability_area, dominant_posture, CAST(deal_count AS BIGINT) AS deal_count,
       CAST(row_number() OVER (PARTITION BY preset_id ORDER BY deal_count DESC, capability_area) AS INTEGER) AS position
FROM dom"""


def deal_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset: the ten display columns of its deals, numbered newest first."""
    return selection.deal_log(deals_of(spark, tables_dir), presets_of(spark, tables_dir))


DEAL_LOG_SQL = f"""
WITH {SELECTION_SQL}
SELECT preset_id,
       row_number() OVER (PARTITION BY preset_id ORDER BY announced_date DESC, deal_id) AS position,
       deal_id, announced_date, deal_name, acquirer, target_or_partner, deal_type, capability_area, region,
       deal_value_usd_m AS deal_value_usd_m_disclosed, build_buy_partner, status
FROM sel"""


def filter_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup: the deals of its preset's selection with exactly the requested name."""
    return selection.filter_by_name(
        deals_of(spark, tables_dir), presets_of(spark, tables_dir), lookups_of(spark, tables_dir)
    )


FILTER_BY_NAME_SQL = f"""
WITH {SELECTION_SQL}
SELECT l.lookup_id, s.deal_id, s.announced_date
FROM deal_lookups l JOIN sel s ON s.preset_id = l.preset_id AND s.deal_name = l.deal_name"""


def deal_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup with a match: rationale, source and status of the newest matching deal."""
    return selection.deal_detail(
        deals_of(spark, tables_dir), presets_of(spark, tables_dir), lookups_of(spark, tables_dir)
    )


DEAL_DETAIL_SQL = f"""
WITH {SELECTION_SQL}, m AS (
  SELECT l.lookup_id, s.*,
         row_number() OVER (PARTITION BY l.lookup_id ORDER BY s.announced_date DESC, s.deal_id) AS r
  FROM deal_lookups l JOIN sel s ON s.preset_id = l.preset_id AND s.deal_name = l.deal_name
)
SELECT lookup_id, deal_id, deal_name, strategic_rationale, source_name, source_url, status FROM m WHERE r = 1"""


def lookup_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset id of the lookups: requests, those that matched, matched several, and the hit rate."""
    return selection.lookup_hit_rate(
        deals_of(spark, tables_dir), presets_of(spark, tables_dir), lookups_of(spark, tables_dir)
    )


LOOKUP_HIT_RATE_SQL = f"""
WITH {SELECTION_SQL}, hits AS (
  SELECT l.lookup_id, count(s.deal_id) AS n
  FROM deal_lookups l LEFT JOIN sel s ON s.preset_id = l.preset_id AND s.deal_name = l.deal_name
  GROUP BY l.lookup_id
)
SELECT l.preset_id, count(*) AS requests, count_if(h.n >= 1) AS matched, count_if(h.n >= 2) AS ambiguous,
       CAST(100 AS DOUBLE) * count_if(h.n >= 1) / count(*) AS hit_pct
FROM deal_lookups l JOIN hits h USING (lookup_id) GROUP BY l.preset_id"""


def approx_companies_by_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset: exact selected deals and an estimate of the distinct companies involved."""
    chosen = selected_deals(spark, tables_dir, "acquirer", "target_or_partner")
    return _approx_companies(chosen, presets_of(spark, tables_dir))


def year_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest announcement year of the whole table."""
    return _year_bounds(deals_of(spark, tables_dir, "announced_year"))


YEAR_BOUNDS_SQL = "SELECT min(announced_year) AS year_min, max(announced_year) AS year_max FROM deal_book"


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of each of the four facets over the whole table."""
    return _facet_values(deals_of(spark, tables_dir, "deal_type", "region", "capability_area", "build_buy_partner"))


FACET_VALUES_SQL = """
SELECT DISTINCT facet, value FROM (
  SELECT 'deal_type' AS facet, deal_type AS value FROM deal_book
  UNION ALL SELECT 'region', region FROM deal_book
  UNION ALL SELECT 'capability_area', capability_area FROM deal_book
  UNION ALL SELECT 'build_buy_partner', build_buy_partner FROM deal_book
) WHERE value IS NOT NULL"""


def company_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct acquirer or target text of the whole table."""
    return _company_list(deals_of(spark, tables_dir, "acquirer", "target_or_partner"))


COMPANY_LIST_SQL = """
SELECT DISTINCT company FROM (
  SELECT acquirer AS company FROM deal_book UNION ALL SELECT target_or_partner FROM deal_book
) WHERE company IS NOT NULL"""


def yearly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline metrics per announcement year over the whole table."""
    deals = deals_of(
        spark,
        tables_dir,
        "announced_year",
        "capability_area",
        "announced_date",
        "deal_value_disclosed",
        "deal_value_usd_m",
        "build_buy_partner",
    )
    return metrics.yearly_kpis(deals)


YEARLY_KPIS_SQL = f"""
WITH {TOP_AREA_SQL.format(keys="announced_year", src="deal_book")}
SELECT announced_year, k.deal_count, k.disclosed_value_usd_m, t.top_capability_area, k.partner_share_pct
FROM kpi k JOIN top_area t USING (announced_year)"""
