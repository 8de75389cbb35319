"""Dashboard metrics over groups of deals: per preset, per year, or any other key.

Every metric is a hash aggregate whose partial step runs before the exchange, so a
group holding most of the deals (the "All deals" preset, a dominant year) costs one
small partial row per task, never one task holding the group. Arg-max choices
("most frequent area", "dominant posture") are two-level aggregates: counts per
(group, value) first, then a ``min`` over a (-count, -newest date, value) struct per
group, which is deterministic on ties and also runs partial/final.

The metrics read deals or cells of deals (``dealscope.operators.cells``) alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.formatting import format_money, format_share, label_or_dash
from dealscope.functions.ranking import first_by, utc_day
from dealscope.operators.cells import as_cells, money_parts, selected_cells
from dealscope.operators.selection import select_deals
from dealscope.schema import STORED_FACTS

def exact_sum(value: Column) -> Column:
    """Sum of a double column, order-independent for ordinary values (null when no row contributes)."""
    exact, rest = money_parts(value)
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)


def disclosed_value(df_value: str = "deal_value_usd_m", flag: str = "deal_value_disclosed") -> Column:
    """Sum of values whose disclosure flag is true, 0 when there are none."""
    return F.coalesce(exact_sum(F.when(F.col(flag), F.col(df_value))), F.lit(0.0))


def _percent(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.lit(100.0) * part / whole)


def _tie_key_of(count: Column, newest: Column, value: Column) -> list[Column]:
    """Most deals first, then the value whose newest deal is latest, then the smaller text."""
    return [F.lit(0) - count, F.lit(0) - F.unix_date(newest), value]


def counted_by(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Deals per (keys, value) with the newest announced_date of each pair."""
    return as_cells(df).groupBy(*keys, value).agg(F.sum("deals").alias("_n"), F.max("newest").alias("_newest"))


def dominant_value(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per group of ``keys``: the most frequent ``value`` (ties as in :func:`_tie_key_of`) and the group's deal count."""
    pairs = counted_by(df, keys, value)
    return pairs.groupBy(*keys).agg(
        first_by(F.col(value), *_tie_key_of(F.col("_n"), F.col("_newest"), F.col(value))).alias(name),
        F.sum("_n").alias("deal_count"),
    )


def kpis_by(deals: DataFrame, keys: list[str]) -> DataFrame:
    """Headline metrics per group: deal_count, disclosed_value_usd_m, top_capability_area, partner_share_pct.

    One scan: per (group, area) partial measures, then one aggregate per group.
    """
    per_area = as_cells(deals).groupBy(*keys, "capability_area").agg(
        F.sum("deals").alias("_n"),
        F.max("newest").alias("_newest"),
        F.sum("value").alias("_value"),
        F.sum("rest").alias("_rest"),
        F.sum(F.when(F.col("build_buy_partner") == F.lit("Partner"), F.col("deals")).otherwise(0)).alias("_partner"),
    )
    return per_area.groupBy(*keys).agg(
        F.sum("_n").alias("deal_count"),
        (F.coalesce(F.sum("_value").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("_rest"), F.lit(0.0))).alias(
            "disclosed_value_usd_m"
        ),
        first_by(
            F.col("capability_area"),
            *_tie_key_of(F.col("_n"), F.col("_newest"), F.col("capability_area")),
        ).alias("top_capability_area"),
        F.sum("_partner").alias("_partner"),
    ).select(
        *keys,
        "deal_count",
        "disclosed_value_usd_m",
        "top_capability_area",
        _percent(F.col("_partner"), F.col("deal_count")).alias("partner_share_pct"),
    )


KPI_COLUMNS = ["deal_count", "disclosed_value_usd_m", "top_capability_area", "partner_share_pct"]


def kpi_summary(selected: DataFrame, presets: DataFrame, *keys: str) -> DataFrame:
    """One KPI row per preset (and further ``keys``), including those that select nothing (0, 0.0, null, null)."""
    groups = ["preset_id", *keys]
    return presets.select(*groups).join(kpis_by(selected, groups), groups, "left").select(
        *groups,
        F.coalesce("deal_count", F.lit(0)).cast("long").alias("deal_count"),
        F.coalesce("disclosed_value_usd_m", F.lit(0.0)).alias("disclosed_value_usd_m"),
        "top_capability_area",
        "partner_share_pct",
    )


def _month_number(ts: Column) -> Column:
    """UTC calendar months since year 0."""
    day = utc_day(ts)
    return F.year(day) * 12 + F.month(day) - 1


def kpi_history(history: DataFrame, rows: DataFrame, presets: DataFrame) -> DataFrame:
    """The KPI row of every preset as the table stood at the end of each month with deliveries, or between such months.

    ``history`` holds the deals' states (``batches.deal_history``), ``rows`` the delivered rows. States
    are summed up in cells by the months in which they stand first and last; only cells are then
    repeated for every month.
    """
    first, last = rows.agg(_month_number(F.min("received_at")), _month_number(F.max("received_at"))).first()
    first, last = F.lit(first).cast("int"), F.lit(last).cast("int")
    states = history.withColumns(
        {
            "_from": F.greatest(_month_number(F.col("valid_from")), first),
            "_to": F.least(_month_number(F.col("valid_to")) - 1, last),
        }
    ).where(F.col("_from") <= F.col("_to"))
    month = F.explode(F.sequence("_from", "_to"))
    monthly = selected_cells(states, presets, "_from", "_to").withColumn("_month", month)
    every_month = presets.select("preset_id", F.explode(F.sequence(first, last)).alias("_month"))
    first_day = F.make_date(F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1, F.lit(1))
    return kpi_summary(monthly, every_month, "_month").select("preset_id", first_day.alias("month"), *KPI_COLUMNS)


def kpi_labels(summary: DataFrame) -> DataFrame:
    """The KPI row as display text: '$38,518M', the top area or '—', '62%' or '—'."""
    return summary.select(
        "preset_id",
        format_money(F.col("disclosed_value_usd_m")).alias("value_label"),
        label_or_dash(F.col("top_capability_area")).alias("top_label"),
        format_share(F.col("partner_share_pct")).alias("share_label"),
    )


def count_by_capability(selected: DataFrame) -> DataFrame:
    """Deals per (preset, area), numbered from the fewest (ties: area text).

    The numbering window runs over the aggregated rows, one per distinct area of a
    preset, so its groups are as large as the number of area spellings.
    """
    counts = as_cells(selected).groupBy("preset_id", "capability_area").agg(F.sum("deals").alias("deal_count"))
    order = Window.partitionBy("preset_id").orderBy(F.col("deal_count").asc(), F.col("capability_area").asc())
    return counts.withColumn("position", F.row_number().over(order).cast("int"))


def posture_mix(selected: DataFrame) -> DataFrame:
    """Deals per observed (preset, area, posture)."""
    return as_cells(selected).groupBy("preset_id", "capability_area", "build_buy_partner").agg(
        F.sum("deals").alias("count")
    )


def volume_by_year_type(selected: DataFrame) -> DataFrame:
    """Deals per observed (preset, year, deal type)."""
    return as_cells(selected).groupBy("preset_id", "announced_year", "deal_type").agg(F.sum("deals").alias("count"))


def value_by_region(selected: DataFrame) -> DataFrame:
    """Sum of disclosed values per (preset, region); regions without a disclosed deal are absent."""
    disclosed = as_cells(selected).where(F.col("disclosed_deals") > 0)
    total = F.coalesce(F.sum("value").cast("double"), F.lit(0.0)) + F.sum("rest")
    return disclosed.groupBy("preset_id", "region").agg(total.alias("deal_value_usd_m"))


def dominant_posture(selected: DataFrame) -> DataFrame:
    """Most frequent posture per (preset, area); ties to the posture with the latest deal, then text."""
    return dominant_value(selected, ["preset_id", "capability_area"], "build_buy_partner", "dominant_posture").select(
        "preset_id", "capability_area", "dominant_posture"
    )


def posture_readout(selected: DataFrame) -> DataFrame:
    """Per (preset, area): dominant posture and deal count, numbered busiest first (ties: area text)."""
    areas = dominant_value(selected, ["preset_id", "capability_area"], "build_buy_partner", "dominant_posture")
    order = Window.partitionBy("preset_id").orderBy(F.col("deal_count").desc(), F.col("capability_area").asc())
    return areas.select(
        "preset_id",
        "capability_area",
        "dominant_posture",
        "deal_count",
        F.row_number().over(order).cast("int").alias("position"),
    )


def yearly_kpis(deals: DataFrame) -> DataFrame:
    """The headline metrics per announcement year over the whole table."""
    return kpis_by(deals, ["announced_year"])


def selection_changes(new: DataFrame, old: DataFrame, presets: DataFrame) -> DataFrame:
    """Per preset: deals it selects only in the new table, only in the old one, or in both but revised.

    Only deals that differ between the tables are matched with presets.
    """
    both = new.select("deal_id", F.struct(*STORED_FACTS).alias("_new")).join(
        old.select("deal_id", F.struct(*STORED_FACTS).alias("_old")), "deal_id", "full"
    )
    differ = both.where(~F.col("_new").eqNullSafe(F.col("_old")))

    def chosen(side: str) -> DataFrame:
        deals = differ.where(F.col(side).isNotNull()).select("deal_id", f"{side}.*")
        return select_deals(deals, presets).select("preset_id", "deal_id", F.lit(side).alias("_side"))

    sides = chosen("_new").unionByName(chosen("_old")).groupBy("preset_id", "deal_id").agg(
        F.count_if(F.col("_side") == "_new").alias("_in_new"), F.count_if(F.col("_side") == "_old").alias("_in_old")
    )
    return sides.groupBy("preset_id").agg(
        F.count_if(F.col("_in_old") == 0).alias("added"),
        F.count_if(F.col("_in_new") == 0).alias("removed"),
        F.count_if((F.col("_in_new") > 0) & (F.col("_in_old") > 0)).alias("revised"),
    )
