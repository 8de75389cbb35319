"""Weighted strategic score per deal from strategic fit, integration risk and capital intensity.

The three factors are measured on the whole stored table, each on a 0-1 scale:

* **strategic fit** — how much of the acquirer's *other* deals lie in the same
  capability area (spellings folded), shrunk towards the area's share of all deals
  so that an acquirer with one or two deals is not scored as a perfect fit;
* **integration risk** — a base risk of the deal type and of the posture, raised
  when the deal lies outside the acquirer's home region (its most frequent region);
* **capital intensity** — disclosed value against the median disclosed value of
  its capability area, ``value / (value + median)``: 0.5 at the median. Undisclosed
  values count as neutral (0.5) in the score and stay null in the factor column.

score = 100 * (w_fit * fit + w_risk * (1 - risk) + w_capital * (1 - intensity)) / (sum of weights)

Every statistic is a grouped aggregate (map-side combined, so a hot acquirer or
area costs nothing extra); the deals meet their statistics in one join on
(acquirer, area, region), whose other side holds one row per combination.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.text import canonical_text
from dealscope.operators.sketches import QUANTILE_ACCURACY

# Base integration risk of each deal type (0 = none, 1 = full merger of operations).
DEAL_TYPE_RISK = {
    "Acquisition": 0.9,
    "Joint Venture": 0.7,
    "Equity Stake": 0.5,
    "Codeshare": 0.3,
    "Tech Partnership": 0.3,
}
# Base integration risk of each posture: buying integrates most, building least.
POSTURE_RISK = {"Buy": 0.8, "Partner": 0.5, "Build": 0.3}


@dataclass(frozen=True)
class ScoringModel:
    """Weights and factor tables of the score; the defaults are the shipped model."""

    fit_weight: float = 0.5
    risk_weight: float = 0.3
    capital_weight: float = 0.2
    # Pseudo-deals of prior: how strongly a thin acquirer history shrinks to the area share.
    fit_prior_deals: float = 5.0
    # Share of the risk that comes from leaving the home region.
    away_region_risk: float = 0.3
    # Risk of a deal type or posture missing from the tables.
    unknown_risk: float = 0.5
    deal_type_risk: dict = field(default_factory=lambda: dict(DEAL_TYPE_RISK))
    posture_risk: dict = field(default_factory=lambda: dict(POSTURE_RISK))


def _lookup(table: dict, key: Column, default: float) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.element_at(mapping, key), F.lit(default))


def score_deals(deals: DataFrame, model: ScoringModel = ScoringModel(), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per deal: its three factors and its weighted score (0-100)."""
    keyed = deals.select(
        "deal_id",
        "deal_name",
        "acquirer",
        "capability_area",
        "region",
        "deal_type",
        "build_buy_partner",
        "deal_value_usd_m",
        "deal_value_disclosed",
        canonical_text(F.col("capability_area")).alias("area_key"),
        canonical_text(F.col("region")).alias("region_key"),
    )
    # Deals per (acquirer, area, region): the only table the deals are joined with.
    combos = keyed.groupBy("acquirer", "area_key", "region_key").agg(F.count(F.lit(1)).alias("n"))
    in_area = combos.groupBy(F.col("acquirer").alias("a_acquirer"), F.col("area_key").alias("a_area")).agg(
        F.sum("n").alias("acq_area_deals")
    )
    by_region = combos.groupBy("acquirer", "region_key").agg(F.sum("n").alias("n"))
    acquirers = by_region.groupBy(F.col("acquirer").alias("q_acquirer")).agg(
        F.sum("n").alias("acq_deals"),
        # Most frequent region; ties go to the alphabetically first.
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("region_key").alias("r")))["r"].alias("home_region"),
    )
    # All counts come from the combination table; only the median reads deal values.
    total = combos.agg(F.sum("n")).scalar()
    shares = combos.groupBy(F.col("area_key").alias("r_area")).agg(
        (F.sum("n") / F.greatest(total, F.lit(1))).alias("area_share")
    )
    disclosed = F.col("deal_value_disclosed") & F.col("deal_value_usd_m").isNotNull()
    medians = keyed.where(disclosed).groupBy(F.col("area_key").alias("m_area")).agg(
        F.percentile_approx(F.col("deal_value_usd_m"), F.lit(0.5), accuracy).alias("area_median")
    )
    areas = shares.join(medians, F.col("r_area").eqNullSafe(F.col("m_area")), "left")

    stats = (
        combos.join(
            in_area,
            F.col("acquirer").eqNullSafe(F.col("a_acquirer")) & F.col("area_key").eqNullSafe(F.col("a_area")),
            "left",
        )
        .join(acquirers, F.col("acquirer").eqNullSafe(F.col("q_acquirer")), "left")
        .join(areas, F.col("area_key").eqNullSafe(F.col("r_area")), "left")
        .select(
            F.col("acquirer").alias("s_acquirer"),
            F.col("area_key").alias("s_area"),
            F.col("region_key").alias("s_region"),
            "acq_area_deals",
            "acq_deals",
            "home_region",
            "area_share",
            "area_median",
        )
    )

    joined = keyed.join(
        stats,
        F.col("acquirer").eqNullSafe(F.col("s_acquirer"))
        & F.col("area_key").eqNullSafe(F.col("s_area"))
        & F.col("region_key").eqNullSafe(F.col("s_region")),
        "left",
    )

    m = F.lit(model.fit_prior_deals)
    fit = (F.col("acq_area_deals") - 1 + m * F.col("area_share")) / (F.col("acq_deals") - 1 + m)
    base_risk = (
        _lookup(model.deal_type_risk, F.col("deal_type"), model.unknown_risk)
        + _lookup(model.posture_risk, F.col("build_buy_partner"), model.unknown_risk)
    ) / 2
    away = F.when(F.col("home_region").eqNullSafe(F.col("region_key")), 0.0).otherwise(1.0)
    risk = (1 - model.away_region_risk) * base_risk + model.away_region_risk * away
    value = F.col("deal_value_usd_m")
    median = F.col("area_median")
    intensity = F.when(
        F.col("deal_value_disclosed") & value.isNotNull() & (value + median > 0),
        value / (value + median),
    ).when(F.col("deal_value_disclosed") & value.isNotNull(), F.lit(0.5))
    weights = model.fit_weight + model.risk_weight + model.capital_weight

    factors = joined.select(
        "deal_id",
        "deal_name",
        "acquirer",
        "capability_area",
        "deal_type",
        "build_buy_partner",
        fit.alias("strategic_fit"),
        risk.alias("integration_risk"),
        intensity.alias("capital_intensity"),
    )
    score = (
        model.fit_weight * F.col("strategic_fit")
        + model.risk_weight * (1 - F.col("integration_risk"))
        + model.capital_weight * (1 - F.coalesce(F.col("capital_intensity"), F.lit(0.5)))
    ) * (100.0 / weights)
    return factors.withColumn("score", score)
