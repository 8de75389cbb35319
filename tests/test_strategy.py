"""Deal score against a brute-force computation, and the posture model on held-out deals."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealscope.operators import classifier, scoring
from dealscope.plans import strategy
from dealscope.schema import POSTURES
from rows import deals, feed


def _fold(text):
    return " ".join(text.split()).lower() if text is not None else None


def _brute_scores(rows, model=scoring.ScoringModel()):
    """The score of every deal, recomputed row by row in Python."""
    n = len(rows)
    by_acq = Counter(r["acquirer"] for r in rows)
    by_acq_area = Counter((r["acquirer"], _fold(r["capability_area"])) for r in rows)
    by_area = Counter(_fold(r["capability_area"]) for r in rows)
    region_counts = Counter((r["acquirer"], _fold(r["region"])) for r in rows)
    home = {}
    for (acq, region), c in region_counts.items():
        best = home.get(acq)
        if best is None or (-c, region) < (-best[1], best[0]):
            home[acq] = (region, c)
    medians = {}
    for area in by_area:
        values = sorted(
            r["deal_value_usd_m"]
            for r in rows
            if _fold(r["capability_area"]) == area and r["deal_value_disclosed"] and r["deal_value_usd_m"] is not None
        )
        medians[area] = values[max(math.ceil(0.5 * len(values)), 1) - 1] if values else None
    out = {}
    for r in rows:
        area, region = _fold(r["capability_area"]), _fold(r["region"])
        m = model.fit_prior_deals
        fit = (by_acq_area[(r["acquirer"], area)] - 1 + m * by_area[area] / n) / (by_acq[r["acquirer"]] - 1 + m)
        base = (
            model.deal_type_risk.get(r["deal_type"], model.unknown_risk)
            + model.posture_risk.get(r["build_buy_partner"], model.unknown_risk)
        ) / 2
        away = 0.0 if home[r["acquirer"]][0] == region else 1.0
        risk = (1 - model.away_region_risk) * base + model.away_region_risk * away
        v, med = r["deal_value_usd_m"], medians[area]
        intensity = None
        if r["deal_value_disclosed"] and v is not None:
            intensity = v / (v + med) if med is not None and v + med > 0 else 0.5
        weights = model.fit_weight + model.risk_weight + model.capital_weight
        score = (
            model.fit_weight * fit
            + model.risk_weight * (1 - risk)
            + model.capital_weight * (1 - (0.5 if intensity is None else intensity))
        ) * 100.0 / weights
        out[r["deal_id"]] = (fit, risk, intensity, score)
    return out


def test_scores_match_brute_force(spark):
    rnd = random.Random(7)
    areas = ["MRO", "MRO ", "mro", "Cargo", "Loyalty  Tech", "Loyalty Tech"]
    regions = ["Europe", "europe", "Asia-Pacific", "North America"]
    types = ["Acquisition", "Joint Venture", "Codeshare", "Equity Stake", "Tech Partnership", "Merger"]
    overrides = []
    for i in range(160):
        acquirer = rnd.choice(["Hot Air"] * 4 + [f"Co{k}" for k in range(12)])
        overrides.append({
            "acquirer": None if i == 5 else acquirer,  # an odd row without acquirer
            "capability_area": rnd.choice(areas),
            "region": rnd.choice(regions),
            "deal_type": rnd.choice(types),
            "build_buy_partner": rnd.choice(POSTURES + ["Hold"]),
            "deal_value_disclosed": rnd.random() < 0.6,
            "deal_value_usd_m": None if i % 17 == 0 else float(rnd.randint(0, 900)),
        })
    df = deals(spark, *overrides)
    rows = [r.asDict() for r in df.collect()]
    expected = _brute_scores(rows)
    got = scoring.score_deals(df, accuracy=1_000_000).collect()
    assert len(got) == len(rows)
    for g in got:
        fit, risk, intensity, score = expected[g["deal_id"]]
        assert g["strategic_fit"] == pytest.approx(fit)
        assert g["integration_risk"] == pytest.approx(risk)
        if intensity is None:
            assert g["capital_intensity"] is None
        else:
            assert g["capital_intensity"] == pytest.approx(intensity)
        assert g["score"] == pytest.approx(score)


def test_single_deal_acquirer_scores_the_area_share(spark):
    df = deals(
        spark,
        {"acquirer": "Solo", "capability_area": "MRO"},
        {"acquirer": "Other", "capability_area": "MRO"},
        {"acquirer": "Other", "capability_area": "Cargo"},
        {"acquirer": "Other", "capability_area": "Cargo"},
    )
    got = {r["deal_id"]: r for r in scoring.score_deals(df).collect()}
    # One deal: no history, so the fit is the area's share of all deals.
    assert got["D1"]["strategic_fit"] == pytest.approx(0.5)
    # Three deals, one other in Cargo: (1 + 5 * 0.5) / (2 + 5).
    assert got["D3"]["strategic_fit"] == pytest.approx(3.5 / 7)


def _signal_deals(spark, n, seed):
    """Deals whose posture follows their area and rationale wording (made up for the test)."""
    rnd = random.Random(seed)
    plans = {
        "Build": ("Pilot Training", "built an in-house academy to train crews"),
        "Buy": ("MRO", "acquired the overhaul shop outright to own capacity"),
        "Partner": ("Cargo", "signed an alliance to share belly capacity"),
    }
    overrides = []
    for i in range(n):
        posture = rnd.choice(POSTURES)
        area, words = plans[posture]
        if rnd.random() < 0.1:
            area = rnd.choice([a for a, _ in plans.values()])  # some noise
        overrides.append({
            "deal_id": f"S{i}",
            "capability_area": area,
            "region": rnd.choice(["Europe", "Asia-Pacific"]),
            "deal_type": rnd.choice(["Acquisition", "Codeshare"]),
            "strategic_rationale": f"Company {i} {words}.",
            "build_buy_partner": posture,
        })
    return deals(spark, *overrides)


def test_model_beats_the_majority_on_held_out_deals(spark):
    book = _signal_deals(spark, 400, seed=3)
    row = classifier.holdout_accuracy(book).first()
    assert row["holdout_rows"] > 40
    assert row["train_rows"] + row["holdout_rows"] == 400
    assert row["accuracy"] > 0.9
    assert row["accuracy"] > row["majority_accuracy"] + 0.3


def test_every_feed_row_is_tagged(spark):
    book = _signal_deals(spark, 300, seed=5)
    model = classifier.train_posture_model(book)
    rows = feed(
        spark,
        {"capability_area": "MRO", "strategic_rationale": "acquired the overhaul shop outright"},
        {"capability_area": "Cargo", "strategic_rationale": "signed an alliance to share capacity"},
        {"capability_area": None, "strategic_rationale": None, "deal_type": None, "region": None},
        {"capability_area": "Unseen Area", "strategic_rationale": "words never seen in training"},
    )
    got = {r["deal_id"]: r for r in classifier.predict_posture(model, rows, ["deal_id"]).collect()}
    assert len(got) == 4
    assert got["D1"]["predicted_posture"] == "Buy"
    assert got["D2"]["predicted_posture"] == "Partner"
    for r in got.values():
        assert r["predicted_posture"] in POSTURES
        assert 0.0 <= r["confidence"] <= 1.0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_cover_the_whole_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    book = spark.read.parquet(os.path.join(tables, "deal_book.parquet"))
    scores = strategy.deal_scoring(spark, tables)
    assert scores.count() == book.count()
    assert scores.select("deal_id").distinct().count() == book.select("deal_id").distinct().count()
    assert scores.where(F.col("score").isNull()).count() == 0
    bounds = scores.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 100.0

    feed_rows = spark.read.parquet(os.path.join(tables, "deal_feed.parquet"))
    tagged = strategy.posture_classifier(spark, tables)
    assert tagged.count() == feed_rows.select("batch_id", "row_index").distinct().count()
    assert tagged.where(~F.col("predicted_posture").isin(POSTURES)).count() == 0

    accuracy = strategy.posture_holdout_accuracy(spark, tables).first()
    assert accuracy["holdout_rows"] > 0
    assert 0.0 <= accuracy["accuracy"] <= 1.0
