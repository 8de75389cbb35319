"""Strategy jobs: a weighted score per stored deal, and a build/buy/partner tagger.

``deal_scoring`` scores every stored deal from three whole-table factors (see
:mod:`dealscope.operators.scoring`). ``posture_classifier`` learns the posture of
the stored deals from their type, area, region and rationale and tags every
delivered feed row with the posture the model expects, next to the one delivered,
so a reviewer can spot postures that look mis-tagged before publishing.

Neither result has a SQL statement: the score rests on approximate medians and the
tags on a learned model, so tests check them against a brute-force computation and
against accuracy on held-out deals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators import classifier, scoring
from dealscope.plans.dashboard import deals_of
from dealscope.plans.ingest import raw_rows


def deal_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored deal: strategic fit, integration risk, capital intensity and score."""
    deals = deals_of(
        spark,
        tables_dir,
        "deal_id",
        "deal_name",
        "acquirer",
        "capability_area",
        "region",
        "deal_type",
        "build_buy_partner",
        "deal_value_usd_m",
        "deal_value_disclosed",
    )
    return scoring.score_deals(deals)


def posture_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct delivered feed row tagged with the posture learnt from the stored deals."""
    book = deals_of(
        spark, tables_dir, "deal_type", "capability_area", "region", "strategic_rationale", "build_buy_partner"
    )
    model = classifier.train_posture_model(book)
    tagged = classifier.predict_posture(
        model, raw_rows(spark, tables_dir), ["batch_id", "row_index", "deal_id", "build_buy_partner"]
    )
    return tagged.select(
        "batch_id",
        "row_index",
        "deal_id",
        F.col("build_buy_partner").alias("delivered_posture"),
        "predicted_posture",
        "confidence",
        (F.col("predicted_posture") == F.col("build_buy_partner")).alias("agrees"),
    )


def posture_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the posture model on stored deals held out of its training, with the majority baseline."""
    book = deals_of(
        spark,
        tables_dir,
        "deal_id",
        "deal_type",
        "capability_area",
        "region",
        "strategic_rationale",
        "build_buy_partner",
    )
    return classifier.holdout_accuracy(book)
