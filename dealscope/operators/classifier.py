"""Tag a deal as build, buy or partner from its type, area, region and rationale.

A multinomial naive Bayes model (Spark ML) over hashed features:

* deal type, capability area and region, spellings folded, hashed as categories;
* the words of the strategic rationale, hashed term counts.

Hashing keeps the feature space fixed (no vocabulary is gathered on the driver),
and naive Bayes trains in one aggregation pass over the labelled deals, so training
cost grows linearly with the table. Prediction is a projection in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.text import canonical_text
from dealscope.schema import POSTURES

# Sizes of the hashed feature spaces: categories and rationale words.
CATEGORY_FEATURES = 1 << 12
WORD_FEATURES = 1 << 14
# Share of labelled deals held out for measuring accuracy, picked by a hash of deal_id.
HOLDOUT_FRACTION = 0.2


def _label(posture: Column) -> Column:
    """Index of the posture in POSTURES; null for anything else."""
    expr = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(POSTURES))):
        expr = F.when(posture == name, F.lit(float(i))).otherwise(expr)
    return expr


def _posture_name(index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(p) for p in POSTURES]), index.cast("int") + 1)


def model_inputs(rows: DataFrame) -> DataFrame:
    """The four input columns, folded: type, area and region keys and the rationale text."""
    return rows.withColumns(
        {
            "_type": canonical_text(F.col("deal_type")),
            "_area": canonical_text(F.col("capability_area")),
            "_region": canonical_text(F.col("region")),
            "_text": F.coalesce(F.col("strategic_rationale"), F.lit("")),
        }
    )


def _pipeline(smoothing: float) -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["_type", "_area", "_region"],
                categoricalCols=["_type", "_area", "_region"],
                outputCol="_cats",
                numFeatures=CATEGORY_FEATURES,
            ),
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=WORD_FEATURES),
            VectorAssembler(inputCols=["_cats", "_tf"], outputCol="_features"),
            NaiveBayes(
                featuresCol="_features",
                labelCol="_label",
                predictionCol="_prediction",
                probabilityCol="_probability",
                rawPredictionCol="_raw",
                modelType="multinomial",
                smoothing=smoothing,
            ),
        ]
    )


def train_posture_model(deals: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit the model on deals whose posture is one of the allowed three."""
    labelled = model_inputs(deals).withColumn("_label", _label(F.col("build_buy_partner"))).where(
        F.col("_label").isNotNull()
    )
    return _pipeline(smoothing).fit(labelled)


def predict_posture(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of each row, its predicted posture and the model's probability of it."""
    scored = model.transform(model_inputs(rows))
    return scored.select(
        *keep,
        _posture_name(F.col("_prediction")).alias("predicted_posture"),
        F.array_max(vector_to_array(F.col("_probability"))).alias("confidence"),
    )


def holdout_mask(deal_id: Column, fraction: float = HOLDOUT_FRACTION) -> Column:
    """True for the deals held out of training: a fixed hash of the id, so reruns agree."""
    unit = F.pmod(F.xxhash64(deal_id), F.lit(1 << 31)) / F.lit(float(1 << 31))
    return F.coalesce(unit < F.lit(fraction), F.lit(False))


def holdout_accuracy(deals: DataFrame, fraction: float = HOLDOUT_FRACTION, smoothing: float = 1.0) -> DataFrame:
    """Train on the deals outside the held-out part; one row of accuracy on the held-out part.

    Columns: train_rows, holdout_rows, correct, accuracy, majority_posture (most
    frequent posture in training) and majority_accuracy (accuracy of always
    answering it), the baseline a useful model must beat.
    """
    labelled = deals.where(F.col("build_buy_partner").isin(POSTURES)).withColumn(
        "_held", holdout_mask(F.col("deal_id"), fraction)
    )
    train = labelled.where(~F.col("_held"))
    held = labelled.where(F.col("_held"))
    model = train_posture_model(train, smoothing)
    counts = train.groupBy("build_buy_partner").agg(F.count(F.lit(1)).alias("n"))
    majority, train_rows = counts.agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("build_buy_partner").alias("p")))["p"],
        F.coalesce(F.sum("n"), F.lit(0)),
    ).first()
    predicted = predict_posture(model, held, ["build_buy_partner"])
    return predicted.agg(
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.count(F.lit(1)).alias("holdout_rows"),
        F.count_if(F.col("predicted_posture") == F.col("build_buy_partner")).alias("correct"),
        (F.count_if(F.col("predicted_posture") == F.col("build_buy_partner")) / F.count(F.lit(1))).alias("accuracy"),
        F.lit(majority).alias("majority_posture"),
        (F.count_if(F.col("build_buy_partner") == F.lit(majority)) / F.count(F.lit(1))).alias("majority_accuracy"),
    )
