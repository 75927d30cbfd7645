"""Batch queries of the fraud model: features, class weights, training and evaluation.

Every function takes ``(spark, data_dir)`` and returns a lazy ``DataFrame``
(training runs when the function is called; its result is 30 numbers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.config import MAX_INLINE_VARIANTS
from cardrisk.operators import features, model
from cardrisk.plans.common import clean_feed
from cardrisk.session import reliable_checkpoint
from cardrisk.sources.tables import read_risk_models

KEYS = ("txn_id", "received_at")


def standardize_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score of Amount over all clean rows."""
    return features.standardize_amount(clean_feed(spark, data_dir)).select(*KEYS, "Amount", "Amount_scaled")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29 model features and the label of every clean row."""
    return features.feature_matrix(clean_feed(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and balanced weight per class."""
    return model.balanced_class_weights(clean_feed(spark, data_dir)).orderBy("Class")


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sample size and fraud prevalence."""
    return model.training_summary(clean_feed(spark, data_dir))


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic model fitted on all clean rows."""
    fitted = model.train_fraud_model(clean_feed(spark, data_dir))
    return model.coefficients_frame(spark, fitted)


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all clean rows and score the same rows."""
    _, scored = model.train_and_score(clean_feed(spark, data_dir), KEYS)
    return scored


def model_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model_id``, keys, ``Class`` and ``ml_probability`` for every stored model and clean row.

    Models are applied as literal expressions, a bounded number per pass over
    the rows; each pass emits one row per model with ``explode``.
    """
    models = model.load_models(read_risk_models(spark, data_dir))
    clean = clean_feed(spark, data_dir)
    if len(models) > MAX_INLINE_VARIANTS:
        clean = reliable_checkpoint(clean)
    frames = []
    for start in range(0, len(models), MAX_INLINE_VARIANTS):
        chunk = models[start : start + MAX_INLINE_VARIANTS]
        per_model = F.array(
            *[
                F.struct(F.lit(m.model_id).cast("long").alias("model_id"), model.probability(m).alias("ml_probability"))
                for m in chunk
            ]
        )
        frames.append(
            clean.select(*KEYS, "Class", F.explode(per_model).alias("_m")).select(
                "_m.model_id", *KEYS, "Class", "_m.ml_probability"
            )
        )
    if not frames:
        return spark.createDataFrame(
            [], "model_id bigint, txn_id bigint, received_at timestamp_ntz, Class int, ml_probability double"
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def predict_fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of fraud of every clean row under every stored model."""
    return model_probabilities(spark, data_dir).select("model_id", *KEYS, "ml_probability")


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of every stored model on the clean rows."""
    probs = model_probabilities(spark, data_dir)
    return model.roc_auc(probs, "ml_probability", "Class", ["model_id"]).orderBy("model_id")


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed fraud rate by probability decile of every stored model.

    Balanced class weights leave the models uncalibrated; this shows by how much.
    """
    return model.calibration(model_probabilities(spark, data_dir))
