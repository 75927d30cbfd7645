"""Batch queries that watch the scores over time.  Every function takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import datetime, time
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import monitoring
from cardrisk.operators.model import model_from_row, model_record
from cardrisk.plans.common import clean_feed, enriched_feed, scored_feed, stored_config
from cardrisk.session import checkpoint_dir
from cardrisk.sources.tables import read_risk_models


def replay_arrival_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row as live scoring would have scored it on arrival."""
    models = [(r["trained_at"], model_from_row(r)) for r in read_risk_models(spark, data_dir).collect()]
    return monitoring.arrival_scores(enriched_feed(spark, data_dir), models, stored_config(spark, data_dir))


def risk_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which inputs and scores shifted between the first and the last three days."""
    return monitoring.drift_report(scored_feed(spark, data_dir, keep_features=True))


def run_weekly_retraining(spark: SparkSession, data_dir: str, models_dir: str) -> DataFrame:
    """Fit a model for each week, write all of them to ``models_dir`` and report how each did.

    The models are rows of the model registry, with the start of their week as ``trained_at``.
    """
    models, report = monitoring.weekly_models(clean_feed(spark, data_dir))
    if models:
        records = [model_record(spark, model, datetime.combine(week, time())) for week, model in models]
        reduce(DataFrame.unionByName, records).coalesce(1).write.mode("overwrite").parquet(models_dir)
    return report


def weekly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the model retrained each week did on the following week; the models go to a new folder beside the checkpoints."""
    return run_weekly_retraining(spark, data_dir, f"{checkpoint_dir(spark)}/models-{uuid4()}")
