"""Shared stages of the batch jobs: the clean, enriched and scored transaction feed.

Each stage is a lazy ``DataFrame``; the job that uses it decides what to
persist or write.  Models and configs come from the stored registries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.config import V_COLUMNS, LinearModel, RuleConfig
from cardrisk.operators.enrich import enrich_transactions
from cardrisk.operators.model import load_model
from cardrisk.operators.quality import clean_transactions
from cardrisk.operators.rules import load_config
from cardrisk.operators.scoring import blend_scores, score_each_row
from cardrisk.session import reliable_checkpoint
from cardrisk.sources.tables import read_risk_configs, read_risk_models, read_transactions

STANDARD_MODEL_ID = 1
STANDARD_CONFIG_ID = 1


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All transaction deliveries, cleaned."""
    return clean_transactions(read_transactions(spark, data_dir))


def enriched_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean deliveries with their wall-clock transaction time."""
    return enrich_transactions(clean_feed(spark, data_dir))


def stored_feed(spark: SparkSession, data_dir: str, with_features: bool = False) -> DataFrame:
    """The enriched feed written once, for rules that count over the rows they are joined to."""
    feed = enriched_feed(spark, data_dir)
    return reliable_checkpoint(feed if with_features else feed.drop(*V_COLUMNS))


def stored_model(spark: SparkSession, data_dir: str, model_id: int = STANDARD_MODEL_ID) -> LinearModel:
    return load_model(read_risk_models(spark, data_dir), model_id)


def stored_config(spark: SparkSession, data_dir: str, config_id: int = STANDARD_CONFIG_ID) -> RuleConfig:
    return load_config(read_risk_configs(spark, data_dir), config_id)


def scored_feed(
    spark: SparkSession,
    data_dir: str,
    model_id: int = STANDARD_MODEL_ID,
    config_id: int = STANDARD_CONFIG_ID,
    keep_features: bool = False,
) -> DataFrame:
    """Clean rows with rule scores, model probability, final score and label.

    The V features serve only the probability and are dropped, unless ``keep_features``.  What is left of each row is written
    once to the checkpoint folder; the rows and the customers' row counts are both
    read from there, so the feed is scanned and cleaned once.
    """
    model = stored_model(spark, data_dir, model_id)
    config = stored_config(spark, data_dir, config_id)
    rows = score_each_row(enriched_feed(spark, data_dir), model, config)
    if not keep_features:
        rows = rows.drop(*V_COLUMNS)
    return blend_scores(reliable_checkpoint(rows), config)


def scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored feed written once, for reports that read it several times."""
    return reliable_checkpoint(scored_feed(spark, data_dir))
