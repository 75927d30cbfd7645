"""Batch queries over the transaction feed: cleaning, enrichment, rules and scoring.

Every function takes ``(spark, data_dir)``, reads the tables under
``data_dir`` and returns a lazy ``DataFrame`` with the documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.config import MAX_INLINE_VARIANTS
from cardrisk.operators import enrich, quality, rules
from cardrisk.operators.metrics import customer_velocity_profile as velocity_profile
from cardrisk.operators.model import load_models
from cardrisk.operators.rules import STANDARD, load_configs
from cardrisk.operators.scoring import scored_variants
from cardrisk.plans.common import clean_feed, enriched_feed, scored_feed, stored_feed, stored_model
from cardrisk.sources.tables import read_risk_configs, read_risk_models, read_transactions

KEYS = ("txn_id", "received_at")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed after the four cleaning steps, Class as an integer."""
    return clean_feed(spark, data_dir)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries without a null or NaN in any column."""
    return quality.drop_null_rows(read_transactions(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delivery per set equal on all columns but txn_id, carrying the smallest txn_id."""
    return quality.drop_duplicate_rows(read_transactions(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, removed and out of each cleaning step."""
    return quality.cleaning_audit(read_transactions(spark, data_dir)).orderBy("position")


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected delivery with the step that rejected it."""
    return quality.quarantine_rejected_rows(read_transactions(spark, data_dir))


def assign_synthetic_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible synthetic merchant and customer ids for clean rows."""
    return enrich.assign_synthetic_ids(clean_feed(spark, data_dir)).select(*KEYS, "merchant_id", "customer_id")


def derive_transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock transaction time of clean rows."""
    return enrich.derive_transaction_time(clean_feed(spark, data_dir)).select(*KEYS, "Time", "transaction_time")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with their transaction time and the supplied ids."""
    return enriched_feed(spark, data_dir)


def rule_amount_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount-tier score of each clean row."""
    return rules.rule_amount_tier(enriched_feed(spark, data_dir)).select(*KEYS, "Amount", "amount_score")


def rule_customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per customer over the whole clean feed and the velocity score."""
    scored = rules.rule_customer_velocity(stored_feed(spark, data_dir))
    return scored.select(*KEYS, "customer_id", "customer_rows", "velocity_score")


def rule_off_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Off-hours score of each clean row."""
    return rules.rule_off_hours(enriched_feed(spark, data_dir)).select(*KEYS, "transaction_time", "off_hours_score")


def rule_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three rule scores and their clipped sum."""
    scored = rules.apply_rules(stored_feed(spark, data_dir))
    return scored.select(*KEYS, "amount_score", "velocity_score", "off_hours_score", "rule_risk")


def score_transactions(spark: SparkSession, data_dir: str, model_id: int = 1, config_id: int = 1) -> DataFrame:
    """Rule scores, model probability, final score and label under a stored model and config."""
    scored = scored_feed(spark, data_dir, model_id, config_id)
    return scored.select(
        *KEYS, "merchant_id", "customer_id", "transaction_time", "Amount", "Class",
        "amount_score", "velocity_score", "off_hours_score", "rule_risk",
        "ml_probability", "final_risk_score", "risk_label",
    )


def customer_velocity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: activity behind the velocity rule."""
    return velocity_profile(enriched_feed(spark, data_dir), STANDARD.velocity_cutoff)


def rule_config_backtest(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Per stored config: label counts, fraud capture and mean scores over the clean feed.

    All configs are evaluated in one pass over the rows (see
    :func:`cardrisk.operators.scoring.scored_variants`).
    """
    model = stored_model(spark, data_dir, model_id)
    configs = load_configs(read_risk_configs(spark, data_dir))
    feed = stored_feed(spark, data_dir, with_features=True)
    frames = []
    for start in range(0, len(configs), MAX_INLINE_VARIANTS):
        frames.append(scored_variants(feed, [model], configs[start : start + MAX_INLINE_VARIANTS]))
    variants = frames[0]
    for f in frames[1:]:
        variants = variants.unionByName(f)
    label = F.col("risk_label")
    fraud = F.col("Class") == 1
    return variants.groupBy("config_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(label == "HIGH").cast("long").alias("high_rows"),
        F.count_if(label == "MEDIUM").cast("long").alias("medium_rows"),
        F.count_if(label == "LOW").cast("long").alias("low_rows"),
        F.count_if(fraud).cast("long").alias("frauds"),
        F.count_if(fraud & (label == "HIGH")).cast("long").alias("frauds_high"),
        F.avg("rule_risk").alias("avg_rule_risk"),
        F.avg("final_risk_score").alias("avg_final_risk"),
    ).orderBy("config_id")


def model_comparison(spark: SparkSession, data_dir: str, config_id: int = 1) -> DataFrame:
    """Per stored model: mean probability and score, label counts and fraud capture."""
    from cardrisk.plans.common import stored_config

    config = stored_config(spark, data_dir, config_id)
    models = load_models(read_risk_models(spark, data_dir))
    feed = stored_feed(spark, data_dir, with_features=True)
    frames = []
    for start in range(0, len(models), MAX_INLINE_VARIANTS):
        frames.append(scored_variants(feed, models[start : start + MAX_INLINE_VARIANTS], [config]))
    variants = frames[0]
    for f in frames[1:]:
        variants = variants.unionByName(f)
    label = F.col("risk_label")
    fraud = F.col("Class") == 1
    return variants.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg("ml_probability").alias("avg_probability"),
        F.avg("final_risk_score").alias("avg_final_risk"),
        F.count_if(label == "HIGH").cast("long").alias("high_rows"),
        F.count_if(label == "MEDIUM").cast("long").alias("medium_rows"),
        F.count_if(fraud & (label == "HIGH")).cast("long").alias("frauds_high"),
        F.count_if(fraud & (label == "MEDIUM")).cast("long").alias("frauds_medium"),
    ).orderBy("model_id")
