"""Batch queries over re-deliveries: the current state of each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.config import V_COLUMNS, LinearModel, RuleConfig
from cardrisk.operators import activity, deliveries
from cardrisk.operators.enrich import enrich_transactions
from cardrisk.operators.quality import clean_transactions
from cardrisk.operators.scoring import blend_scores, score_each_row
from cardrisk.plans.common import stored_config, stored_model
from cardrisk.session import reliable_checkpoint
from cardrisk.sources.tables import read_transactions

CURRENT_COLUMNS = (
    "txn_id", "received_at", "merchant_id", "customer_id", "transaction_time", "Amount", "Class",
    "rule_risk", "ml_probability", "final_risk_score", "risk_label",
)


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery of every transaction."""
    return deliveries.upsert_transactions(read_transactions(spark, data_dir))


def delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once and what the last delivery changed."""
    return deliveries.delivery_corrections(read_transactions(spark, data_dir))


def current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery of every transaction, cleaned, with the model's features and its customer's recent activity, written once."""
    latest = reliable_checkpoint(deliveries.upsert_transactions(read_transactions(spark, data_dir)))
    current = reliable_checkpoint(enrich_transactions(clean_transactions(latest)))
    recent = activity.recent_customer_activity(current).withColumn("new_merchant", F.col("new_merchant").cast("int"))
    rows = current.select("txn_id", "transaction_time", *V_COLUMNS, "Amount", F.col("Class").cast("int").alias("Class"))
    return reliable_checkpoint(rows.join(recent.drop("customer_id", "merchant_id", "transaction_time"), "txn_id"))


def current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery of every transaction, cleaned, with its transaction time, written once without the model's features."""
    latest = reliable_checkpoint(deliveries.upsert_transactions(read_transactions(spark, data_dir)))
    return reliable_checkpoint(enrich_transactions(clean_transactions(latest)).drop(*V_COLUMNS))


def recent_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its customer's activity in the hour, day and week before it."""
    return activity.recent_customer_activity(current_feed(spark, data_dir))


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose customers suffer fraud elsewhere afterwards, compared with all merchants."""
    return activity.compromised_merchants(current_feed(spark, data_dir))


def score_current(latest: DataFrame, model: LinearModel, config: RuleConfig) -> DataFrame:
    """Clean, enrich and score a table of current transactions; velocity counts run over its rows only.

    A row's own scores are computed first and written to the checkpoint folder without
    the model's features, so ``latest`` is read once.  Pass a written or checkpointed
    table: planned together with the merge, the null tests take Catalyst very long.
    """
    rows = score_each_row(enrich_transactions(clean_transactions(latest)), model, config)
    return blend_scores(reliable_checkpoint(rows.drop(*V_COLUMNS)), config).select(*CURRENT_COLUMNS)


def score_latest_deliveries(spark: SparkSession, data_dir: str, model_id: int = 1, config_id: int = 1) -> DataFrame:
    """Current scored state: latest delivery per transaction, cleaned, enriched and scored.

    Label corrections show in every report built on the result.
    """
    # The merged rows are materialised before cleaning, which keeps the plan small.
    latest = reliable_checkpoint(deliveries.upsert_transactions(read_transactions(spark, data_dir)))
    return score_current(latest, stored_model(spark, data_dir, model_id), stored_config(spark, data_dir, config_id))
