"""Batch report queries over the scored feed (stored model 1, standard config 1).

Every function takes ``(spark, data_dir)`` and returns a lazy ``DataFrame``.
Scores are computed over the whole feed before any report scopes or filters
rows, so velocity counts and the model always see every merchant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.config import DEFAULT_THRESHOLD, V_COLUMNS
from cardrisk.operators import cube, insights, metrics
from cardrisk.operators.model import with_reasons
from cardrisk.operators.scoring import blend_scores, score_each_row
from cardrisk.plans.common import clean_feed, enriched_feed, scored_feed, scored_table, stored_config, stored_model
from cardrisk.session import reliable_checkpoint

DEFAULT_SELECTION = ("MRC_007", "MRC_042", "MRC_311")


def kpi_snapshot(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Volume, mean score, true fraud rate and high-risk count."""
    return metrics.kpi_snapshot(scored_feed(spark, data_dir), threshold)


def merchant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants ranked by mean score, riskiest first."""
    return metrics.merchant_ranking(scored_feed(spark, data_dir))


def daily_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean score, frauds and volume."""
    return metrics.daily_risk_trend(scored_feed(spark, data_dir))


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distribution in 60 bins."""
    return metrics.risk_histogram(scored_feed(spark, data_dir))


def distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants present in the scored feed."""
    return metrics.distinct_merchants(scored_feed(spark, data_dir))


def filter_merchants(
    spark: SparkSession, data_dir: str, merchants: Sequence[str] = DEFAULT_SELECTION
) -> DataFrame:
    """Scored rows of the selected merchants."""
    scoped = metrics.filter_merchants(scored_feed(spark, data_dir), merchants)
    return scoped.select(*metrics.REVIEW_COLUMNS)


def high_risk_transactions(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """All flagged rows, ranked riskiest first."""
    return metrics.high_risk_transactions(scored_feed(spark, data_dir), threshold)


def top_high_risk(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The 200 riskiest flagged rows with the flagged total."""
    return metrics.top_high_risk(scored_table(spark, data_dir), threshold)


def all_metrics(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Total, per-merchant and per-day figures in one pass."""
    return metrics.all_metrics(scored_table(spark, data_dir), threshold)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and frauds flagged at each slider threshold."""
    return metrics.threshold_sweep(scored_feed(spark, data_dir))


def hourly_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, fraud and mean score by hour of day."""
    return metrics.hourly_risk_profile(scored_feed(spark, data_dir))


def amount_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, fraud and mean score per amount tier."""
    return metrics.amount_tier_summary(scored_feed(spark, data_dir))


def merchant_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and frauds per merchant."""
    return metrics.merchant_label_mix(scored_feed(spark, data_dir))


def customer_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer risk summary for investigators."""
    return metrics.customer_risk_summary(scored_feed(spark, data_dir))


def merchant_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily risk and fraud per merchant."""
    return metrics.merchant_daily_trend(scored_feed(spark, data_dir))


def risk_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four findings about the scored feed."""
    return insights.risk_insights(scored_table(spark, data_dir))


def insight_top_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The riskiest-merchant finding."""
    return insights.insight_top_merchant(scored_table(spark, data_dir))


def insight_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk-trend finding."""
    return insights.insight_risk_trend(scored_table(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the final score."""
    return metrics.approx_score_quantiles(scored_feed(spark, data_dir))


def approx_distinct_customers_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per merchant."""
    return metrics.approx_distinct_customers_by_merchant(scored_feed(spark, data_dir))


def approx_amount_quantiles_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of Amount per merchant, over clean rows."""
    return metrics.approx_amount_quantiles_by_merchant(clean_feed(spark, data_dir))


def flag_reasons(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """For each flagged transaction, the features that raise its fraud probability most, for its reviewer."""
    model, config = stored_model(spark, data_dir), stored_config(spark, data_dir)
    rows = with_reasons(score_each_row(enriched_feed(spark, data_dir), model, config), model).drop(*V_COLUMNS)
    flagged = blend_scores(reliable_checkpoint(rows), config).where(F.col("final_risk_score") >= threshold)
    reasons = flagged.select("txn_id", "received_at", F.posexplode("reasons").alias("place", "reason"))
    return reasons.select("txn_id", "received_at", (F.col("place") + 1).alias("rank"), "reason.*")


def risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and sums per merchant, date, histogram bin and threshold step, from which other reports add up."""
    return cube.risk_cube(scored_feed(spark, data_dir))
