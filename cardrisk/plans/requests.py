"""Batch reports per analyst request, over the scored feed (stored model 1, standard config 1).

Every function takes ``(spark, data_dir)``.  Scores are computed once over
the whole feed; each request only selects and sums per-merchant partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import scopes
from cardrisk.plans.common import scored_table
from cardrisk.sources.tables import read_report_requests


def scoped_kpis_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs per request scope and threshold."""
    return scopes.scope_kpis(scored_table(spark, data_dir), read_report_requests(spark, data_dir))


def merchant_ranking_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant ranking within each request's scope."""
    return scopes.merchant_ranking_by_request(scored_table(spark, data_dir), read_report_requests(spark, data_dir))


def daily_risk_trend_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily risk trend within each request's scope."""
    return scopes.scope_daily(scored_table(spark, data_dir), read_report_requests(spark, data_dir))


def risk_histogram_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score histogram per request scope."""
    return scopes.risk_histogram_by_request(scored_table(spark, data_dir), read_report_requests(spark, data_dir))


def top_high_risk_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review queue per request: top flagged rows of its scope with the flagged total."""
    return scopes.top_high_risk_by_request(scored_table(spark, data_dir), read_report_requests(spark, data_dir))


def insights_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four findings per request scope."""
    return scopes.insights_by_request(scored_table(spark, data_dir), read_report_requests(spark, data_dir))


def scoped_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs, findings, histogram, trend, ranking and review queue of every request in one long table."""
    return scopes.scoped_report(scored_table(spark, data_dir), read_report_requests(spark, data_dir))
