"""Readers for the project's Parquet tables.

Every reader takes the folder that holds the tables; nothing here names a
particular location.  Column selection and filters applied later are pushed
into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRANSACTIONS = "card_txns"
FEED_LINES = "feed_lines"
REPORT_REQUESTS = "report_requests"
RISK_MODELS = "risk_models"
RISK_CONFIGS = "risk_configs"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction feed as delivered: one row per delivery."""
    return read_table(spark, data_dir, TRANSACTIONS)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines of landed partner files."""
    return read_table(spark, data_dir, FEED_LINES)


def read_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysts' scoped report requests."""
    return read_table(spark, data_dir, REPORT_REQUESTS)


def read_risk_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored logistic fraud models."""
    return read_table(spark, data_dir, RISK_MODELS)


def read_risk_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rule and blend settings."""
    return read_table(spark, data_dir, RISK_CONFIGS)
