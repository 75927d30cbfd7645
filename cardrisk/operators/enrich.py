"""Enrichment projections: wall-clock time and synthetic merchant and customer ids.

All are narrow projections (no shuffle) that Catalyst folds into the scan's
codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.config import ID_SEED, SYNTHETIC_CUSTOMERS, SYNTHETIC_MERCHANTS
from cardrisk.functions.expressions import synthetic_id, transaction_time


def derive_transaction_time(df: DataFrame, time_col: str = "Time") -> DataFrame:
    """Add ``transaction_time``: the base instant plus ``Time`` seconds, zone-free."""
    return df.withColumn("transaction_time", transaction_time(time_col))


def merchant_id_for(key: Column | str, seed: int = ID_SEED, merchants: int = SYNTHETIC_MERCHANTS) -> Column:
    """Synthetic merchant id ``MRC_nnn``, uniform over ``merchants`` ids."""
    return synthetic_id(key, "merchant", merchants, "MRC_", 3, seed)


def customer_id_for(key: Column | str, seed: int = ID_SEED, customers: int = SYNTHETIC_CUSTOMERS) -> Column:
    """Synthetic customer id ``CUST_nnnn``, uniform over ``customers`` ids, independent of the merchant."""
    return synthetic_id(key, "customer", customers, "CUST_", 4, seed)


def assign_synthetic_ids(
    df: DataFrame,
    key: Column | str = "txn_id",
    seed: int = ID_SEED,
    merchants: int = SYNTHETIC_MERCHANTS,
    customers: int = SYNTHETIC_CUSTOMERS,
) -> DataFrame:
    """Give each row a reproducible merchant and customer drawn from its key.

    The ids depend only on the key, so re-deliveries get the same ids and
    neither partitioning nor row order changes them.  Supplied ids are
    replaced.
    """
    return df.withColumns(
        {
            "merchant_id": merchant_id_for(key, seed, merchants),
            "customer_id": customer_id_for(key, seed, customers),
        }
    )


def enrich_transactions(df: DataFrame) -> DataFrame:
    """Add ``transaction_time`` to clean rows, keeping the ids the feed supplies.

    Feeds without ids take them from :func:`assign_synthetic_ids` first.
    """
    return derive_transaction_time(df)
