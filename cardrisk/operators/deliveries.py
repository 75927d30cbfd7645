"""Re-deliveries of transactions: the latest state per transaction and what changed.

A transaction may be delivered several times; a later delivery corrects an
earlier one.  Both operators are one hash aggregate keyed by ``txn_id`` whose
partial step keeps one candidate row per key and task, so a transaction
delivered many times never gathers its copies in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_transactions(feed: DataFrame, key: str = "txn_id", version: str = "received_at") -> DataFrame:
    """One row per ``key``: the delivery with the greatest ``version``, all columns as delivered.

    ``max`` over a struct led by the version picks the latest delivery; equal
    versions of one key are identical deliveries, so ties do not matter.  The
    result is the same for any order or batching of the feed, and merging it
    into itself changes nothing.
    """
    others = [c for c in feed.columns if c not in (key, version)]
    latest = feed.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_latest"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in feed.columns])


def delivery_corrections(feed: DataFrame, key: str = "txn_id", version: str = "received_at") -> DataFrame:
    """Transactions delivered at two or more distinct times, and whether Class or Amount changed.

    First and last deliveries are compared null-safely (null equals null,
    NaN equals NaN).
    """
    per_key = feed.groupBy(key).agg(
        F.countDistinct(version).cast("long").alias("deliveries"),
        F.min(F.struct(version, "Class", "Amount")).alias("_first"),
        F.max(F.struct(version, "Class", "Amount")).alias("_last"),
    )
    return per_key.where(F.col("deliveries") >= 2).select(
        key,
        "deliveries",
        F.col(f"_first.{version}").alias("first_received"),
        F.col(f"_last.{version}").alias("last_received"),
        (~F.col("_first.Class").eqNullSafe(F.col("_last.Class"))).alias("class_changed"),
        (~F.col("_first.Amount").eqNullSafe(F.col("_last.Amount"))).alias("amount_changed"),
    )
