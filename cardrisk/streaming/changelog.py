"""Keyed streaming state kept in Spark's state store, published as a change log.

A streaming aggregation in ``update`` mode keeps one state row per key in
the state store (checkpointed, so a restart resumes without loss or double
counting) and emits, per micro-batch, the keys whose state changed.  Each
micro-batch's changes are written under ``_batch=<id>`` with overwrite
semantics, so a batch replayed after a failure replaces its own output and
never duplicates it.  The current table is the newest change of every key.

No watermark is set: late rows are never dropped, and the state holds one
row per key, like the table it maintains.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "_batch"
# State in RocksDB may outgrow an executor's memory.
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def publish_changes(
    aggregated: DataFrame,
    log_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that writes each micro-batch's changed state rows to ``log_dir``."""

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        target = os.path.join(log_dir, f"{BATCH}={batch_id}")
        changes.write.mode("overwrite").parquet(target)

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf = aggregated.sparkSession.conf
    before = conf.get(PROVIDER)
    conf.set(PROVIDER, ROCKS_DB)  # a query keeps the settings it is started with
    try:
        return writer.start()
    finally:
        conf.set(PROVIDER, before)


def current_state(spark: SparkSession, log_dir: str, key_cols: Sequence[str]) -> DataFrame:
    """The newest change of every key in the log (one row per key)."""
    log = spark.read.parquet(log_dir)
    others = [c for c in log.columns if c not in (*key_cols, BATCH)]
    newest = log.groupBy(*key_cols).agg(F.max(F.struct(F.col(BATCH), *[F.col(c) for c in others])).alias("_n"))
    return newest.select(*key_cols, *[F.col(f"_n.{c}").alias(c) for c in others])
