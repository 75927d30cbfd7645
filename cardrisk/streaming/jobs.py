"""Streaming jobs over the live transaction feed and landed feed files.

Transactions arrive as files of deliveries in arrival order; feed files as
files of their raw lines.  Each job runs a checkpointed Structured Streaming
query and exposes the current result as a ``DataFrame``:

* the latest delivery per ``txn_id`` (an upsert kept in the state store);
* the cleaning groups (rows grouped by payload, as in batch cleaning), from
  which the running audit follows;
* reports over the scored feed that :mod:`cardrisk.streaming.scoring` keeps (daily trend,
  hourly windows, ranking, alerts), with late rows on their own event dates;
* parsed rows of valid feed files, appended exactly once per file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardrisk.operators.metrics import SCORE, daily_risk_trend, merchant_ranking
from cardrisk.operators.quality import _COPIES, _KEEP, _NULL_FLAG, _PAYLOAD, audit_from_groups, row_has_null
from cardrisk.sources import feed_files
from cardrisk.streaming.changelog import current_state, publish_changes

def read_arrivals(spark: SparkSession, arrivals_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of ``arrivals_dir`` in arrival order, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals_dir)


def run_upsert_stream(stream: DataFrame, out_dir: str, key: str = "txn_id", version: str = "received_at") -> None:
    """Keep the latest delivery per key; a delivery older than the stored one never wins."""
    others = [c for c in stream.columns if c not in (key, version)]
    aggregated = stream.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_latest"))
    query = publish_changes(aggregated, os.path.join(out_dir, "upsert_log"), os.path.join(out_dir, "upsert_ckpt"))
    query.awaitTermination()


def current_upserts(spark: SparkSession, out_dir: str, columns: list[str], key: str = "txn_id") -> DataFrame:
    """The upserted table: one row per key, all columns as delivered."""
    state = current_state(spark, os.path.join(out_dir, "upsert_log"), [key])
    return state.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in columns])


def run_cleaning_stream(stream: DataFrame, out_dir: str, key: str = "txn_id") -> None:
    """Maintain the cleaning groups: payload, null flag, smallest key and copy count.

    A copy arriving later with a smaller key replaces the kept key; copies
    are counted whatever their arrival order.
    """
    payload = [c for c in stream.columns if c != key]
    flag = row_has_null(stream)
    masked = F.when(flag, F.lit(None).cast(StructType([stream.schema[c] for c in payload]))).otherwise(
        F.struct(*[F.col(c) for c in payload])
    )
    grouped = stream.select(masked.alias(_PAYLOAD), flag.alias(_NULL_FLAG), F.struct(key).alias(_KEEP)).groupBy(
        _PAYLOAD, _NULL_FLAG
    ).agg(F.min(_KEEP).alias(_KEEP), F.count(F.lit(1)).alias(_COPIES))
    query = publish_changes(grouped, os.path.join(out_dir, "groups_log"), os.path.join(out_dir, "groups_ckpt"))
    query.awaitTermination()


def current_groups(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current cleaning groups (one row per payload group)."""
    return current_state(spark, os.path.join(out_dir, "groups_log"), [_PAYLOAD, _NULL_FLAG])


def running_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows in, removed and out of each cleaning step over everything arrived so far."""
    return audit_from_groups(current_groups(spark, out_dir)).orderBy("position")


def high_risk_alerts(scored: DataFrame, threshold: float = 0.70) -> DataFrame:
    """One alert per delivery whose current score reaches ``threshold``, with that score."""
    return scored.where(F.col(SCORE) >= F.lit(threshold)).select(
        "txn_id", "received_at", "merchant_id", "customer_id", SCORE, "risk_label"
    )


def hourly_windows(scored: DataFrame) -> DataFrame:
    """Tumbling event-time hours of ``transaction_time`` with volume, fraud, HIGH rows, mean score, amount."""
    w = F.window(F.col("transaction_time"), "1 hour")
    agg = scored.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.coalesce(F.sum("Class"), F.lit(0)).cast("long").alias("fraud_count"),
        F.count_if(F.col("risk_label") == "HIGH").cast("long").alias("high_rows"),
        F.avg(SCORE).alias("avg_risk"),
        F.sum("Amount").alias("total_amount"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "transaction_count",
        "fraud_count",
        "high_rows",
        "avg_risk",
        "total_amount",
    ).orderBy("window_start")


def streamed_daily_trend(scored: DataFrame) -> DataFrame:
    return daily_risk_trend(scored)


def streamed_merchant_ranking(scored: DataFrame) -> DataFrame:
    return merchant_ranking(scored)


def run_feed_file_stream(stream: DataFrame, out_dir: str) -> None:
    """Parse landed files as they arrive; valid files' rows are appended, invalid files quarantined.

    Each micro-batch holds whole files, and its output goes under its own
    batch folder with overwrite semantics, so a replayed batch never adds
    rows twice and the checkpoint never skips one.
    """

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        rows = feed_files.ingest_feed_files(lines)
        rows.write.mode("overwrite").parquet(os.path.join(out_dir, "parsed", f"_batch={batch_id}"))
        bad = feed_files.invalid_feed_files(lines)
        bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"_batch={batch_id}"))

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(out_dir, "feed_ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows appended by :func:`run_feed_file_stream` so far."""
    return spark.read.parquet(os.path.join(out_dir, "parsed")).drop("_batch")
