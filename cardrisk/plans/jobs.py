"""End-to-end batch jobs that write tables.

Each job reads the source tables, runs the operators and writes its outputs
with ``mode("overwrite")``, so a rerun -- including one after a stop midway --
replaces the earlier run and leaves the same tables.  Intermediate results
that are read twice are written once to the job's output folder rather than
kept only in executor memory, so a lost executor does not lose them.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.config import DEFAULT_THRESHOLD
from cardrisk.operators.activity_model import compare_models
from cardrisk.operators.cube import risk_cube
from cardrisk.operators.enrich import enrich_transactions
from cardrisk.operators.metrics import all_metrics, high_risk_transactions
from cardrisk.operators.model import coefficients_frame, model_record, train_and_score
from cardrisk.operators.quality import audit_from_groups, clean_from_groups, feed_groups, quarantine_rejected_rows, validate_schema
from cardrisk.operators.scopes import scoped_report
from cardrisk.operators.scoring import score_transactions
from cardrisk.plans.common import clean_feed, scored_feed, scored_table, stored_config, stored_model
from cardrisk.plans.deliveries import current_features
from cardrisk.plans.feeds import clean_landed_rows, landed_groups, score_landed_rows
from cardrisk.plans.ingest import ingested_rows, run_ingest
from cardrisk.session import checkpoint_dir, reliable_checkpoint
from cardrisk.sources.tables import read_report_requests, read_transactions

SCORED_FEED_COLUMNS_EXTRA = ("rule_risk", "ml_probability", "final_risk_score", "risk_label")


def score_card_feed(spark: SparkSession, data_dir: str, model_id: int = 1, config_id: int = 1) -> DataFrame:
    """The scored feed: clean, enrich and score every delivery (lazy form of the job)."""
    feed = validate_schema(read_transactions(spark, data_dir))
    enriched = enrich_transactions(clean_from_groups(feed_groups(feed), feed.columns, ["txn_id"]))
    model = stored_model(spark, data_dir, model_id)
    config = stored_config(spark, data_dir, config_id)
    return score_transactions(reliable_checkpoint(enriched), model, config)


def run_score_card_feed(
    spark: SparkSession, data_dir: str, output_dir: str, model_id: int = 1, config_id: int = 1
) -> dict[str, str]:
    """Write the cleaning audit, the quarantine, the clean table and the scored table under ``output_dir``.

    The payload groups (the shared core of cleaning and its audit) are
    written once and both outputs read them back.
    """
    feed = validate_schema(read_transactions(spark, data_dir))
    paths = {name: os.path.join(output_dir, name) for name in ("groups", "cleaning_audit", "quarantine", "clean", "scored")}
    feed_groups(feed).write.mode("overwrite").parquet(paths["groups"])
    groups = spark.read.parquet(paths["groups"])
    audit_from_groups(groups).coalesce(1).write.mode("overwrite").parquet(paths["cleaning_audit"])
    quarantine_rejected_rows(feed).write.mode("overwrite").parquet(paths["quarantine"])
    enriched = enrich_transactions(clean_from_groups(groups, feed.columns, ["txn_id"]))
    enriched.write.mode("overwrite").parquet(paths["clean"])
    enriched = spark.read.parquet(paths["clean"])
    scored = score_transactions(enriched, stored_model(spark, data_dir, model_id), stored_config(spark, data_dir, config_id))
    scored.write.mode("overwrite").parquet(paths["scored"])
    return paths


def run_scoped_report(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Write the scored table and, from it, the report of every analyst request."""
    paths = {name: os.path.join(output_dir, name) for name in ("scored", "report")}
    scored_feed(spark, data_dir).write.mode("overwrite").parquet(paths["scored"])
    report = scoped_report(spark.read.parquet(paths["scored"]), read_report_requests(spark, data_dir))
    report.write.mode("overwrite").parquet(paths["report"])
    return paths


def run_risk_cube(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Write the summary table that the ``cube_`` reports of :mod:`cardrisk.operators.cube` answer from."""
    path = os.path.join(output_dir, "risk_cube")
    risk_cube(scored_feed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return {"risk_cube": path}


def run_train_and_score(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Train on the clean feed and keep the ``model`` record with its scaler, its ``coefficients`` and the ``scores`` together."""
    paths = {name: os.path.join(output_dir, name) for name in ("model", "coefficients", "scores")}
    model, scores = train_and_score(clean_feed(spark, data_dir))
    model_record(spark, model).write.mode("overwrite").parquet(paths["model"])
    coefficients_frame(spark, model).write.mode("overwrite").parquet(paths["coefficients"])
    scores.write.mode("overwrite").parquet(paths["scores"])
    return paths


def run_train_with_activity(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Measure on the last seven days whether recent customer activity improves the fraud model; returns a row per model.

    Writes the better model's coefficients and scaler as one row under ``output_dir/model``, if there
    are frauds and legitimate transactions in both parts of the feed.
    """
    report, better = compare_models(current_features(spark, data_dir))
    if better:
        better.record(spark).write.mode("overwrite").parquet(os.path.join(output_dir, "model"))
    return report


def train_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison of both models; the better one is stored in a new folder beside the checkpoints."""
    return run_train_with_activity(spark, data_dir, f"{checkpoint_dir(spark)}/activity-model-{uuid4()}")


def run_all_metrics(spark: SparkSession, data_dir: str, output_dir: str, threshold: float = DEFAULT_THRESHOLD) -> dict[str, str]:
    """Write all metrics and, beside them, the ``flagged`` rows at or above the same threshold."""
    paths = {name: os.path.join(output_dir, name) for name in ("metrics", "flagged")}
    scored = scored_table(spark, data_dir)
    all_metrics(scored, threshold).write.mode("overwrite").parquet(paths["metrics"])
    high_risk_transactions(scored, threshold).write.mode("overwrite").parquet(paths["flagged"])
    return paths


def run_score_landed_files(spark: SparkSession, data_dir: str, output_dir: str, config_id: int = 1) -> dict[str, str]:
    """Landed CSV files to a scored table: parse, quarantine invalid files, clean, train, score.

    Writes ``ingest`` (parsed rows and the ledger of files), ``invalid_files``, ``cleaning_audit``,
    ``model``, ``coefficients`` and ``scored`` under ``output_dir``.  A rerun parses only
    files that no earlier run has finished, and scores the rows of all.  Fails when the
    clean rows hold only one class.
    """
    names = ("ingest", "invalid_files", "cleaning_audit", "model", "coefficients", "scored")
    paths = {name: os.path.join(output_dir, name) for name in names}
    files = run_ingest(spark, data_dir, paths["ingest"])
    files.where(F.size("missing_columns") > 0).drop("batch").write.mode("overwrite").parquet(paths["invalid_files"])
    parsed = ingested_rows(spark, paths["ingest"])
    clean = clean_landed_rows(parsed)
    audit = audit_from_groups(landed_groups(parsed))
    audit.coalesce(1).write.mode("overwrite").parquet(paths["cleaning_audit"])
    model, scored = score_landed_rows(clean, stored_config(spark, data_dir, config_id))
    model_record(spark, model).write.mode("overwrite").parquet(paths["model"])
    coefficients_frame(spark, model).write.mode("overwrite").parquet(paths["coefficients"])
    scored.write.mode("overwrite").parquet(paths["scored"])
    return paths
