"""Batch queries over landed CSV feed files, and the file-to-scored-table job.

Every function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators.enrich import assign_synthetic_ids, derive_transaction_time
from cardrisk.operators.model import fit_fraud_model, probability
from cardrisk.operators.quality import clean_from_groups, feed_groups
from cardrisk.operators.scoring import hybrid_score, risk_label
from cardrisk.operators.rules import amount_score, off_hours_score, rule_risk, velocity_score, with_customer_rows
from cardrisk.plans.common import stored_config
from cardrisk.session import reliable_checkpoint
from cardrisk.sources import feed_files
from cardrisk.sources.tables import read_feed_lines

FILE_KEYS = ("file_name", "line_no")
SCORED_FILE_COLUMNS = (
    "file_name", "line_no", "Time", "Amount", "Class", "merchant_id", "customer_id", "transaction_time",
    "rule_risk", "ml_probability", "final_risk_score", "risk_label",
)


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every valid landed file."""
    return feed_files.ingest_feed_files(read_feed_lines(spark, data_dir))


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file and required column: is it in the header."""
    return feed_files.feed_schema_report(read_feed_lines(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, validity, missing columns, parsed rows, nulls and repeats."""
    return feed_files.feed_file_audit(read_feed_lines(spark, data_dir))


def landed_groups(parsed: DataFrame) -> DataFrame:
    """Parsed file rows grouped by content, from which both the clean rows and their audit follow.

    A file's note takes part in the null test only when its header has a
    note column; the smallest (file_name, line_no) of each duplicate set stays.
    """
    rows = parsed.drop("_valid").withColumn("_null", feed_files.lacks_value())
    return feed_groups(rows, FILE_KEYS, null_flag="_null")


def clean_landed_rows(parsed: DataFrame) -> DataFrame:
    """Clean parsed file rows: nulls, duplicates (all columns but file and line), amounts, labels."""
    columns = parsed.drop("_valid").columns
    return clean_from_groups(landed_groups(parsed), columns, FILE_KEYS).drop(feed_files.HAS_NOTE)


def score_landed_rows(clean: DataFrame, config) -> tuple[object, DataFrame]:
    """Enrich clean file rows, fit the balanced model on them, and score them; the rows are cleaned once and stored."""
    clean = reliable_checkpoint(clean)
    line_key = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    enriched = assign_synthetic_ids(derive_transaction_time(clean), key=line_key)
    model = fit_fraud_model(clean)
    with_counts = with_customer_rows(enriched)
    prob = probability(model)
    rr = rule_risk(amount_score(config), velocity_score(config), off_hours_score(config))
    scored = with_counts.select(
        *[c for c in enriched.columns], rr.alias("rule_risk"), prob.alias("ml_probability")
    )
    final = hybrid_score("rule_risk", "ml_probability", config)
    scored = scored.withColumn("final_risk_score", final).withColumn("risk_label", risk_label("final_risk_score", config))
    return model, scored.select(*SCORED_FILE_COLUMNS)


def score_landed_files(spark: SparkSession, data_dir: str, config_id: int = 1) -> DataFrame:
    """Landed files to a scored table, training the balanced model on the rows it scores."""
    # Parsed rows are materialised once (as the ingest job writes them), which
    # keeps the plan of cleaning, training and scoring small.
    parsed = reliable_checkpoint(feed_files.parse_feed_lines(read_feed_lines(spark, data_dir)))
    clean = clean_landed_rows(parsed)
    _, scored = score_landed_rows(clean, stored_config(spark, data_dir, config_id))
    return scored
