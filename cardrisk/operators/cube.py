"""A small summary table of the scored feed whose rows add up to every report.

One row per merchant, date, histogram bin and threshold step.  The number of such
cells does not grow with the feed, so KPIs, trends, rankings and histograms for any
choice of merchants and any of the thresholds cost a scan of a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.config import DEFAULT_THRESHOLD
from cardrisk.functions.expressions import round_half_even, safe_ratio
from cardrisk.operators.metrics import (
    EXACT_AMOUNT, SCORE, bin_edges, filter_merchants, histogram_bin, is_fraud, rank_merchants, sweep_thresholds, transaction_date,
)

CELL = ("merchant_id", "date", "bin", "step")


def summarise(scored: DataFrame, step: Column) -> DataFrame:
    """Counts and sums of ``scored`` for each merchant, date, bin and ``step``; rows without a score have neither bin nor step."""
    has_score = F.col(SCORE).isNotNull() & ~F.isnan(SCORE)
    celled = scored.select(
        "merchant_id",
        transaction_date().alias("date"),
        F.when(has_score, histogram_bin()).alias("bin"),
        F.when(has_score, step).cast("int").alias("step"),
        F.when(has_score, F.col(SCORE)).alias(SCORE),
        "Amount",
        "Class",
    )
    return celled.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(is_fraud()).alias("fraud_count"),
        F.sum(SCORE).alias("score_sum"),
        F.sum("Amount").alias("amount_sum"),
        F.sum(F.col("Amount").cast(EXACT_AMOUNT)).cast(EXACT_AMOUNT).alias("amount_exact"),
        F.coalesce(F.sum(F.when(is_fraud(), F.col("Amount"))), F.lit(0.0)).alias("fraud_amount"),
    )


def scored_count() -> Column:
    """Rows with a score among the cells of a group."""
    return F.coalesce(F.sum(F.when(F.col("bin").isNotNull(), F.col("transaction_count"))), F.lit(0)).cast("long")


def merchant_figures(cells: DataFrame) -> DataFrame:
    """The unrounded figures of each merchant, as :func:`cardrisk.operators.metrics.merchant_figures` has them."""
    return cells.groupBy("merchant_id").agg(
        scored_count().alias("total_transactions"),
        F.try_divide(F.sum("score_sum"), scored_count()).alias("avg_risk_raw"),
        F.sum("fraud_count").alias("fraud_count"),
        F.try_divide(F.sum("amount_exact").cast("decimal(30, 10)"), F.sum("transaction_count").cast("decimal(12, 0)")).alias("avg_amount_exact"),
    )


def risk_cube(scored: DataFrame) -> DataFrame:
    """The summary with a step for each threshold of the slider: how many of them above 0 a score reaches."""
    reached = [F.when(F.col(SCORE) >= F.lit(t), 1).otherwise(0) for t in sweep_thresholds()[1:]]
    return summarise(scored, sum(reached[1:], reached[0])).drop("amount_exact")


def cube_kpis(cube: DataFrame, merchants: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Volume, mean score, fraud rate and high-risk count of the chosen merchants; an empty choice means all.

    ``threshold`` must be one of the slider's.
    """
    steps = sweep_thresholds()
    if threshold not in steps:
        raise ValueError(f"the table answers for the thresholds {steps}, not for {threshold}")
    flagged = F.when(F.col("step") >= steps.index(threshold), F.col("transaction_count"))
    return filter_merchants(cube, merchants).agg(
        F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("long").alias("total_transactions"),
        F.try_divide(F.sum("score_sum"), scored_count()).alias("avg_risk"),
        safe_ratio(F.sum("fraud_count"), F.sum("transaction_count")).alias("fraud_rate"),
        F.coalesce(F.sum(flagged), F.lit(0)).cast("long").alias("high_risk_count"),
    )


def cube_daily_trend(cube: DataFrame, merchants: Sequence[str] = ()) -> DataFrame:
    """Daily mean score, frauds and volume of the chosen merchants."""
    daily = filter_merchants(cube, merchants).groupBy("date").agg(
        round_half_even(F.try_divide(F.sum("score_sum"), scored_count()), 4).alias("avg_risk"),
        F.sum("fraud_count").alias("fraud_count"),
        scored_count().alias("transaction_count"),
    )
    return daily.orderBy("date")


def cube_merchant_ranking(cube: DataFrame, merchants: Sequence[str] = ()) -> DataFrame:
    """The merchant ranking among the chosen merchants."""
    exact = F.round("amount_sum", 2).cast(EXACT_AMOUNT)  # amounts are whole cents, and so are their sums
    return rank_merchants(merchant_figures(filter_merchants(cube, merchants).withColumn("amount_exact", exact))).orderBy("rank")


def cube_histogram(cube: DataFrame, merchants: Sequence[str] = ()) -> DataFrame:
    """The score distribution of the chosen merchants; empty bins count 0."""
    counts = filter_merchants(cube, merchants).where("bin is not null").groupBy("bin").agg(F.sum("transaction_count").alias("n"))
    joined = bin_edges(cube.sparkSession).join(counts, "bin", "left")
    return joined.select("bin", "bin_lower", "bin_upper", F.coalesce("n", F.lit(0)).cast("long").alias("transaction_count")).orderBy("bin")
