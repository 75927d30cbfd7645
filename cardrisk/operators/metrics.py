"""Report metrics over scored rows: KPIs, rankings, trends, distributions, review queues.

Every metric is a hash aggregate with a partial (map-side) step, so the
shuffle carries one row per group and task however skewed the groups are.
Sorted outputs sort aggregated rows, never transaction rows, except the
flagged-row ranking, which uses the distributed rank of
:mod:`cardrisk.functions.ranking`, and the review queue, a distributed top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.config import DEFAULT_THRESHOLD, HISTOGRAM_BINS, REVIEW_QUEUE_SIZE, THRESHOLD_STEP
from cardrisk.functions.expressions import round_half_even, safe_ratio
from cardrisk.functions.ranking import global_rank

SCORE = "final_risk_score"

# Amounts are whole cents, so their mean is summed exactly as a decimal; a
# double sum can land a cent mean such as 81.385 on either side of the tie.
EXACT_AMOUNT = "decimal(38,10)"

REVIEW_COLUMNS = (
    "txn_id", "received_at", "transaction_time", "merchant_id", "customer_id", "Amount",
    "rule_risk", "ml_probability", "final_risk_score", "risk_label", "Class",
)


def transaction_date(ts: Column | str = "transaction_time") -> Column:
    """Calendar date of a zone-free timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(t)


def is_fraud() -> Column:
    return F.col("Class") == 1


def kpi_sums(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row of sums behind the KPIs; those of two tables add up to those of both."""
    label = F.col("Class").cast("double")
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count(SCORE).cast("long").alias("score_count"),
        F.coalesce(F.sum(SCORE), F.lit(0.0)).alias("score_sum"),
        F.count(label).cast("long").alias("label_count"),
        F.coalesce(F.sum(label), F.lit(0.0)).alias("fraud_sum"),
        F.count_if(F.col(SCORE) >= F.lit(float(threshold))).cast("long").alias("high_risk_count"),
    )


def kpis_from_sums() -> list[Column]:
    """The columns of :func:`kpi_snapshot`, computed from a row of :func:`kpi_sums`."""
    return [
        F.col("row_count").alias("total_transactions"),
        safe_ratio("score_sum", "score_count").alias("avg_risk"),
        safe_ratio("fraud_sum", "label_count").alias("fraud_rate"),
        F.col("high_risk_count"),
    ]


def kpi_snapshot(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: total rows, mean score, true fraud rate and rows at or above ``threshold``."""
    return kpi_sums(scored, threshold).select(*kpis_from_sums())


def merchant_figures(scored: DataFrame) -> DataFrame:
    """Unrounded per-merchant figures behind the ranking."""
    return scored.groupBy("merchant_id").agg(
        F.count(SCORE).cast("long").alias("total_transactions"),
        F.avg(SCORE).alias("avg_risk_raw"),
        F.coalesce(F.sum("Class"), F.lit(0)).cast("long").alias("fraud_count"),
        F.avg("Amount").alias("avg_amount_raw"),
        F.avg(F.col("Amount").cast(EXACT_AMOUNT)).alias("avg_amount_exact"),
    )


def rank_merchants(figures: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank merchant figures by unrounded mean score, riskiest first, ties to the smaller id.

    The window runs over aggregated merchant rows (one per merchant and
    group), not over transactions.
    """
    group_cols = list(group_cols)
    w = Window.partitionBy(*(group_cols or [F.lit(1)])).orderBy(
        F.col("avg_risk_raw").desc_nulls_last(), F.col("merchant_id").asc()
    )
    return figures.select(
        *group_cols,
        F.row_number().over(w).cast("int").alias("rank"),
        "merchant_id",
        "total_transactions",
        round_half_even("avg_risk_raw", 4).alias("avg_risk"),
        "fraud_count",
        F.bround("avg_amount_exact", 2).cast("double").alias("avg_amount"),
        round_half_even(safe_ratio("fraud_count", "total_transactions"), 4).alias("fraud_rate"),
    )


def merchant_ranking(scored: DataFrame) -> DataFrame:
    """Merchants by mean risk, riskiest first: volume, mean score, frauds, mean amount, fraud rate.

    Means are rounded half to even (scores and rates to 4 places, amounts
    to 2); the rank uses the unrounded mean.
    """
    return rank_merchants(merchant_figures(scored)).orderBy("rank")


def daily_figures(scored: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Unrounded per-date (and per ``extra_keys``) sums behind the trend."""
    return scored.groupBy(*extra_keys, transaction_date().alias("date")).agg(
        F.sum(SCORE).alias("_score_sum"),
        F.count(SCORE).cast("long").alias("transaction_count"),
        F.coalesce(F.sum("Class"), F.lit(0)).cast("long").alias("fraud_count"),
    )


def daily_risk_trend(scored: DataFrame) -> DataFrame:
    """Per calendar date with rows: mean score (4 places, half to even), frauds and volume."""
    if "transaction_time" not in scored.columns:
        return scored.sparkSession.createDataFrame(
            [], "date date, avg_risk double, fraud_count bigint, transaction_count bigint"
        )
    daily = scored.groupBy(transaction_date().alias("date")).agg(
        F.avg(SCORE).alias("_avg"),
        F.coalesce(F.sum("Class"), F.lit(0)).cast("long").alias("fraud_count"),
        F.count(SCORE).cast("long").alias("transaction_count"),
    )
    return daily.select(
        "date", round_half_even("_avg", 4).alias("avg_risk"), "fraud_count", "transaction_count"
    ).orderBy("date")


def histogram_bin(score: Column | str = SCORE, bins: int = HISTOGRAM_BINS) -> Column:
    """``floor(score * bins)``, with 1.0 in the last bin so that bin is closed."""
    s = F.col(score) if isinstance(score, str) else score
    return F.least(F.floor(s * F.lit(float(bins))), F.lit(bins - 1)).cast("int")


def bin_edges(spark, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """All ``bins`` bins with their lower and upper edges."""
    return spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.col("id") / F.lit(float(bins))).alias("bin_lower"),
        ((F.col("id") + 1) / F.lit(float(bins))).alias("bin_upper"),
    )


def risk_histogram(scored: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Score distribution in ``bins`` equal bins on [0, 1]; empty bins count 0.

    Both sides of the join hold at most ``bins`` rows.
    """
    counts = (
        scored.where(F.col(SCORE).isNotNull())
        .groupBy(histogram_bin(SCORE, bins).alias("bin"))
        .agg(F.count(F.lit(1)).cast("long").alias("transaction_count"))
    )
    edges = bin_edges(scored.sparkSession, bins)
    return (
        edges.join(F.broadcast(counts), on="bin", how="left")
        .select("bin", "bin_lower", "bin_upper", F.coalesce("transaction_count", F.lit(0)).cast("long").alias("transaction_count"))
        .orderBy("bin")
    )


def distinct_merchants(scored: DataFrame) -> DataFrame:
    """Merchant ids present, as exact text, ascending."""
    return scored.select("merchant_id").distinct().orderBy("merchant_id")


def filter_merchants(scored: DataFrame, merchants: Sequence[str] = ()) -> DataFrame:
    """Rows of the listed merchants (exact text); an empty list keeps every row.

    Apply it to scored rows only, so scores never depend on the selection.
    """
    merchants = list(dict.fromkeys(merchants))
    if not merchants:
        return scored
    return scored.where(F.col("merchant_id").isin(merchants))


def review_order() -> list[Column]:
    """Riskiest first, then by transaction id and delivery time."""
    return [F.col(SCORE).desc_nulls_last(), F.col("txn_id").asc(), F.col("received_at").asc()]


def high_risk_transactions(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """All rows with score at or above ``threshold``, ranked riskiest first.

    The rank is computed without moving the flagged rows into one task.
    """
    flagged = scored.where(F.col(SCORE) >= F.lit(float(threshold))).select(*REVIEW_COLUMNS)
    ranked = global_rank(flagged, review_order(), "rank")
    return ranked.select("rank", *REVIEW_COLUMNS)


def top_high_risk(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, size: int = REVIEW_QUEUE_SIZE
) -> DataFrame:
    """The ``size`` riskiest flagged rows, ranked, each with the total number flagged.

    The top-k is a distributed ``TakeOrderedAndProject``; the total is a
    scalar subquery over the same flagged rows.
    """
    flagged = scored.where(F.col(SCORE) >= F.lit(float(threshold))).select(*REVIEW_COLUMNS)
    total = flagged.agg(F.count(F.lit(1)).cast("long")).scalar()
    top = flagged.orderBy(*review_order()).limit(size)
    w = Window.partitionBy(F.lit(1)).orderBy(*review_order())
    return top.select(
        F.row_number().over(w).cast("long").alias("rank"), *REVIEW_COLUMNS, total.alias("total_flagged")
    ).orderBy("rank")


def all_metrics(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Totals, per-merchant and per-day figures in one grouping-sets aggregate.

    ``level`` is ``total``, ``merchant`` or ``day``; ``merchant_id`` and
    ``date`` are set only at their own level.  All values unrounded.
    """
    with_date = scored.withColumn("date", transaction_date())
    agg = with_date.groupingSets([[], ["merchant_id"], ["date"]], "merchant_id", "date").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.coalesce(F.sum("Class"), F.lit(0)).cast("long").alias("fraud_count"),
        F.avg(SCORE).alias("avg_risk"),
        F.avg(F.col("Class").cast("double")).alias("fraud_rate"),
        F.avg("Amount").alias("avg_amount"),
        F.count_if(F.col(SCORE) >= F.lit(float(threshold))).cast("long").alias("high_risk_count"),
    )
    level = F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "merchant").otherwise("day")
    return agg.select(
        level.alias("level"),
        "merchant_id",
        "date",
        "transaction_count",
        "fraud_count",
        "avg_risk",
        "fraud_rate",
        "avg_amount",
        "high_risk_count",
    )


def sweep_thresholds(step: float = THRESHOLD_STEP) -> list[float]:
    """Slider thresholds 0, step, ..., 1 as the doubles nearest to each (0.7, not 0.7000000000000001)."""
    count = int(round(1.0 / step))
    return [float(f"{k * step:.10f}") for k in range(count + 1)]


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] | None = None) -> DataFrame:
    """Per slider threshold: rows and frauds flagged, precision and recall, from one aggregate."""
    thresholds = list(thresholds) if thresholds is not None else sweep_thresholds()
    s = F.col(SCORE)
    aggs = [F.count_if(is_fraud()).cast("long").alias("_frauds")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count_if(s >= F.lit(t)).cast("long").alias(f"_f{i}"))
        aggs.append(F.count_if((s >= F.lit(t)) & is_fraud()).cast("long").alias(f"_ff{i}"))
    totals = scored.agg(*aggs)
    rows = [
        F.struct(
            F.lit(t).alias("threshold"),
            F.col(f"_f{i}").alias("flagged"),
            F.col(f"_ff{i}").alias("frauds_flagged"),
            safe_ratio(f"_ff{i}", f"_f{i}").alias("precision"),
            safe_ratio(f"_ff{i}", "_frauds").alias("recall"),
        )
        for i, t in enumerate(thresholds)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def hourly_risk_profile(scored: DataFrame, off_start: int = 0, off_end: int = 5) -> DataFrame:
    """Per hour of day with rows: volume, frauds, fraud rate, mean score and the off-hours flag."""
    hour = F.hour("transaction_time")
    agg = scored.groupBy(hour.cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.coalesce(F.sum("Class"), F.lit(0)).cast("long").alias("fraud_count"),
        F.avg(SCORE).alias("avg_risk"),
    )
    return agg.select(
        "hour",
        F.col("hour").between(off_start, off_end).alias("off_hours"),
        "transaction_count",
        "fraud_count",
        safe_ratio("fraud_count", "transaction_count").alias("fraud_rate"),
        "avg_risk",
    ).orderBy("hour")


def amount_tier_summary(scored: DataFrame) -> DataFrame:
    """Per amount-rule tier present: volume, frauds, fraud rate, mean amount and mean score."""
    agg = scored.groupBy("amount_score").agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.coalesce(F.sum("Class"), F.lit(0)).cast("long").alias("fraud_count"),
        F.avg("Amount").alias("avg_amount"),
        F.avg(SCORE).alias("avg_risk"),
    )
    return agg.select(
        "amount_score",
        "transaction_count",
        "fraud_count",
        safe_ratio("fraud_count", "transaction_count").alias("fraud_rate"),
        "avg_amount",
        "avg_risk",
    ).orderBy("amount_score")


def merchant_label_mix(scored: DataFrame) -> DataFrame:
    """Per merchant: rows per risk label, frauds, and frauds labelled HIGH."""
    label = F.col("risk_label")
    return scored.groupBy("merchant_id").agg(
        F.count_if(label == "HIGH").cast("long").alias("high_rows"),
        F.count_if(label == "MEDIUM").cast("long").alias("medium_rows"),
        F.count_if(label == "LOW").cast("long").alias("low_rows"),
        F.count_if(is_fraud()).cast("long").alias("frauds"),
        F.count_if(is_fraud() & (label == "HIGH")).cast("long").alias("frauds_high"),
    ).orderBy("merchant_id")


def customer_risk_summary(scored: DataFrame) -> DataFrame:
    """Per customer: volume, HIGH rows, frauds, mean and top score, merchants used, velocity flag."""
    return scored.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.count_if(F.col("risk_label") == "HIGH").cast("long").alias("high_rows"),
        F.coalesce(F.sum("Class"), F.lit(0)).cast("long").alias("fraud_count"),
        F.avg(SCORE).alias("avg_risk"),
        F.max(SCORE).alias("max_risk"),
        F.countDistinct("merchant_id").cast("long").alias("merchants"),
        (F.max("velocity_score") > 0).alias("velocity_flagged"),
    )


def merchant_daily_trend(scored: DataFrame) -> DataFrame:
    """Per merchant and calendar date with rows: volume, frauds, HIGH rows and mean score."""
    return scored.groupBy("merchant_id", transaction_date().alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.coalesce(F.sum("Class"), F.lit(0)).cast("long").alias("fraud_count"),
        F.count_if(F.col("risk_label") == "HIGH").cast("long").alias("high_rows"),
        F.avg(SCORE).alias("avg_risk"),
    )


def customer_velocity_profile(enriched: DataFrame, cutoff: int = 10) -> DataFrame:
    """Per customer among clean rows: rows, frauds, first and last time, total amount, velocity flag."""
    agg = enriched.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(is_fraud()).cast("long").alias("frauds"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
        F.sum("Amount").alias("total_amount"),
    )
    return agg.withColumn("high_velocity", F.col("rows") >= F.lit(cutoff))


APPROX_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_score_quantiles(
    scored: DataFrame, quantiles: Sequence[float] = APPROX_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate score quantiles (Greenwald-Khanna sketches merged across tasks).

    Each value is an actual score whose rank is within ``n / accuracy`` of
    ``q * n``.
    """
    qs = [float(q) for q in quantiles]
    values = scored.agg(F.percentile_approx(SCORE, qs, accuracy).alias("_v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("r")
    ).select(F.col("r.q").alias("q"), F.col("r.value").alias("value"))


def approx_distinct_customers_by_merchant(scored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per merchant: estimated distinct customers (HyperLogLog++) and the exact row count."""
    agg = scored.groupBy("merchant_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("_est"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )
    customers = F.least(F.greatest(F.col("_est"), F.lit(1).cast("long")), F.col("rows"))
    return agg.select("merchant_id", customers.alias("customers"), "rows")


def approx_amount_quantiles_by_merchant(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per merchant: approximate median and 99th percentile of Amount, and the exact row count."""
    agg = clean.groupBy("merchant_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.percentile_approx("Amount", [0.5, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "merchant_id", "rows", F.col("_q")[0].alias("median_amount"), F.col("_q")[1].alias("p99_amount")
    )
