"""Plain findings about scored rows: fraud rate, mean risk, top merchant, risk trend.

Each finding is a typed row ``(position, topic, severity, status, subject,
value, baseline, message)`` built from aggregates with ``CASE`` expressions;
no row-level data and no Python code is involved.  The functions work per
group (for example per analyst request) as well as over the whole feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.expressions import round_half_even, safe_ratio

# Finding cut-offs; all comparisons are strict.
FRAUD_RATE_CRITICAL = 0.05
FRAUD_RATE_ELEVATED = 0.01
AVG_RISK_HIGH = 0.70
AVG_RISK_MODERATE = 0.40
TREND_RISE = 1.10
TREND_FALL = 0.90
TREND_DAYS = 3

INSIGHT_SCHEMA = (
    "position int, topic string, severity string, status string, subject string, "
    "value double, baseline double, message string"
)


def _pct(c: Column) -> Column:
    return F.format_number(c * F.lit(100.0), 2)


def _num(c: Column) -> Column:
    return F.format_number(c, 4)


def fraud_rate_finding(value: Column) -> Column:
    """Finding 1: the true fraud rate against the critical and elevated cut-offs."""
    status = (
        F.when(value.isNull(), "NO_DATA")
        .when(value > F.lit(FRAUD_RATE_CRITICAL), "CRITICAL")
        .when(value > F.lit(FRAUD_RATE_ELEVATED), "ABOVE_NORMAL")
        .otherwise("ACCEPTABLE")
    )
    severity = F.when(status == "CRITICAL", "ALERT").when(status == "ABOVE_NORMAL", "WARNING").otherwise("INFO")
    message = (
        F.when(value.isNull(), F.lit("No scored transactions, so no fraud rate."))
        .when(status == "CRITICAL", F.concat(F.lit("Fraud rate is critical at "), _pct(value), F.lit("%.")))
        .when(status == "ABOVE_NORMAL", F.concat(F.lit("Fraud rate is above normal at "), _pct(value), F.lit("%.")))
        .otherwise(F.concat(F.lit("Fraud rate is acceptable at "), _pct(value), F.lit("%.")))
    )
    return _finding(1, "fraud_rate", severity, status, F.lit(None).cast("string"), value, F.lit(None).cast("double"), message)


def avg_risk_finding(value: Column) -> Column:
    """Finding 2: the mean final score against the high and moderate cut-offs."""
    status = (
        F.when(value.isNull(), "NO_DATA")
        .when(value > F.lit(AVG_RISK_HIGH), "HIGH")
        .when(value > F.lit(AVG_RISK_MODERATE), "MODERATE")
        .otherwise("LOW")
    )
    severity = F.when(status == "HIGH", "ALERT").when(status == "MODERATE", "WARNING").otherwise("INFO")
    message = F.when(value.isNull(), F.lit("No scored transactions, so no mean risk.")).otherwise(
        F.concat(F.lit("Mean risk score is "), _num(value), F.lit(" ("), F.lower(status), F.lit(").")))
    return _finding(2, "avg_risk", severity, status, F.lit(None).cast("string"), value, F.lit(None).cast("double"), message)


def top_merchant_finding(merchant: Column, avg: Column, rate: Column, rows: Column) -> Column:
    """Finding 3: the riskiest merchant with its unrounded mean score and fraud rate."""
    status = F.when(merchant.isNull(), "NO_DATA").otherwise("TOP_MERCHANT")
    message = F.when(merchant.isNull(), F.lit("No merchant has scored transactions.")).otherwise(
        F.concat(
            F.lit("Riskiest merchant is "), merchant, F.lit(" with mean score "), _num(round_half_even(avg, 4)),
            F.lit(" over "), F.format_number(rows, 0), F.lit(" transactions and fraud rate "),
            _pct(round_half_even(rate, 4)), F.lit("%."),
        )
    )
    return _finding(3, "top_merchant", F.lit("INFO"), status, merchant, avg, rate, message)


def risk_trend_finding(days: Column, recent: Column, baseline: Column) -> Column:
    """Finding 4: mean of the last three daily means against the first three.

    Fewer than two days is insufficient.  The rise test multiplies the
    baseline, never divides by it, so a zero baseline with any rise counts.
    """
    enough = F.coalesce(days, F.lit(0)) >= 2
    status = (
        F.when(~enough, "INSUFFICIENT_DATA")
        .when(recent > baseline * F.lit(TREND_RISE), "INCREASING")
        .when(recent < baseline * F.lit(TREND_FALL), "DECREASING")
        .otherwise("STABLE")
    )
    severity = F.when(status == "INCREASING", "WARNING").otherwise("INFO")
    value = F.when(enough, recent)
    base = F.when(enough, baseline)
    message = F.when(~enough, F.lit("Too few days of data to judge the risk trend.")).otherwise(
        F.concat(
            F.lit("Risk trend is "), F.lower(status), F.lit(": recent days average "), _num(recent),
            F.lit(" against "), _num(baseline), F.lit(" at the start."),
        )
    )
    return _finding(4, "risk_trend", severity, status, F.lit(None).cast("string"), value, base, message)


def _finding(position, topic, severity, status, subject, value, baseline, message) -> Column:
    return F.struct(
        F.lit(position).cast("int").alias("position"),
        F.lit(topic).alias("topic"),
        (severity if isinstance(severity, Column) else F.lit(severity)).alias("severity"),
        status.alias("status"),
        subject.cast("string").alias("subject"),
        value.cast("double").alias("value"),
        baseline.cast("double").alias("baseline"),
        message.alias("message"),
    )


def trend_ends(daily: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: number of days, mean of the first and of the last three rounded daily means.

    ``daily`` holds one row per group and date with a rounded ``avg_risk``.
    The dates of a group are bounded by the calendar span of the feed, so
    gathering them into one sorted array per group is safe.
    """
    group_cols = list(group_cols)
    ordered = daily.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("date", "avg_risk"))).alias("_days")
    )
    n = F.size("_days")
    k = F.least(n, F.lit(TREND_DAYS))

    def mean_of(arr: Column) -> Column:
        total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x["avg_risk"])
        return total / F.size(arr).cast("double")

    first = F.slice("_days", 1, k)
    last = F.slice("_days", n - k + 1, k)
    return ordered.select(
        *group_cols,
        n.cast("long").alias("days"),
        mean_of(first).alias("trend_baseline"),
        mean_of(last).alias("trend_recent"),
    )


def top_merchants(figures: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: the merchant with the highest unrounded mean score, ties to the smaller id.

    ``figures`` holds per-merchant ``avg_risk_raw``, ``fraud_count`` and
    ``total_transactions`` (see :func:`cardrisk.operators.metrics.merchant_figures`).
    """
    group_cols = list(group_cols)
    pick = F.min_by(
        F.struct(
            F.col("merchant_id"),
            F.col("avg_risk_raw"),
            safe_ratio("fraud_count", "total_transactions").alias("rate"),
            F.col("total_transactions"),
        ),
        F.struct((-F.col("avg_risk_raw")).alias("k"), F.col("merchant_id")),
    )
    chosen = figures.where(F.col("avg_risk_raw").isNotNull()).groupBy(*group_cols).agg(pick.alias("_top"))
    return chosen.select(
        *group_cols,
        F.col("_top.merchant_id").alias("top_merchant"),
        F.col("_top.avg_risk_raw").alias("top_avg"),
        F.col("_top.rate").alias("top_rate"),
        F.col("_top.total_transactions").alias("top_rows"),
    )


def findings(groups: DataFrame, stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Four findings per row of ``groups``; groups missing from ``stats`` get NO_DATA rows.

    ``stats`` has one row per group with ``fraud_rate``, ``avg_risk``,
    ``top_merchant``, ``top_avg``, ``top_rate``, ``top_rows``, ``days``,
    ``trend_recent`` and ``trend_baseline``.
    """
    group_cols = list(group_cols)
    joined = groups.join(stats, on=group_cols, how="left")
    rows = F.array(
        fraud_rate_finding(F.col("fraud_rate")),
        avg_risk_finding(F.col("avg_risk")),
        top_merchant_finding(F.col("top_merchant"), F.col("top_avg"), F.col("top_rate"), F.col("top_rows")),
        risk_trend_finding(F.col("days"), F.col("trend_recent"), F.col("trend_baseline")),
    )
    return joined.select(*group_cols, F.explode(rows).alias("f")).select(*group_cols, "f.*")


def feed_stats(scored: DataFrame, group_col: str = "_all") -> DataFrame:
    """The inputs of :func:`findings` for the whole scored feed, under one constant group."""
    from cardrisk.operators.metrics import daily_risk_trend, merchant_figures

    g = F.lit(1).alias(group_col)
    kpis = scored.agg(
        F.avg(F.col("Class").cast("double")).alias("fraud_rate"), F.avg("final_risk_score").alias("avg_risk")
    ).select(g, "*")
    top = top_merchants(merchant_figures(scored).withColumn(group_col, F.lit(1)), [group_col])
    trend = trend_ends(daily_risk_trend(scored).withColumn(group_col, F.lit(1)), [group_col])
    return kpis.join(top, group_col, "left").join(trend, group_col, "left")


def risk_insights(scored: DataFrame) -> DataFrame:
    """The four findings about the whole scored feed, positions 1 to 4."""
    groups = scored.sparkSession.range(1).select(F.lit(1).alias("_all"))
    return findings(groups, feed_stats(scored), ["_all"]).drop("_all").orderBy("position")


def insight_top_merchant(scored: DataFrame) -> DataFrame:
    return risk_insights(scored).where(F.col("position") == 3)


def insight_risk_trend(scored: DataFrame) -> DataFrame:
    return risk_insights(scored).where(F.col("position") == 4)
