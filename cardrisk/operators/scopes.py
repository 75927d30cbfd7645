"""Reports per analyst request: each request scopes the scored feed to merchants and a threshold.

A request never re-scans transaction rows.  The scored feed is reduced once to a
stored summary: a row per merchant, date, histogram bin and number of thresholds
reached (see :mod:`cardrisk.operators.cube`).  KPIs, trends, histograms, rankings and
findings all add up its rows -- per merchant, plus one "all merchants" row per key,
made by the same grouping-sets aggregate with the merchant rolled up.  Only the
review queue reads scored rows again.  Where a function takes ``scored``, it also
takes that summary, so that several reports can share one.  A scope
is either the listed merchants (exact text, unknown ids match nothing) or,
for an empty list, the rolled-up row, which is keyed by a null merchant and
joined with null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.config import DEFAULT_THRESHOLD, HISTOGRAM_BINS, REVIEW_QUEUE_SIZE
from cardrisk.functions.expressions import round_half_even
from cardrisk.functions.ranking import top_k_per_group
from cardrisk.operators import cube, insights
from cardrisk.operators.metrics import SCORE, rank_merchants, review_order
from cardrisk.session import reliable_checkpoint

SCOPE = "scope_merchant"
# Keys over which requests for all merchants are spread.
ALL_KEYS = 16
# Equal cells between scores 0 and 1; a score is compared only with the thresholds of its cell.
SCORE_CELLS = 1000


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (exact repeats collapse); a null threshold becomes the default."""
    return requests.groupBy("request_id").agg(
        F.any_value("merchants").alias("merchants"),
        F.any_value("threshold", ignoreNulls=False).alias("threshold"),
    ).select(
        "request_id",
        "merchants",
        F.coalesce(F.col("threshold"), F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
    )


def scope_keys(requests: DataFrame) -> DataFrame:
    """``(request_id, scope_merchant)``: a key for each listed merchant, or one that stands for all merchants.

    The requests for all merchants are dealt to ``ALL_KEYS`` keys, so that they do not meet in one task.
    A null in a list names no merchant; a list of nothing else matches nothing.
    """
    listed = F.transform(_listed(), _merchant_key)
    everything = F.array(F.concat(F.lit("all "), F.pmod(F.xxhash64("request_id"), F.lit(ALL_KEYS)).cast("string")))
    return requests.select("request_id", F.explode(F.when(F.size("merchants") == 0, everything).otherwise(listed)).alias(SCOPE))


def _listed() -> Column:
    return F.array_distinct(F.filter("merchants", lambda m: m.isNotNull()))


def _merchant_key(merchant: Column) -> Column:
    return F.concat(F.lit("merchant "), merchant)


def _with_scope(frame: DataFrame, merchant: str) -> DataFrame:
    """Rows of one merchant under its key; rows without one, which concern all merchants, under each key for all."""
    everything = F.array(*[F.lit(f"all {n}") for n in range(ALL_KEYS)])
    keys = F.when(F.col(merchant).isNull(), everything).otherwise(F.array(_merchant_key(F.col(merchant))))
    return frame.withColumn(SCOPE, F.explode(keys))


def _on_scope(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    return left.join(right, SCOPE, how)


def _rolled(frame: DataFrame, extra: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregates of ``frame`` per (merchant, *extra), and per (*extra) over all merchants."""
    keyed = frame.withColumn("_merchant", F.col("merchant_id"))
    rolled = keyed.groupingSets([["_merchant", *extra], list(extra)], "_merchant", *extra).agg(*aggs)
    return _with_scope(rolled, "_merchant").drop("_merchant")


def _score_cell(score: Column) -> Column:
    """The cell of a score; the first and last cell take whatever lies outside 0 to 1."""
    return F.floor(F.least(F.greatest(score * SCORE_CELLS, F.lit(-1.0)), F.lit(SCORE_CELLS + 1.0))).cast("int")


def _threshold_cells(requests: DataFrame) -> DataFrame:
    """A row for each cell of scores: the thresholds in it, and how many lie in the cells before."""
    every = requests.sparkSession.range(-1, SCORE_CELLS + 2).select(F.col("id").cast("int").alias("_cell"), F.lit(None).cast("double").alias("threshold"))
    cells = requests.select(_score_cell(F.col("threshold")).alias("_cell"), "threshold").unionByName(every)
    # the window runs over one row per cell
    before = Window.partitionBy(F.lit(1)).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    grouped = cells.groupBy("_cell").agg(F.collect_set("threshold").alias("_within"))
    return grouped.withColumn("_before", F.coalesce(F.sum(F.size("_within")).over(before), F.lit(0)))


def _thresholds_reached(frame: DataFrame, value: str, cells: DataFrame) -> DataFrame:
    """Add ``_reached``: how many of the requests' thresholds are at most ``value``.

    A score reaches a threshold if it reaches at least as many thresholds as that one does.
    """
    within = F.size(F.filter("_within", lambda t: t <= F.col(value)))
    joined = frame.withColumn("_cell", _score_cell(F.col(value))).join(cells, "_cell", "left")
    return joined.withColumn("_reached", F.col("_before") + within).drop("_cell", "_within", "_before")


def summarise(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """The stored summary of ``scored``, with a step for each of the requests' thresholds; a summary stays as it is."""
    if "step" in scored.columns:
        return scored
    if "transaction_time" not in scored.columns:
        scored = scored.withColumn("transaction_time", F.lit(None).cast("timestamp_ntz"))
    rows = _thresholds_reached(scored, SCORE, _threshold_cells(distinct_requests(requests)))
    return reliable_checkpoint(cube.summarise(rows, F.col("_reached")))


def scope_kpis(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: merchants in scope, volume, mean score, fraud rate and high-risk count."""
    scored = summarise(scored, requests)
    reqs = distinct_requests(requests)
    keys = scope_keys(reqs)
    partial = _rolled(
        scored,
        [],
        [
            F.sum("transaction_count").alias("_n"),
            F.sum("score_sum").alias("_score_sum"),
            cube.scored_count().alias("_score_n"),
            F.sum("fraud_count").alias("_frauds"),
        ],
    )
    merchants = scope_merchant_figures(scored, requests).groupBy("request_id").agg(
        F.count(F.lit(1)).cast("long").alias("merchants_in_scope")
    )
    per_request = _on_scope(keys, partial).groupBy("request_id").agg(
        F.sum("_n").cast("long").alias("total_transactions"),
        F.try_divide(F.sum("_score_sum"), F.sum("_score_n").cast("double")).alias("avg_risk"),
        F.try_divide(F.sum("_frauds").cast("double"), F.sum("_n").cast("double")).alias("fraud_rate"),
    )

    cells = _threshold_cells(reqs)
    counts = _rolled(scored, ["step"], [F.sum("transaction_count").alias("_rows")])
    least = _thresholds_reached(reqs.select("request_id", "threshold"), "threshold", cells)
    scoped = _on_scope(keys.join(least.select("request_id", F.col("_reached").alias("_least")), "request_id"), counts)
    flagged = (
        scoped.where(F.col("step") >= F.col("_least"))
        .groupBy("request_id")
        .agg(F.sum("_rows").cast("long").alias("high_risk_count"))
    )

    out = reqs.select("request_id")
    for figures in (per_request, merchants, flagged):
        out = out.join(figures, "request_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "request_id",
        F.coalesce("merchants_in_scope", zero).alias("merchants_in_scope"),
        F.coalesce("total_transactions", zero).alias("total_transactions"),
        "avg_risk",
        "fraud_rate",
        F.coalesce("high_risk_count", zero).alias("high_risk_count"),
    )


def scope_merchant_figures(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and merchant in its scope: the unrounded merchant figures.

    A request for all merchants has a row for each merchant present.
    """
    figures = cube.merchant_figures(summarise(scored, requests))
    own = figures.withColumn(SCOPE, _merchant_key(F.col("merchant_id")))
    for_all = _with_scope(figures.withColumn("_none", F.lit(None).cast("string")), "_none").drop("_none")
    return _on_scope(scope_keys(distinct_requests(requests)), own.unionByName(for_all)).drop(SCOPE)


def merchant_ranking_by_request(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """Merchant ranking restricted to each request's scope; an empty scope has no rows."""
    ranked = rank_merchants(scope_merchant_figures(scored, requests), ["request_id"])
    return ranked.select(
        "request_id", "rank", "merchant_id", "total_transactions", "avg_risk", "fraud_count", "avg_amount", "fraud_rate"
    )


def scope_daily(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and date with scope rows: rounded mean score, frauds and volume."""
    reqs = distinct_requests(requests)
    keys = scope_keys(reqs)
    partial = _rolled(
        summarise(scored, requests),
        ["date"],
        [F.sum("score_sum").alias("_score_sum"), cube.scored_count().alias("_score_n"), F.sum("fraud_count").alias("_frauds")],
    )
    daily = _on_scope(keys, partial).groupBy("request_id", "date").agg(
        F.try_divide(F.sum("_score_sum"), F.sum("_score_n").cast("double")).alias("_avg"),
        F.sum("_frauds").cast("long").alias("fraud_count"),
        F.sum("_score_n").cast("long").alias("transaction_count"),
    )
    return daily.select(
        "request_id", "date", round_half_even("_avg", 4).alias("avg_risk"), "fraud_count", "transaction_count"
    )


def risk_histogram_by_request(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, all score bins with the scope's row count (0 when empty)."""
    reqs = distinct_requests(requests)
    keys = scope_keys(reqs)
    partial = _rolled(summarise(scored, requests), ["bin"], [F.sum("transaction_count").alias("_rows")])
    counts = _on_scope(keys, partial).groupBy("request_id", "bin").agg(F.sum("_rows").cast("long").alias("_rows"))
    grid = reqs.select("request_id", F.explode(F.sequence(F.lit(0), F.lit(HISTOGRAM_BINS - 1))).alias("bin"))
    return grid.join(counts, ["request_id", "bin"], "left").select(
        "request_id", F.col("bin").cast("int").alias("bin"), F.coalesce("_rows", F.lit(0).cast("long")).alias("transaction_count")
    )


def top_high_risk_by_request(
    scored: DataFrame,
    requests: DataFrame,
    size: int = REVIEW_QUEUE_SIZE,
    details: Sequence[str] = (),
    summary: DataFrame | None = None,
) -> DataFrame:
    """Per request, the ``size`` riskiest scope rows at or above its threshold, with the flagged total.

    The first ``size`` rows of any scope lie among the first ``size`` rows of
    its merchants, so candidates are each merchant's top ``size`` (a salted,
    exact top-k), stored once, plus the top ``size`` of these for "all merchants" scopes.
    ``details`` names further columns of the scored rows to return; ``summary`` is
    theirs from :func:`summarise`, where there is one already.
    """
    reqs = distinct_requests(requests)
    keys = scope_keys(reqs)
    cols = ["txn_id", "received_at", "merchant_id", SCORE, "risk_label", *details]
    rows = scored.where(F.col(SCORE).isNotNull()).select(*cols)
    per_merchant = reliable_checkpoint(top_k_per_group(rows, ["merchant_id"], review_order(), size, ["txn_id", "received_at"]))
    overall = top_k_per_group(per_merchant, [], review_order(), size, ["txn_id", "received_at"])
    nobody = F.lit(None).cast("string")
    candidates = _with_scope(per_merchant.withColumn("_m", F.col("merchant_id")).unionByName(overall.withColumn("_m", nobody)), "_m").drop("_m")
    scoped = _on_scope(keys.join(reqs.select("request_id", "threshold"), "request_id"), candidates)
    flagged = scoped.where(F.col(SCORE) >= F.col("threshold"))
    w = Window.partitionBy("request_id").orderBy(*review_order())
    top = flagged.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= size)
    totals = scope_kpis(scored if summary is None else summary, requests).select("request_id", F.col("high_risk_count").alias("total_flagged"))
    return top.join(totals, "request_id", "inner").select(
        "request_id", "rank", "txn_id", "received_at", "merchant_id", SCORE, "risk_label", *details, "total_flagged"
    )


def insights_by_request(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """The four findings per request, computed over the request's scope only."""
    scored = summarise(scored, requests)
    reqs = distinct_requests(requests)
    kpis = scope_kpis(scored, requests).select("request_id", "fraud_rate", "avg_risk")
    top = insights.top_merchants(scope_merchant_figures(scored, requests), ["request_id"])
    trend = insights.trend_ends(scope_daily(scored, requests), ["request_id"])
    stats = kpis.join(top, "request_id", "left").join(trend, "request_id", "left")
    return insights.findings(reqs.select("request_id"), stats, ["request_id"])


def _report_rows(frame: DataFrame, section: str, item: Column, metrics: Sequence[str]) -> DataFrame:
    """A row (request_id, section, item, metric, value, text) for each metric of each row of ``frame``."""
    types = dict(frame.dtypes)

    def cell(name: str) -> Column:
        column, value, text = F.col(name), F.lit(None).cast("double"), F.lit(None).cast("string")
        if types[name].startswith("timestamp"):
            text = F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif types[name] == "string" or name == "txn_id":
            text = column.cast("string")  # an id is a name, and a double would round a large one
        else:
            value = column.cast("double")
        return F.struct(F.lit(name).alias("metric"), value.alias("value"), text.alias("text"))

    cells = F.explode(F.array(*[cell(name) for name in metrics])).alias("cell")
    return frame.select("request_id", F.lit(section).alias("section"), item.cast("string").alias("item"), cells).select(
        "request_id", "section", "item", "cell.*"
    )


def scoped_report(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """The whole risk report of every request as one long table.

    Sections are ``kpis``, ``findings``, ``histogram``, ``trend``, ``ranking``
    and ``queue``; ``item`` is the row within a section, and each of its
    figures has a row, numbers in ``value`` and everything else in ``text``.
    ``scored`` is read twice, for the summary and for the queue, so pass a written table.
    """
    summary = summarise(scored, requests)
    thresholds = distinct_requests(requests).select("request_id", "threshold")
    details = ["transaction_time", "customer_id", "Amount", "rule_risk", "ml_probability", "Class"]
    sections = [
        ("kpis", F.lit("all"), scope_kpis(summary, requests).join(thresholds, "request_id"), ()),
        ("findings", F.col("position"), insights_by_request(summary, requests), ("position", "message")),
        ("histogram", F.col("bin"), risk_histogram_by_request(summary, requests), ("bin",)),
        ("trend", F.col("date"), scope_daily(summary, requests), ("date",)),
        ("ranking", F.col("merchant_id"), merchant_ranking_by_request(summary, requests), ("merchant_id",)),
        ("queue", F.col("rank"), top_high_risk_by_request(scored, requests, details=details, summary=summary), ("rank", "received_at")),
    ]
    report = None
    for name, item, frame, other in sections:
        rows = _report_rows(frame, name, item, [c for c in frame.columns if c not in ("request_id", *other)])
        report = rows if report is None else report.unionByName(rows)
    return report
