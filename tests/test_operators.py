"""Boundary rows for each rule and cut-off, built in the test, plus brute-force checks."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.config import FEATURE_COLUMNS, LinearModel, RuleConfig
from cardrisk.functions.expressions import clip_unit, round_half_even, transaction_time
from cardrisk.functions.ranking import global_rank, top_k_per_group
from cardrisk.operators import insights, metrics, model, quality, rules, scoring


def _rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_amount_tiers(spark):
    df = _rows(spark, [(a,) for a in (199.99, 200.0, 999.99, 1000.0, 2999.99, 3000.0)], "Amount double")
    got = [r[0] for r in df.select(rules.amount_score()).collect()]
    assert got == [0.0, 0.2, 0.2, 0.4, 0.4, 0.6]


def test_velocity_counts_whole_input_and_null_customer(spark):
    data = [("nine", i) for i in range(9)] + [("ten", i) for i in range(10)] + [(None, 99)]
    df = _rows(spark, data, "customer_id string, n int")
    out = rules.rule_customer_velocity(df).groupBy("customer_id").agg(F.max("velocity_score"), F.max("customer_rows")).collect()
    got = {r[0]: (r[1], r[2]) for r in out}
    assert got["nine"] == (0.0, 9)
    assert got["ten"] == (0.2, 10)
    assert got[None] == (0.0, 0)


def test_off_hours_edges_ignore_session_zone(spark):
    times = ["2024-01-01 00:00:00", "2024-01-01 05:59:59", "2024-01-01 06:00:00", "2024-01-01 23:59:59"]
    df = _rows(spark, [(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("transaction_time"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(rules.off_hours_score()).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [0.2, 0.2, 0.0, 0.0]
    assert [r[0] for r in spark.range(1).select(F.lit(0.0)).collect()] == [0.0]


def test_rule_sum_order_and_clip(spark):
    df = _rows(spark, [(0.4, 0.2, 0.0), (0.6, 0.2, 0.2)], "a double, v double, o double")
    got = [r[0] for r in df.select(rules.rule_risk("a", "v", "o")).collect()]
    assert got == [0.6000000000000001, 1.0]


def test_hybrid_score_and_labels(spark):
    df = _rows(spark, [(0.0, 1.0), (1.0, 0.0), (0.2, 1.0), (1.0, 1.0)], "r double, p double")
    got = [r[0] for r in df.select(scoring.hybrid_score("r", "p")).collect()]
    assert got == pytest.approx([0.65, 0.35, 0.72, 1.0])
    labels = _rows(spark, [(0.3999,), (0.4,), (0.6999,), (0.7,), (None,), (float("nan"),)], "s double")
    assert [r[0] for r in labels.select(scoring.risk_label("s")).collect()] == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW", "LOW"]


def test_clip_keeps_null_and_nan_missing(spark):
    df = _rows(spark, [(-0.5,), (1.5,), (None,), (float("nan"),), (0.25,)], "x double")
    assert [r[0] for r in df.select(clip_unit("x")).collect()] == [0.0, 1.0, None, None, 0.25]


def test_transaction_time_offsets(spark):
    df = _rows(spark, [(0.5,), (86400.0,), (-1.0,)], "Time double")
    got = [r[0] for r in df.select(transaction_time()).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 0, 0, 500000), dt.datetime(2024, 1, 2), dt.datetime(2023, 12, 31, 23, 59, 59)]


def test_round_half_even_matches_numpy(spark):
    values = [k / 100000 for k in range(0, 100000, 7)]
    df = _rows(spark, [(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 4)).collect()]
    assert got == [float(np.round(v, 4)) for v in values]


def _feed(spark, rows):
    cols = ["txn_id", "Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class", "merchant_id", "customer_id", "received_at"]
    schema = ", ".join(
        ["txn_id bigint"] + [f"{c} double" for c in cols[1:32]] + ["merchant_id string", "customer_id string", "received_at timestamp_ntz"]
    )
    return spark.createDataFrame(rows, schema)


def _row(txn_id, amount=10.0, label=0.0, v7=0.0, v1=0.0):
    vs = [v1, 0.0, 0.0, 0.0, 0.0, 0.0, v7] + [0.0] * 21
    return (txn_id, 1.0, *vs, amount, label, "MRC_001", "CUST_1", dt.datetime(2024, 1, 2))


def test_cleaning_order_and_audit(spark):
    rows = [
        _row(1), _row(101),                       # copy under a new id: one duplicate
        _row(2, v7=None), _row(102, v7=None),     # two equal rows with a null: two null removals
        _row(3, amount=-1.0), _row(103, amount=-1.0),  # one duplicate, one amount removal
        _row(4, amount=50000.01), _row(5, amount=50000.0), _row(6, amount=0.0),
        _row(7, label=2.0), _row(8, label=0.5), _row(9, label=1.0),
        _row(10, v1=float("nan")), _row(11, v1=float("inf")),
        _row(12, amount=11.0, v1=-0.0), _row(112, amount=11.0, v1=0.0),  # -0.0 equals 0.0
    ]
    feed = _feed(spark, rows)
    clean = quality.clean_transactions(feed)
    assert sorted(r.txn_id for r in clean.collect()) == [1, 5, 6, 9, 11, 12]
    assert dict(clean.dtypes)["Class"] == "int"
    audit = {r.step: (r.rows_in, r.rows_removed, r.rows_out) for r in quality.cleaning_audit(feed).collect()}
    assert audit == {"nulls": (16, 3, 13), "duplicates": (13, 3, 10), "amounts": (10, 2, 8), "labels": (8, 2, 6)}
    quarantine = quality.quarantine_rejected_rows(feed)
    reasons = sorted((r.txn_id, r.reason) for r in quarantine.collect())
    assert reasons == sorted([(2, "null"), (102, "null"), (10, "null"), (101, "duplicate"), (103, "duplicate"),
                              (112, "duplicate"), (3, "amount"), (4, "amount"), (7, "label"), (8, "label")])
    assert quality.clean_transactions(clean.withColumn("Class", F.col("Class").cast("double"))).count() == clean.count()


def test_exact_repeats_are_each_quarantined(spark):
    feed = _feed(spark, [_row(1), _row(1), _row(1)])
    rows = quality.quarantine_rejected_rows(feed).collect()
    assert [(r.txn_id, r.reason) for r in rows] == [(1, "duplicate"), (1, "duplicate")]


def test_missing_columns_named_in_order(spark):
    df = spark.createDataFrame([(1.0,)], "amount double")
    with pytest.raises(ValueError) as err:
        quality.validate_schema(df)
    assert "Time, Amount, Class, V1" in str(err.value)


def test_global_rank_matches_sort(spark):
    data = [(i, float((i * 7919) % 101) / 100.0) for i in range(500)]
    df = spark.createDataFrame(data, "txn_id long, s double")
    ranked = global_rank(df, [F.col("s").desc(), F.col("txn_id").asc()], "rank").collect()
    expected = sorted(data, key=lambda r: (-r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [(r.txn_id, r["rank"]) for r in got] == [(t, i + 1) for i, (t, _) in enumerate(expected)]


def test_top_k_per_group_matches_brute_force(spark):
    data = [("hot" if i % 3 else f"g{i % 5}", i, float((i * 31) % 97)) for i in range(2000)]
    df = spark.createDataFrame(data, "g string, txn_id long, s double")
    got = top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("txn_id").asc()], 5, ["txn_id"]).collect()
    expected = {}
    for g, t, s in sorted(data, key=lambda r: (-r[2], r[1])):
        expected.setdefault(g, [])
        if len(expected[g]) < 5:
            expected[g].append(t)
    grouped = {}
    for r in sorted(got, key=lambda r: (-r.s, r.txn_id)):
        grouped.setdefault(r.g, []).append(r.txn_id)
    assert grouped == expected


def test_roc_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(300), 2)
    labels = (rng.random(300) < 0.2).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "p double, Class int")
    got = model.roc_auc(df, "p", "Class").first()
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    assert (got["rows"], got["frauds"]) == (300, int(labels.sum()))


def test_newton_fit_matches_numpy_optimum(spark):
    rng = np.random.default_rng(3)
    n = 400
    x = rng.normal(size=(n, 29))
    y = (x[:, 0] - x[:, 1] + rng.normal(size=n) > 1.5).astype(int)
    rows = [tuple(float(v) for v in x[i, :28]) + (float(x[i, 28]) * 100 + 500, int(y[i])) for i in range(n)]
    schema = ", ".join([f"V{i} double" for i in range(1, 29)] + ["Amount double", "Class int"])
    df = spark.createDataFrame(rows, schema)
    fitted = model.train_fraud_model(df)
    amount = x[:, 28] * 100 + 500
    design = np.column_stack([np.ones(n), x[:, :28], (amount - amount.mean()) / amount.std()])
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    beta = np.zeros(30)
    pen = np.eye(30)
    pen[0, 0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        beta -= np.linalg.solve((design * (w * p * (1 - p))[:, None]).T @ design + pen, design.T @ (w * (p - y)) + pen @ beta)
    assert np.max(np.abs(np.array([fitted.intercept, *fitted.weights]) - beta)) < 1e-8


def test_single_class_training_fails(spark):
    schema = ", ".join([f"V{i} double" for i in range(1, 29)] + ["Amount double", "Class int"])
    df = spark.createDataFrame([tuple([0.0] * 28 + [1.0, 0])] * 3, schema)
    with pytest.raises(ValueError):
        model.train_fraud_model(df)


def test_stored_model_terms_bind_by_name():
    terms = list(reversed(FEATURE_COLUMNS))
    record = {"model_id": 9, "intercept": 0.5, "terms": terms, "weights": [float(i) for i in range(29)],
              "amount_mean": 1.0, "amount_std": 0.0}
    m = model.model_from_row(record)
    assert m.weights[FEATURE_COLUMNS.index("V1")] == 28.0
    assert m.weights[FEATURE_COLUMNS.index("Amount_scaled")] == 0.0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (0.5,)], "final_risk_score double")
    rows = metrics.risk_histogram(df).collect()
    assert len(rows) == 60 and rows[0].transaction_count == 1 and rows[59].transaction_count == 1 and rows[30].transaction_count == 1


def test_insight_cutoffs(spark):
    df = spark.createDataFrame([(0.01,), (0.0101,), (0.05,), (0.0501,), (None,)], "v double")
    got = [tuple(r[0]) for r in df.select(F.struct(insights.fraud_rate_finding(F.col("v"))["status"], insights.fraud_rate_finding(F.col("v"))["severity"])).collect()]
    assert got == [("ACCEPTABLE", "INFO"), ("ABOVE_NORMAL", "WARNING"), ("ABOVE_NORMAL", "WARNING"), ("CRITICAL", "ALERT"), ("NO_DATA", "INFO")]


@pytest.mark.parametrize(
    "means, status",
    [
        ([], "INSUFFICIENT_DATA"), ([0.5], "INSUFFICIENT_DATA"), ([0.1, 0.9], "STABLE"), ([0.1, 0.5, 0.9], "STABLE"),
        ([0.2, 0.2, 0.2, 0.8], "INCREASING"), ([0.8, 0.2, 0.2, 0.2], "DECREASING"),
        ([0.5] * 3 + [0.55] * 3, "STABLE"), ([0.5] * 3 + [0.5501] * 3, "INCREASING"),
        ([0.5] * 3 + [0.4499] * 3, "DECREASING"), ([0.0] * 3 + [0.1] * 3, "INCREASING"),
    ],
)
def test_trend_cases(spark, means, status):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), float(m)) for i, m in enumerate(means)]
    daily = spark.createDataFrame(rows, "date date, avg_risk double").withColumn("g", F.lit(1))
    ends = insights.trend_ends(daily, ["g"])
    groups = spark.range(1).select(F.lit(1).alias("g"))
    stats = ends.select("g", "days", "trend_recent", "trend_baseline").withColumn("fraud_rate", F.lit(None).cast("double")).withColumn(
        "avg_risk", F.lit(None).cast("double")).withColumn("top_merchant", F.lit(None).cast("string")).withColumn(
        "top_avg", F.lit(None).cast("double")).withColumn("top_rate", F.lit(None).cast("double")).withColumn("top_rows", F.lit(None).cast("long"))
    out = insights.findings(groups, stats, ["g"]).where("position = 4").first()
    assert out.status == status
    assert out.severity == ("WARNING" if status == "INCREASING" else "INFO")


def test_variants_match_single_scoring(spark):
    data = [(f"C{i % 3}", 100.0 * i, dt.datetime(2024, 1, 1, i % 24), *([0.1 * (i % 5)] * 28)) for i in range(40)]
    schema = "customer_id string, Amount double, transaction_time timestamp_ntz, " + ", ".join(f"V{i} double" for i in range(1, 29))
    df = spark.createDataFrame(data, schema)
    m = LinearModel(intercept=-1.0, weights=tuple([0.1] * 29), amount_mean=500.0, amount_std=300.0, model_id=3)
    cfg = RuleConfig(config_id=5, velocity_cutoff=14, rule_weight=0.5, ml_weight=0.5)
    single = {r.Amount: (r.final_risk_score, r.risk_label) for r in scoring.score_rows(df, m, cfg).collect()}
    multi = {r.Amount: (r.final_risk_score, r.risk_label) for r in scoring.scored_variants(df, [m], [cfg]).collect()}
    assert single.keys() == multi.keys()
    for k in single:
        assert math.isclose(single[k][0], multi[k][0], abs_tol=1e-15) and single[k][1] == multi[k][1]
