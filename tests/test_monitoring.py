"""Replayed scores, drift, weekly retraining and the long request report, each against a plain computation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.operators.monitoring import DRIFT_MEASURES
from cardrisk.plans import monitoring, requests
from cardrisk.plans.common import clean_feed, scored_feed, stored_config
from cardrisk.sources.csv_files import load_transactions_csv
from cardrisk.sources.tables import read_risk_models


def test_scores_on_arrival_know_only_the_past(spark, sf0001):
    got = monitoring.replay_arrival_scores(spark, sf0001).toPandas()
    models = read_risk_models(spark, sf0001).select("model_id", "trained_at").toPandas()
    config = stored_config(spark, sf0001)
    assert len(got) == clean_feed(spark, sf0001).count()
    for _, rows in got.groupby("customer_id"):
        arrived = rows.received_at.to_numpy()
        assert list(rows.velocity_count) == [int((arrived <= t).sum()) for t in arrived]
    for r in got.itertuples():
        known = models[models.trained_at <= r.received_at].sort_values(["trained_at", "model_id"])
        if known.empty:
            assert math.isnan(r.model_id) and math.isnan(r.final_risk_score) and r.risk_label == "LOW"
        else:
            assert r.model_id == known.model_id.iloc[-1]
            blend = config.rule_weight * r.rule_risk + config.ml_weight * r.ml_probability
            assert math.isclose(r.final_risk_score, min(max(blend, 0), 1), abs_tol=1e-12)


def test_drift_matches_sorted_samples(spark, sf0001):
    scored = scored_feed(spark, sf0001, keep_features=True).withColumn("date", F.to_date("transaction_time")).toPandas()
    dates = sorted(set(scored.date))
    early, recent = scored[scored.date.isin(dates[:3])], scored[scored.date.isin(dates[-3:])]
    got = {r.measure: r for r in monitoring.risk_drift_report(spark, sf0001).collect()}
    assert set(got) == set(DRIFT_MEASURES)
    for name, r in got.items():
        a, b = np.sort(early[name].to_numpy(float)), np.sort(recent[name].to_numpy(float))
        at = np.concatenate([a, b])
        apart = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert math.isclose(r.ks_distance, apart, abs_tol=1e-12)
        assert math.isclose(r.early_mean, a.mean(), abs_tol=1e-9) and math.isclose(r.recent_mean, b.mean(), abs_tol=1e-9)


def test_weekly_models_train_on_earlier_weeks(spark, sf0001, tmp_path):
    report = monitoring.run_weekly_retraining(spark, sf0001, str(tmp_path / "models")).orderBy("week_start").collect()
    clean = clean_feed(spark, sf0001).select("txn_id", "received_at", "Class").toPandas()
    assert report
    for r in report:
        start = np.datetime64(r.week_start)
        past = clean[clean.received_at < start]
        new = clean[(clean.received_at >= start) & (clean.received_at < start + np.timedelta64(7, "D")) & ~clean.txn_id.isin(past.txn_id)]
        assert (r.train_rows, r.train_frauds) == (len(past), past.Class.sum())
        assert (r.test_rows, r.test_frauds) == (len(new), new.Class.sum())
        fitted = 0 < past.Class.sum() < len(past)
        assert (r.auc is not None) == (fitted and 0 < new.Class.sum() < len(new))
    fitted = [r.week_start for r in report if 0 < r.train_frauds < r.train_rows]
    stored = spark.read.parquet(str(tmp_path / "models")).collect() if fitted else []
    assert sorted(m.trained_at.date() for m in stored) == fitted


def test_long_report_holds_every_section(spark, sf001):
    report = requests.scoped_report(spark, sf001).toPandas()
    assert not report.duplicated(["request_id", "section", "item", "metric"]).any()
    kpis = requests.scoped_kpis_by_request(spark, sf001).toPandas().set_index("request_id")
    part = report[(report.section == "kpis") & (report.metric == "high_risk_count")].set_index("request_id")
    assert part.value.astype(int).to_dict() == kpis.high_risk_count.to_dict()
    for section in ("kpis", "findings", "histogram"):
        assert set(report[report.section == section].request_id) == set(kpis.index)
    queue = report[report.section == "queue"]
    assert set(queue.metric) == {
        "txn_id", "transaction_time", "merchant_id", "customer_id", "Amount", "rule_risk",
        "ml_probability", "final_risk_score", "risk_label", "Class", "total_flagged",
    }


def test_csv_files_bind_by_header_and_keep_text(spark, tmp_path):
    from cardrisk.config import REQUIRED_COLUMNS

    # invented rows; the two files order their columns differently
    names = ["txn_id", "merchant_id", "received_at", *REQUIRED_COLUMNS]
    row = {n: "1.5" for n in REQUIRED_COLUMNS} | {"txn_id": "7", "merchant_id": '" A, ""é""\r\nb "', "received_at": "2024-01-02T03:04:05.000006"}
    odd = row | {"Amount": "NaN", "V1": "Infinity", "merchant_id": "N/A"}
    for name, order, cells in (("a", names, row), ("b", names[::-1], odd)):
        (tmp_path / f"{name}.csv").write_bytes((",".join(order) + "\n" + ",".join(cells[n] for n in order) + "\n").encode())
    plain, other = sorted(load_transactions_csv(spark, str(tmp_path)).collect(), key=lambda r: r.merchant_id is None)
    assert plain.txn_id == 7 and plain.merchant_id == ' A, "é"\r\nb ' and plain.Amount == 1.5 and plain.customer_id is None
    assert plain.received_at.microsecond == 6
    assert other.Amount is None and other.V1 == math.inf and other.merchant_id is None
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load_transactions_csv(spark, str(tmp_path / "nowhere"))
