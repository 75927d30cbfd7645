"""Jobs that keep a trained model, the metrics and the clean table, and queries over the whole feed against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from cardrisk.operators.model import load_models, probability
from cardrisk.plans import jobs, modeling, reports, transactions
from cardrisk.plans.common import clean_feed
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return clean_feed(spark, sf0001).toPandas()


def test_the_stored_model_gives_the_stored_scores(spark, sf0001, clean, tmp_path):
    paths = jobs.run_train_and_score(spark, sf0001, str(tmp_path))
    paths = jobs.run_train_and_score(spark, sf0001, str(tmp_path))
    (model,) = load_models(spark.read.parquet(paths["model"]))
    assert (model.amount_mean, model.amount_std) == pytest.approx((clean.Amount.mean(), clean.Amount.std(ddof=0)), rel=1e-12)
    kept = spark.read.parquet(paths["scores"]).drop("Amount_scaled").toPandas()
    again = clean_feed(spark, sf0001).select("txn_id", "received_at", probability(model).alias("ml_probability")).toPandas()
    assert_same_rows(kept, again)
    assert spark.read.parquet(paths["coefficients"]).count() == 30


def test_feature_matrix_and_probabilities(spark, sf0001, clean):
    matrix = modeling.feature_matrix(spark, sf0001).toPandas().set_index(["txn_id", "received_at"]).sort_index()
    wanted = clean.set_index(["txn_id", "received_at"]).sort_index()
    assert np.allclose(matrix.Amount_scaled, (wanted.Amount - wanted.Amount.mean()) / wanted.Amount.std(ddof=0))
    assert (matrix.drop(columns="Amount_scaled") == wanted[[f"V{i}" for i in range(1, 29)] + ["Class"]]).all().all()
    found = modeling.predict_fraud_probability(spark, sf0001).toPandas()
    for record in spark.read.parquet(f"{sf0001}/risk_models.parquet").collect():
        weight = dict(zip(record.terms, record.weights))
        features = wanted.assign(Amount_scaled=(wanted.Amount - record.amount_mean) / (record.amount_std or 1.0))
        logit = record.intercept + sum(features[name] * w for name, w in weight.items())
        own = found[found.model_id == record.model_id].set_index(["txn_id", "received_at"]).sort_index()
        assert np.allclose(own.ml_probability, 1 / (1 + np.exp(-logit)), atol=1e-12)


def test_metrics_come_with_their_flagged_rows(spark, sf0001, tmp_path):
    paths = jobs.run_all_metrics(spark, sf0001, str(tmp_path), 0.4)
    metrics = spark.read.parquet(paths["metrics"]).toPandas()
    scored = transactions.score_transactions(spark, sf0001).toPandas()
    total = metrics[metrics.level == "total"].iloc[0]
    assert total.high_risk_count == spark.read.parquet(paths["flagged"]).count() == (scored.final_risk_score >= 0.4).sum() > 0
    by_day = scored.groupby(scored.transaction_time.dt.date).agg(n=("Class", "size"), frauds=("Class", "sum"), risk=("final_risk_score", "mean"))
    days = metrics[metrics.level == "day"].sort_values("date")
    assert (days.transaction_count.to_numpy() == by_day.n.to_numpy()).all() and np.allclose(days.avg_risk, by_day.risk)
    by_merchant = scored.groupby("merchant_id").agg(n=("Class", "size"), amount=("Amount", "mean")).sort_index()
    merchants = metrics[metrics.level == "merchant"].sort_values("merchant_id")
    assert (merchants.transaction_count.to_numpy() == by_merchant.n.to_numpy()).all() and np.allclose(merchants.avg_amount, by_merchant.amount)


def test_the_card_feed_job_writes_the_clean_table(spark, sf0001, clean, tmp_path):
    written = spark.read.parquet(jobs.run_score_card_feed(spark, sf0001, str(tmp_path))["clean"])
    assert_same_rows(written.select(*clean.columns).toPandas(), clean)


def test_findings_and_review_queue_against_pandas(spark, sf0001):
    scored = transactions.score_transactions(spark, sf0001).toPandas()
    top = reports.insight_top_merchant(spark, sf0001).toPandas().iloc[0]
    means = scored.groupby("merchant_id").final_risk_score.mean()
    assert top.subject == means[means > means.max() - 1e-12].index.min() and top.value == pytest.approx(means.max())
    findings = reports.risk_insights(spark, sf0001).toPandas().set_index("position")
    assert list(findings.index) == [1, 2, 3, 4] and findings.value[1] == pytest.approx(scored.Class.mean())
    daily = scored.groupby(scored.transaction_time.dt.date).final_risk_score.mean().round(4)
    trend = reports.insight_risk_trend(spark, sf0001).toPandas().iloc[0]
    assert (trend.value, trend.baseline) == pytest.approx((daily.iloc[-3:].mean(), daily.iloc[:3].mean()))
    queue = reports.top_high_risk(spark, sf0001).toPandas()
    flagged = scored[scored.final_risk_score >= 0.7].sort_values(["final_risk_score", "txn_id", "received_at"], ascending=[False, True, True])
    assert list(queue.txn_id) == list(flagged.txn_id[:200]) and set(queue.total_flagged) <= {len(flagged)}
