"""Queries over the whole feed against pandas."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cardrisk.plans import reports, requests, transactions
from cardrisk.sources.tables import read_report_requests, read_transactions
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    return transactions.score_transactions(spark, sf0001).toPandas()


def test_duplicates_keep_the_smallest_id(spark, sf0001):
    feed = read_transactions(spark, sf0001).toPandas()
    found = transactions.drop_duplicate_rows(spark, sf0001).toPandas()
    others = [c for c in feed.columns if c != "txn_id"]
    wanted = feed.sort_values("txn_id").drop_duplicates(others)
    assert len(wanted) < len(feed)
    assert_same_rows(found[["txn_id", "received_at", "Amount"]], wanted[["txn_id", "received_at", "Amount"]])


def test_synthetic_ids_depend_on_the_transaction_id_alone(spark, sf0001, scored):
    found = transactions.assign_synthetic_ids(spark, sf0001).toPandas()
    draw = lambda salt, txn_id: int(hashlib.md5(f"42:{salt}:{txn_id}".encode()).hexdigest()[:8], 16)
    assert len(found) == len(scored)
    assert list(found.merchant_id) == [f"MRC_{draw('merchant', i) % 20 + 1:03d}" for i in found.txn_id]
    assert list(found.customer_id) == [f"CUST_{draw('customer', i) % 200 + 1:04d}" for i in found.txn_id]


def test_a_selection_of_merchants_keeps_their_scores(spark, sf0001, scored):
    for chosen in (["MRC_007", "MRC_042"], []):
        found = reports.filter_merchants(spark, sf0001, chosen).toPandas()
        wanted = scored[scored.merchant_id.isin(chosen)] if chosen else scored
        assert_same_rows(found, wanted[list(found.columns)])


def test_approximate_figures_stay_within_their_error(spark, sf0001, scored):
    scores = np.sort(scored.final_risk_score)
    for r in reports.approx_score_quantiles(spark, sf0001).collect():
        low, high = np.searchsorted(scores, r.value, "left"), np.searchsorted(scores, r.value, "right")
        assert low < high and low - 1 - 0.001 * len(scores) <= r.q * len(scores) <= high + 1 + 0.001 * len(scores)
    by_merchant = scored.groupby("merchant_id")
    for r in reports.approx_distinct_customers_by_merchant(spark, sf0001).collect():
        own = by_merchant.get_group(r.merchant_id)
        assert r.rows == len(own) and abs(r.customers - own.customer_id.nunique()) <= 0.05 * own.customer_id.nunique()
    for r in reports.approx_amount_quantiles_by_merchant(spark, sf0001).collect():
        amounts = np.sort(by_merchant.get_group(r.merchant_id).Amount)
        for q, value in ((0.5, r.median_amount), (0.99, r.p99_amount)):
            low, high = np.searchsorted(amounts, value, "left"), np.searchsorted(amounts, value, "right")
            slack = max(1.0, 0.01 * len(amounts))
            assert low < high and low + 1 - slack <= q * len(amounts) <= high + slack


def test_trend_and_findings_of_each_request(spark, sf0001, scored):
    asked = {r.request_id: list(r.merchants) for r in read_report_requests(spark, sf0001).collect()}
    trend = requests.daily_risk_trend_by_request(spark, sf0001).toPandas()
    found = requests.insights_by_request(spark, sf0001).toPandas().set_index(["request_id", "position"])
    assert len(found) == 4 * len(asked)
    for request, merchants in asked.items():
        scope = scored[scored.merchant_id.isin(merchants)] if merchants else scored
        daily = scope.groupby(scope.transaction_time.dt.date).agg(n=("Class", "size"), frauds=("Class", "sum"), risk=("final_risk_score", "mean"))
        own = trend[trend.request_id == request].sort_values("date")
        assert list(own.transaction_count) == list(daily.n) and list(own.fraud_count) == list(daily.frauds)
        assert np.allclose(own.avg_risk, daily.risk, atol=5.1e-5)
        if len(scope):
            assert found.value[request, 2] == pytest.approx(scope.final_risk_score.mean())
            assert found.value[request, 3] == pytest.approx(scope.groupby("merchant_id").final_risk_score.mean().max())
        else:
            assert (found.loc[request].status.iloc[:3] == "NO_DATA").all()
