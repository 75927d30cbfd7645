"""Per-request reports against a brute-force scope filter, and the writing jobs."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest

from cardrisk.plans import jobs, reports, requests
from cardrisk.plans.common import scored_feed
from cardrisk.sources.tables import read_report_requests


@pytest.fixture(scope="module")
def scored_pdf(spark, sf001):
    return scored_feed(spark, sf001).select(
        "txn_id", "received_at", "merchant_id", "final_risk_score", "Class", "risk_label"
    ).toPandas()


@pytest.fixture(scope="module")
def request_rows(spark, sf001):
    rows = read_report_requests(spark, sf001).dropDuplicates(["request_id"]).collect()
    return {r.request_id: (list(r.merchants), 0.70 if r.threshold is None else r.threshold) for r in rows}


def _scope(pdf, merchants):
    return pdf if not merchants else pdf[pdf.merchant_id.isin(set(merchants))]


def test_scoped_kpis_match_brute_force(spark, sf001, scored_pdf, request_rows):
    got = {r.request_id: r for r in requests.scoped_kpis_by_request(spark, sf001).collect()}
    assert set(got) == set(request_rows)
    for rid, (merchants, threshold) in request_rows.items():
        scope = _scope(scored_pdf, merchants)
        r = got[rid]
        assert r.total_transactions == len(scope)
        assert r.merchants_in_scope == scope.merchant_id.nunique()
        assert r.high_risk_count == int((scope.final_risk_score >= threshold).sum())
        if len(scope):
            assert math.isclose(r.avg_risk, scope.final_risk_score.mean(), rel_tol=1e-12)
            assert math.isclose(r.fraud_rate, scope.Class.mean(), rel_tol=1e-12, abs_tol=1e-15)
        else:
            assert r.avg_risk is None and r.fraud_rate is None


def test_top_high_risk_by_request_matches_brute_force(spark, sf001, scored_pdf, request_rows):
    got = requests.top_high_risk_by_request(spark, sf001).toPandas()
    for rid, (merchants, threshold) in request_rows.items():
        scope = _scope(scored_pdf, merchants)
        flagged = scope[scope.final_risk_score >= threshold].sort_values(
            ["final_risk_score", "txn_id", "received_at"], ascending=[False, True, True]
        )
        mine = got[got.request_id == rid].sort_values("rank")
        assert list(mine.txn_id) == list(flagged.txn_id[:200])
        if len(mine):
            assert set(mine.total_flagged) == {len(flagged)}


def test_ranking_by_request_matches_global_figures(spark, sf001, request_rows):
    ranking = {r.merchant_id: r for r in reports.merchant_ranking(spark, sf001).collect()}
    got = requests.merchant_ranking_by_request(spark, sf001).toPandas()
    for rid, (merchants, _) in request_rows.items():
        expected = [m for m in sorted(ranking, key=lambda m: ranking[m]["rank"]) if not merchants or m in set(merchants)]
        mine = got[got.request_id == rid].sort_values("rank")
        assert list(mine.merchant_id) == expected
        assert list(mine["rank"]) == list(range(1, len(expected) + 1))


def test_histogram_by_request_counts_scope(spark, sf001, scored_pdf, request_rows):
    got = requests.risk_histogram_by_request(spark, sf001).toPandas()
    assert len(got) == 60 * len(request_rows)
    for rid, (merchants, _) in request_rows.items():
        scope = _scope(scored_pdf, merchants)
        bins = np.minimum(np.floor(scope.final_risk_score.to_numpy() * 60), 59).astype(int)
        expected = np.bincount(bins, minlength=60)
        mine = got[got.request_id == rid].sort_values("bin").transaction_count.to_numpy()
        assert (mine == expected).all()


def test_score_card_feed_job_writes_and_reruns(spark, sf0001):
    out = tempfile.mkdtemp(prefix="job-")
    first = jobs.run_score_card_feed(spark, sf0001, out)
    scored = spark.read.parquet(first["scored"])
    audit = {r.step: r for r in spark.read.parquet(first["cleaning_audit"]).collect()}
    quarantine = spark.read.parquet(first["quarantine"]).count()
    assert audit["labels"].rows_out == scored.count()
    assert sum(a.rows_removed for a in audit.values()) == quarantine
    before = sorted(map(tuple, scored.select("txn_id", "received_at", "final_risk_score").collect()))
    jobs.run_score_card_feed(spark, sf0001, out)
    after = sorted(map(tuple, spark.read.parquet(os.path.join(out, "scored")).select("txn_id", "received_at", "final_risk_score").collect()))
    assert before == after
    rerun = spark.read.parquet(os.path.join(out, "scored"))
    assert rerun.where("risk_label = 'HIGH' AND final_risk_score < 0.7").count() == 0
