"""The summary table must give the same reports as the scored rows it sums up."""

from __future__ import annotations

import pytest

from cardrisk.operators import cube, metrics
from cardrisk.plans import jobs
from cardrisk.plans.common import scored_table
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return scored_table(spark, sf001)


@pytest.fixture(scope="module")
def table(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("cube"))
    jobs.run_risk_cube(spark, sf001, folder)
    return spark.read.parquet(jobs.run_risk_cube(spark, sf001, folder)["risk_cube"])


@pytest.mark.parametrize("merchants", [(), ("MRC_007", "MRC_042"), ("nobody",)])
def test_reports_from_the_table_equal_those_from_scored_rows(scored, table, merchants):
    rows = metrics.filter_merchants(scored, merchants)
    for threshold in (0.0, 0.35, 0.7, 1.0):
        assert_same_rows(cube.cube_kpis(table, merchants, threshold).toPandas(), metrics.kpi_snapshot(rows, threshold).toPandas())
    assert_same_rows(cube.cube_daily_trend(table, merchants).toPandas(), metrics.daily_risk_trend(rows).toPandas())
    assert_same_rows(cube.cube_merchant_ranking(table, merchants).toPandas(), metrics.merchant_ranking(rows).toPandas())
    assert_same_rows(cube.cube_histogram(table, merchants).toPandas(), metrics.risk_histogram(rows).toPandas())


def test_steps_add_up_to_the_threshold_sweep(scored, table):
    for step, row in enumerate(metrics.threshold_sweep(scored).orderBy("threshold").collect()):
        cells = table.where(table.step >= step).agg({"transaction_count": "sum", "fraud_count": "sum"}).first()
        assert (cells["sum(transaction_count)"] or 0, cells["sum(fraud_count)"] or 0) == (row.flagged, row.frauds_flagged)


def test_other_thresholds_and_missing_scores(spark):
    rows = "merchant_id string, transaction_time timestamp_ntz, final_risk_score double, Amount double, Class int"
    made = spark.sql("select 'A' merchant_id, timestamp_ntz'2024-01-01 10:00' transaction_time, explode(array(null, double('NaN'), 1.0D, 0.05D)) final_risk_score, 2.5D Amount, 1 Class")
    found = {r.step: r for r in cube.risk_cube(made).collect()}
    assert set(found) == {None, 1, 20} and found[20].bin == 59
    assert (found[None].bin, found[None].transaction_count, found[None].score_sum, found[None].fraud_amount) == (None, 2, None, 5.0)
    assert cube.risk_cube(spark.createDataFrame([], rows)).count() == 0
    with pytest.raises(ValueError):
        cube.cube_kpis(made, (), 0.33)
