"""The fraud model with and without customer activity, against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.config import V_COLUMNS
from cardrisk.operators.activity_model import MODELS, compare_models
from cardrisk.plans import jobs
from cardrisk.plans.deliveries import current_features


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return current_features(spark, sf001)


def test_models_are_optimal_and_their_areas_exact(spark, rows, sf001, tmp_path):
    found = {r.model: r for r in jobs.run_train_with_activity(spark, sf001, str(tmp_path)).collect()}
    assert set(found) == set(MODELS)
    better = max(found.values(), key=lambda r: r.auc)
    (record,) = spark.read.parquet(str(tmp_path / "model")).collect()
    assert record.model == better.model and tuple(record.terms) == MODELS[better.model]

    table = rows.toPandas()
    dates = table["transaction_time"].dt.date
    later = dates.isin(sorted(dates.unique())[-7:]).to_numpy()
    y = table["Class"].to_numpy()
    assert (better.train_rows, better.train_frauds) == ((~later).sum(), y[~later].sum())
    assert (better.test_rows, better.test_frauds) == (later.sum(), y[later].sum())

    x = table[record.terms].to_numpy(float)
    own = [i for i, t in enumerate(record.terms) if t not in V_COLUMNS]
    spread = x[~later][:, own].std(axis=0)
    x[:, own] = (x[:, own] - x[~later][:, own].mean(axis=0)) / np.where(spread == 0, 1, spread)
    weights = np.array(record.weights)
    odds = record.intercept + x @ weights
    share = np.where(y == 1, 0.5 / y[~later].mean(), 0.5 / (1 - y[~later].mean()))
    error = (share * (1 / (1 + np.exp(-odds)) - y))[~later]
    assert np.abs(error.sum()) < 1e-4 and np.abs(x[~later].T @ error + weights).max() < 1e-4  # no slope is left

    bad, good = odds[later & (y == 1)], odds[later & (y == 0)]
    wins = (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2
    assert better.auc == pytest.approx(wins, abs=1e-6)


def test_one_class_no_rows_and_infinite_features(rows):
    report, better = compare_models(rows.where("Class = 0"))
    assert better is None and [r.auc for r in report.collect()] == [None, None]
    report, better = compare_models(rows.limit(0))
    assert better is None and [r.train_rows for r in report.collect()] == [0, 0]
    with pytest.raises(ValueError, match="infinite"):
        compare_models(rows.withColumn("V3", F.lit(float("inf"))))
