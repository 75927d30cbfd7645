"""Calibration, flag reasons and failing fits, against brute force over small made-up rows."""

from __future__ import annotations

import math

import pytest

from cardrisk.config import FEATURE_COLUMNS, V_COLUMNS, LinearModel
from cardrisk.operators.model import calibration, train_fraud_model, with_reasons


def test_calibration_shares_deciles_between_equal_probabilities(spark):
    rows = [(m, float("nan") if i == 0 else (i * 7 % 23) / 23, int(i % 5 == 0)) for m in (1, 2) for i in range(100 * m)]
    frame = spark.createDataFrame(rows + [(1, None, 0)], "model_id long, ml_probability double, Class int")
    found = {(r.model_id, r.decile): r for r in calibration(frame).collect()}
    for m in (1, 2):
        own = [(p, c) for model, p, c in rows if model == m and not math.isnan(p)]
        groups: dict = {}
        for p, c in own:
            upto = sum(q <= p for q, _ in own)
            groups.setdefault(-(-10 * upto // len(own)), []).append((p, c))
        assert {d for model, d in found if model == m} == set(groups)
        for decile, members in groups.items():
            r = found[m, decile]
            assert (r.transaction_count, r.fraud_count) == (len(members), sum(c for _, c in members))
            assert (r.min_probability, r.max_probability) == (min(members)[0], max(members)[0])
            assert r.predicted_rate == pytest.approx(sum(p for p, _ in members) / len(members))
            assert r.observed_rate == r.fraud_count / r.transaction_count


def test_reasons_are_the_largest_positive_terms(spark):
    weights = {name: 0.0 for name in FEATURE_COLUMNS} | {"V1": 1.0, "V2": -1.0, "V3": 2.0, "V4": 1.0, "Amount_scaled": 0.5}
    model = LinearModel(0.0, tuple(weights[n] for n in FEATURE_COLUMNS), 10.0, 2.0)
    values = [{"V1": 3.0, "V2": -3.0, "V3": 1.0, "V4": 3.0, "Amount": 10.0}, {"V1": -1.0, "V2": 1.0, "V3": 0.0, "V4": 0.0, "Amount": 14.0}]
    rows = [tuple(v.get(c, 0.0) for c in (*V_COLUMNS, "Amount")) for v in values]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in (*V_COLUMNS, "Amount")))
    first, second = [[tuple(x) for x in r.reasons] for r in with_reasons(frame, model).collect()]
    assert first == [("V1", 3.0, 3.0), ("V2", -3.0, 3.0), ("V4", 3.0, 3.0)]
    assert second == [("Amount_scaled", 2.0, 1.0)]


def feed(spark, **changed):
    rows = [tuple(float((i * (k + 3)) % 11) for k in range(28)) + (float(i), i % 2) for i in range(60)]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in (*V_COLUMNS, "Amount")) + ", Class int")
    return frame.selectExpr(*[f"{changed.get(c, c)} as {c}" for c in frame.columns])


def test_training_names_what_is_wrong(spark):
    with pytest.raises(ValueError, match="infinite"):
        train_fraud_model(feed(spark, V3="if(Amount = 5, double('infinity'), V3)"))
    with pytest.raises(RuntimeError, match="converge"):
        train_fraud_model(feed(spark), max_iter=1)
