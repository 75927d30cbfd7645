"""Customer activity and leaking merchants against loops over every pair of transactions."""

from __future__ import annotations

import pandas as pd
import pytest

from cardrisk.operators import activity
from cardrisk.plans import deliveries
from cardrisk.plans.deliveries import current_feed

SECONDS = {"1h": 3600, "24h": 86_400, "7d": 604_800}


@pytest.fixture(scope="module")
def current(spark, sf0001):
    return current_feed(spark, sf0001).toPandas()


def test_activity_counts_every_earlier_transaction_in_its_window(spark, sf0001, current):
    found = deliveries.recent_customer_activity(spark, sf0001).toPandas().set_index("txn_id")
    assert len(found) == len(current)
    for _, rows in current.groupby("customer_id"):
        for row in rows.itertuples():
            past, got = rows[rows.transaction_time <= row.transaction_time], found.loc[row.txn_id]
            for name, seconds in SECONDS.items():
                within = past[past.transaction_time > row.transaction_time - pd.Timedelta(seconds=seconds)]
                assert (got[f"count_{name}"], got[f"amount_{name}"]) == (len(within), pytest.approx(within.Amount.sum()))
            assert got.new_merchant == (not ((past.merchant_id == row.merchant_id) & (past.transaction_time < row.transaction_time)).any())


def check_merchants(found, rows):
    exposed, victims, amounts = {}, {}, {}
    for _, own in rows.groupby("customer_id"):
        for merchant, first in own[own.Class == 0].groupby("merchant_id").Time.min().items():
            later = own[(own.Class == 1) & (own.merchant_id != merchant) & (own.Time > first)]
            exposed[merchant] = exposed.get(merchant, 0) + 1
            victims[merchant] = victims.get(merchant, 0) + bool(len(later))
            amounts[merchant] = amounts.get(merchant, 0.0) + later.Amount.sum()
    assert set(found.merchant_id) == set(exposed)
    overall = sum(victims.values()) / sum(exposed.values())
    for r in found.itertuples():
        m = r.merchant_id
        assert (r.exposed_customers, r.victims, r.later_fraud_amount) == (exposed[m], victims[m], pytest.approx(amounts[m]))
        assert r.lift == pytest.approx(victims[m] / exposed[m] / overall) if overall else pd.isna(r.lift)


def test_leaking_merchants(spark, sf0001, current):
    check_merchants(deliveries.compromised_merchants(spark, sf0001).toPandas(), current)
    often = current.assign(Class=(current.txn_id % 5 == 0).astype(int), Time=current.Time // 50_000)  # more frauds, made up, and ties
    columns = ["txn_id", "customer_id", "merchant_id", "Amount", "Class", "Time"]
    check_merchants(activity.compromised_merchants(spark.createDataFrame(often[columns])).toPandas(), often)
