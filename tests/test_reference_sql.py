"""Each query that has a DuckDB statement beside it must return the same rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from cardrisk.plans import deliveries, feeds, modeling, reports, requests, transactions
from cardrisk.plans.sql import oracle_queries
from tests.frames import assert_same_rows

TABLES = ("card_txns", "feed_lines", "report_requests", "risk_models", "risk_configs")
MODULES = (transactions, reports, modeling, deliveries, feeds, requests)


def query_function(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_statement(spark, sf001, duck, name):
    expected = duck.execute(oracle_queries()[name]).fetchdf()
    actual = query_function(name)(spark, sf001).toPandas()
    assert_same_rows(actual, expected)
