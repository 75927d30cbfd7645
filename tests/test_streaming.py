"""Streamed tables against their batch counterparts, with a stop and a restart on the way."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardrisk.plans import deliveries, feeds, transactions
from cardrisk.plans.common import stored_config, stored_model
from cardrisk.sources.tables import read_feed_lines, read_transactions
from cardrisk.streaming import jobs, scoring
from tests.frames import assert_same_rows

PARTS = 3


@pytest.fixture(scope="module")
def arrivals(spark, sf0001, tmp_path_factory):
    """Writes the n-th third of the feed, in the order of arrival, to a folder that streams read."""
    folder = str(tmp_path_factory.mktemp("arrivals"))
    feed = read_transactions(spark, sf0001)
    times = sorted(r[0] for r in feed.select("received_at").collect())
    cuts = [None, *(times[len(times) * i // PARTS] for i in range(1, PARTS)), None]

    def arrive(name: str, part: int) -> str:
        low, high = cuts[part], cuts[part + 1]
        rows = feed.where((F.lit(low is None) | (F.col("received_at") >= F.lit(low))) & (F.lit(high is None) | (F.col("received_at") < F.lit(high))))
        rows.repartition(2).write.mode("append").parquet(f"{folder}/{name}/part{part}")
        return f"{folder}/{name}/*"

    return arrive


def streamed(spark, sf0001, arrivals, name, run):
    """Run a job after each part has arrived, and once more with nothing new."""
    schema = read_transactions(spark, sf0001).schema
    for part in (*range(PARTS), None):
        source = arrivals(name, part) if part is not None else source
        run(jobs.read_arrivals(spark, source, schema))


def test_scores_follow_the_customers_activity(spark, sf0001, arrivals, tmp_path):
    model, config = stored_model(spark, sf0001), stored_config(spark, sf0001)
    out = str(tmp_path)
    streamed(spark, sf0001, arrivals, "scores", lambda stream: scoring.run_scoring_stream(stream, out, model, config))
    wanted = transactions.score_transactions(spark, sf0001).select(*scoring.SCORED_COLUMNS).toPandas()
    assert_same_rows(scoring.scored_so_far(spark, out).toPandas(), wanted)
    log = spark.read.parquet(f"{out}/scored_log")
    again = log.groupBy("txn_id", "received_at").agg(F.countDistinct("final_risk_score").alias("scores")).where("scores > 1").count()
    assert again > 0 and log.where("removed").count() > 0


def test_the_latest_delivery_wins(spark, sf0001, arrivals, tmp_path):
    out = str(tmp_path)
    streamed(spark, sf0001, arrivals, "upserts", lambda stream: jobs.run_upsert_stream(stream, out))
    wanted = deliveries.upsert_transactions(spark, sf0001)
    assert_same_rows(jobs.current_upserts(spark, out, wanted.columns).toPandas(), wanted.toPandas())


def test_the_audit_counts_everything_that_arrived(spark, sf0001, arrivals, tmp_path):
    out = str(tmp_path)
    streamed(spark, sf0001, arrivals, "audit", lambda stream: jobs.run_cleaning_stream(stream, out))
    assert_same_rows(jobs.running_audit(spark, out).toPandas(), transactions.cleaning_audit(spark, sf0001).toPandas())


def test_landed_files_are_parsed_once(spark, sf0001, tmp_path):
    lines = read_feed_lines(spark, sf0001)
    middle = sorted(r[0] for r in lines.select("landed_at").distinct().collect())[5]
    for name, part in (("a", lines.where(F.col("landed_at") < F.lit(middle))), ("b", lines.where(F.col("landed_at") >= F.lit(middle)))):
        part.coalesce(1).write.parquet(f"{tmp_path}/lines/{name}")
        for _ in range(2):
            jobs.run_feed_file_stream(jobs.read_arrivals(spark, f"{tmp_path}/lines/*", lines.schema), f"{tmp_path}/out")
    assert_same_rows(jobs.ingested_rows(spark, f"{tmp_path}/out").toPandas(), feeds.ingest_feed_files(spark, sf0001).toPandas())


class CountedStates:
    """Keeps state in dictionaries and counts the calls, each of which is a message to the state store in a stream."""

    def __init__(self):
        self.calls = 0

    def getMapState(self, name, *schemas):
        return CountedState(self)

    getValueState = getMapState


class CountedState:
    def __init__(self, states):
        self.states, self.values = states, {}

    def getValue(self, key):
        self.states.calls += 1
        return self.values.get(key)

    def updateValue(self, key, value):
        self.states.calls += 1
        self.values[key] = value


def test_state_is_read_and_written_once_for_many_rows():
    states, activity = CountedStates(), scoring.CustomerActivity(10)
    activity.init(states)

    def scored(ids, payloads, customer="a"):  # made up for this test
        rows = pd.DataFrame({"customer_id": customer, "day": 1, "payload": payloads, "txn_id": ids, "details": "{}"})
        (out,) = activity.handleInputRows((0,), iter([rows]), None)
        return sorted(out[["txn_id", "removed", "customer_rows"]].itertuples(index=False, name=None))

    assert scored([5, 6], ["p5", "p6"]) == [(5, False, 2), (6, False, 2)]
    assert scored([4, 7], ["p5", "p6"]) == [(4, False, 2), (5, True, 2)]  # of copies, the smallest id stays
    before = states.calls
    many = list(range(100, 1100))
    assert scored(many, [f"p{i}" for i in many]) == [(i, False, 1002) for i in (4, 6, *many)]  # the earlier rows again
    assert states.calls - before <= 4
    assert [row[:2] for row in scored([3, 2000], ["p100", "p2000"])] == [(3, False), (100, True), (2000, False)]


def test_many_customers_of_a_group_are_read_and_written_together():
    states, activity = CountedStates(), scoring.CustomerActivity(3)
    activity.init(states)
    ids = list(range(500))
    for batch in range(3):  # made up for this test
        rows = pd.DataFrame({"customer_id": [f"c{i}" for i in ids], "day": 1, "txn_id": [1000 * batch + i for i in ids], "details": "{}"})
        rows["payload"] = "p" + rows["txn_id"].astype(str)
        before = states.calls
        (out,) = activity.handleInputRows((0,), iter([rows]), None)
        assert states.calls - before <= 4
    assert len(out) == 1500 and set(out["customer_rows"]) == {3}  # at the cut-off, the earlier rows come again


def test_days_that_arrive_together_are_stored_together():
    states, activity = CountedStates(), scoring.CustomerActivity(3)
    activity.init(states)

    def arrive(days, first_id):  # made up for this test
        rows = pd.DataFrame({"customer_id": "a", "day": days, "payload": [f"p{d}" for d in days], "details": "{}"})
        before = states.calls
        (out,) = activity.handleInputRows((0,), iter([rows.assign(txn_id=range(first_id, first_id + len(days)))]), None)
        return states.calls - before, len(out)

    calls, rows = arrive(list(range(30)), 100)
    assert calls <= 6 and rows == 30
    calls, rows = arrive(list(range(29, 60)), 200)  # the newest day goes on with a copy that has a larger id
    assert calls <= 6 and rows == 30
    assert arrive([3, 29, 45, 59], 300)[1] == 0  # copies of every part are known
    assert arrive([3, 45], 1)[1] == 4  # smaller ids replace the ones kept
