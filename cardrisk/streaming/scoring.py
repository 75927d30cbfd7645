"""Scores that follow each customer's activity as the feed arrives.

Cleaning a row and most of its score depend on the row alone.  Two things do not: whether a
copy of it has come before, and how many clean rows its customer has.  Both concern one
customer.  A call to the state store costs more than the work on a row, so customers share their
state in groups: the ids already seen are stored by day of receipt, and days that arrive together share one value,
except the newest, which may go on.  A group's customers are one value too, written only while one of them is below
the velocity cut-off or when new days arrive.  When a customer reaches the cut-off, the few rows scored before are sent out again with the
new score; rows of other customers are never touched.  The results go to a change log
whose newest entries are the scored table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cardrisk.config import LinearModel, RuleConfig
from cardrisk.operators.enrich import enrich_transactions
from cardrisk.operators.quality import amount_in_range, label_is_binary, row_has_null
from cardrisk.operators.scoring import blend_counted, score_each_row
from cardrisk.streaming.changelog import current_state, publish_changes

KEY = ("txn_id", "received_at")
DETAILS = (
    "received_at timestamp_ntz, merchant_id string, transaction_time timestamp_ntz, Amount double, Class int, "
    "amount_score double, off_hours_score double, ml_probability double"
)
SCORED_COLUMNS = (
    "txn_id", "received_at", "merchant_id", "customer_id", "transaction_time", "Amount", "Class",
    "rule_risk", "ml_probability", "final_risk_score", "risk_label",
)
#: Groups into which customers are dealt by hash.
GROUPS = 4096
#: Times as text keep every microsecond.
JSON = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class CustomerActivity(StatefulProcessor):
    """Keeps one row for each payload of a group's customers, that with the smallest id, and counts them up to the cut-off."""

    def __init__(self, cutoff: int) -> None:
        self.cutoff = cutoff

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getMapState("kept", "part int", "ids string")  # by payload, which has the time of receipt
        self.customers = handle.getMapState("customers", "part int", "counts string")  # all in part 0: the part of each day, then number and waiting rows of each customer

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        days, ids, before, counts, waiting, changed, removed = {}, {}, {}, {}, {}, {}, []
        stored = self.customers.getValue((0,))
        parts, known = json.loads(stored[0]) if stored else ({}, {})
        for frame in rows:
            columns = (frame[c].tolist() for c in ("customer_id", "day", "payload", "txn_id", "details"))
            for customer, day, payload, txn_id, details in zip(*columns):
                if day not in days:
                    part = parts.get(str(day))
                    if part is not None and part not in ids:
                        ids[part] = json.loads(self.kept.getValue((part,))[0])
                    days[day] = {} if part is None else ids[part]
                if customer not in counts:
                    count, waiting[customer] = known.get(customer, (0, {}))
                    before[customer] = counts[customer] = count
                earlier = days[day].get(payload)
                if earlier is None:
                    counts[customer] += 1
                elif earlier <= txn_id:
                    continue
                else:
                    removed.append((customer, earlier, details, True))  # a copy differs in its id alone
                days[day][payload] = txn_id
                changed[payload] = (customer, txn_id, details, False)
                if before[customer] < self.cutoff:
                    waiting[customer][payload] = (txn_id, details)
        for customer, count in counts.items():
            if before[customer] >= self.cutoff:
                continue
            if count >= self.cutoff:
                changed |= {payload: (customer, *row, False) for payload, row in waiting[customer].items()}
                waiting[customer] = {}
            known[customer] = (count, waiting[customer])
        new = sorted(day for day in days if str(day) not in parts)
        for day in new:
            part = parts[str(day)] = day if day == new[-1] else new[0]
            ids.setdefault(part, {}).update(days[day])
        if new or any(count < self.cutoff for count in before.values()):
            self.customers.updateValue((0,), (json.dumps((parts, known)),))
        for part, kept in ids.items():
            self.kept.updateValue((part,), (json.dumps(kept),))
        out = pd.DataFrame([*changed.values(), *removed], columns=["customer_id", "txn_id", "details", "removed"])
        yield out.assign(customer_rows=out["customer_id"].map(counts).astype("int64"))

    def close(self) -> None:
        pass


def run_scoring_stream(stream: DataFrame, out_dir: str, model: LinearModel, config: RuleConfig) -> None:
    """Score what has arrived since the last run; a run that was stopped goes on from its checkpoint."""
    clean = stream.where(~row_has_null(stream) & amount_in_range() & label_is_binary())
    # -0.0 and 0.0 are equal, and adding 0.0 makes them the same
    payload = [F.col(f.name) + F.lit(0.0) if f.dataType.typeName() == "double" else F.col(f.name) for f in stream.schema if f.name != "txn_id"]
    digest = F.sha2(F.to_json(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(payload)]), JSON), 256)
    scored = score_each_row(enrich_transactions(clean.withColumn("payload", digest).withColumn("Class", F.col("Class").cast("int"))), model, config)
    details = F.to_json(F.struct(*[c.split()[0] for c in DETAILS.split(", ")]), JSON)
    group = F.pmod(F.xxhash64("customer_id"), F.lit(GROUPS)).alias("group")
    day = F.unix_date(F.to_date("received_at")).alias("day")
    changes = scored.select(group, "customer_id", day, "payload", "txn_id", details.alias("details")).groupBy("group").transformWithStateInPandas(
        CustomerActivity(config.velocity_cutoff),
        "customer_id string, txn_id long, details string, removed boolean, customer_rows long",
        "Update",
        "None",
    )
    facts = changes.withColumn("d", F.from_json("details", DETAILS, JSON)).drop("details").select("*", "d.*").drop("d")
    rows = blend_counted(facts, config).select(*SCORED_COLUMNS, "removed")
    publish_changes(rows, os.path.join(out_dir, "scored_log"), os.path.join(out_dir, "scored_ckpt")).awaitTermination()


def scored_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """The scored table over everything that has arrived."""
    newest = current_state(spark, os.path.join(out_dir, "scored_log"), KEY)
    return newest.where("not removed").select(*SCORED_COLUMNS)
