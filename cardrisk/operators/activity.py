"""What customers did just before a transaction, and what befell them after one.

Both ask for counts and sums over the transactions of one customer up to some instant.
:func:`totals_until` answers any number of such questions with running sums over
sorted slices, so it takes one pass however long the time span is, and a
customer with very many transactions is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.expressions import safe_ratio
from cardrisk.functions.ranking import running_sum_before

HOUR = 3_600_000_000
#: Length of each window in microseconds.
WINDOWS = {"1h": HOUR, "24h": 24 * HOUR, "7d": 168 * HOUR}
MONEY = "decimal(38,10)"


def instant() -> Column:
    """The time of a transaction in whole microseconds after the base."""
    return F.rint(F.col("Time") * 1_000_000).cast("long").alias("at")


def totals_until(rows: DataFrame, questions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``questions`` (keys, at, ...) with ``count`` and ``amount``: the rows (keys, at, Amount) of the same keys not later than ``at``."""
    asked = questions.withColumn("_asks", F.lit(1)).withColumn("_one", F.lit(0)).withColumn("_amount", F.lit(0).cast(MONEY))
    given = rows.select(*keys, "at", F.lit(0).alias("_asks"), F.lit(1).alias("_one"), F.col("Amount").cast(MONEY).alias("_amount"))
    events = asked.unionByName(given, allowMissingColumns=True)
    order = [F.col("at"), F.col("_asks")]  # a question counts all rows of its instant; the order among equals changes nothing
    counted = running_sum_before(events, order, "_one", keys, "count")
    summed = running_sum_before(counted, order, "_amount", keys, "amount", sum_type=MONEY)
    return summed.where("_asks = 1").select(*questions.columns, "count", "amount")


def recent_customer_activity(current: DataFrame) -> DataFrame:
    """Per transaction: its customer's transactions and amounts in the hour, day and week up to it, and whether the merchant is new to them.

    ``current`` holds clean transactions, one row each, with their transaction_time.  A
    window includes the transaction itself and others at the same instant.
    """
    rows = current.select("txn_id", "customer_id", "merchant_id", "transaction_time", "Amount", instant())
    starts = [F.struct(F.lit(name).alias("window"), (F.col("at") - length).alias("at")) for name, length in {"now": 0, **WINDOWS}.items()]
    questions = rows.select("txn_id", "customer_id", F.explode(F.array(*starts)).alias("q")).select("txn_id", "customer_id", "q.*")
    totals = totals_until(rows, questions, ["customer_id"])

    def until(window: str, value: str) -> Column:
        return F.max(F.when(F.col("window") == window, F.col(value)))

    within = totals.groupBy("txn_id").agg(
        *[(until("now", "count") - until(w, "count")).alias(f"count_{w}") for w in WINDOWS],
        *[(until("now", "amount") - until(w, "amount")).cast("double").alias(f"amount_{w}") for w in WINDOWS],
    )
    first = rows.groupBy("customer_id", "merchant_id").agg(F.min("at").alias("_first"))
    joined = rows.join(within, "txn_id").join(first, ["customer_id", "merchant_id"])
    figures = [f"{kind}_{w}" for kind in ("count", "amount") for w in WINDOWS]
    return joined.select("txn_id", "customer_id", "merchant_id", "transaction_time", *figures, (F.col("at") == F.col("_first")).alias("new_merchant"))


def compromised_merchants(current: DataFrame) -> DataFrame:
    """Per merchant: how many of its customers suffer fraud elsewhere afterwards, against the rate over all merchants.

    A customer is exposed from its first legitimate transaction at the merchant.  Later frauds
    elsewhere are all its later frauds less those at the merchant itself.
    """
    rows = current.select("customer_id", "merchant_id", "Amount", "Class", instant())
    frauds = rows.where("Class = 1")
    exposed = rows.where("Class = 0").groupBy("customer_id", "merchant_id").agg(F.min("at").alias("at"))
    later = None
    for keys, sign in ((["customer_id"], 1), (["customer_id", "merchant_id"], -1)):
        all_ = frauds.groupBy(*keys).agg(F.count("*").alias("_count"), F.sum(F.col("Amount").cast(MONEY)).alias("_amount"))
        after = totals_until(frauds, exposed, keys).join(all_, keys)
        part = after.select("customer_id", "merchant_id", *[(sign * (F.col(f"_{c}") - F.col(c))).cast(MONEY).alias(c) for c in ("count", "amount")])
        later = part if later is None else later.unionByName(part)
    later = later.groupBy("customer_id", "merchant_id").agg(F.sum("count").alias("count"), F.sum("amount").alias("amount"))
    merchants = exposed.join(later, ["customer_id", "merchant_id"], "left").groupBy("merchant_id").agg(
        F.count("*").alias("exposed_customers"),
        F.count_if(F.col("count") > 0).alias("victims"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("later_fraud_amount"),
    )
    total = merchants.agg(F.sum("victims").alias("_victims"), F.sum("exposed_customers").alias("_exposed"))
    rate = safe_ratio("victims", "exposed_customers")
    return merchants.crossJoin(F.broadcast(total)).select(  # one row
        "merchant_id", "exposed_customers", "victims", "later_fraud_amount",
        rate.alias("victim_rate"), F.try_divide(rate, safe_ratio("_victims", "_exposed")).alias("lift"),
    )
