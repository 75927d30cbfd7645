"""How scores behave over time: live scoring replayed, drift between periods, weekly retraining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.config import V_COLUMNS, LinearModel, RuleConfig
from cardrisk.functions.ranking import running_sum_before
from cardrisk.operators.metrics import transaction_date
from cardrisk.operators.model import fit_fraud_model, probability, roc_auc
from cardrisk.operators.rules import STANDARD, amount_score, off_hours_score, rule_risk, velocity_score
from cardrisk.operators.scoring import hybrid_score, risk_label
from cardrisk.session import reliable_checkpoint

DRIFT_MEASURES = (*V_COLUMNS, "Amount", "rule_risk", "ml_probability", "final_risk_score")
#: Calendar dates in each of the two periods that drift compares.
DRIFT_DAYS = 3


def arrival_scores(df: DataFrame, models: Sequence[tuple[object, LinearModel]], config: RuleConfig = STANDARD) -> DataFrame:
    """Enriched clean rows scored with what was known when each was received.

    ``models`` pairs each model with the time it was trained; a row gets the
    newest one trained by its arrival (of equally new ones, that with the larger id).
    ``velocity_count`` is how many of the customer's rows had arrived by then.
    Rows that came before any model have no probability and no score, and are LOW.
    """
    newest_first = sorted(models, key=lambda m: (m[0], m[1].model_id), reverse=True)
    model_id, ml_probability = F.lit(None).cast("long"), F.lit(None).cast("double")
    for trained_at, model in reversed(newest_first):
        known = F.col("received_at") >= F.lit(trained_at).cast("timestamp_ntz")
        model_id = F.when(known, F.lit(model.model_id).cast("long")).otherwise(model_id)
        ml_probability = F.when(known, probability(model)).otherwise(ml_probability)
    rows = df.select(
        "txn_id", "received_at", "customer_id", "Class", model_id.alias("model_id"), ml_probability.alias("ml_probability"),
        amount_score(config).alias("_amount"), off_hours_score(config).alias("_off_hours"),
    )
    rows = reliable_checkpoint(rows)
    # one row for each customer and instant, so that running sums never gather a busy customer's rows
    instant = ["customer_id", "received_at"]
    arrived = rows.groupBy(*instant).agg(F.count(F.lit(1)).alias("_rows"))
    arrived = running_sum_before(arrived, [F.col("received_at").asc()], "_rows", ["customer_id"], "_before")
    arrived = arrived.select(*instant, (F.col("_before") + F.col("_rows")).alias("velocity_count"))
    scored = rows.join(arrived, instant).withColumn(
        "rule_risk", rule_risk("_amount", velocity_score(config, "velocity_count"), "_off_hours")
    )
    scored = scored.withColumn("final_risk_score", hybrid_score("rule_risk", "ml_probability", config))
    return scored.select(
        "txn_id", "received_at", "customer_id", "Class", "model_id", "velocity_count",
        "rule_risk", "ml_probability", "final_risk_score", risk_label("final_risk_score", config).alias("risk_label"),
    )


def drift_report(scored: DataFrame, measures: Sequence[str] = DRIFT_MEASURES, days: int = DRIFT_DAYS) -> DataFrame:
    """Per measure: its mean on the first and on the last dates, and the distance between its distributions.

    ``ks_distance`` is the Kolmogorov-Smirnov distance.  Equal values are
    counted together first; running sums over the distinct values then give
    the difference of the two shares, times both row counts, as an exact whole number.
    Periods overlap when there are few dates; without rows all figures are null.
    """
    dated = scored.withColumn("_date", transaction_date())
    dates = dated.select("_date").distinct()
    first = [r[0] for r in dates.orderBy("_date").limit(days).collect()]
    last = [r[0] for r in dates.orderBy(F.desc("_date")).limit(days).collect()]
    early, recent = F.col("_date").isin(first), F.col("_date").isin(last)
    flagged = dated.where(early | recent).select(
        *[F.col(m).cast("double").alias(m) for m in measures], early.cast("long").alias("_early"), recent.cast("long").alias("_recent")
    )
    sizes = flagged.agg(F.sum("_early").alias("early"), F.sum("_recent").alias("recent")).first()
    whole = "decimal(38,0)"
    weight = F.col("_early").cast("decimal(18,0)") * F.lit(sizes["recent"] or 0).cast("decimal(18,0)") - F.col("_recent").cast(
        "decimal(18,0)"
    ) * F.lit(sizes["early"] or 0).cast("decimal(18,0)")
    values = (
        flagged.unpivot(["_early", "_recent"], list(measures), "measure", "_value")
        .where(F.col("_value").isNotNull())
        .groupBy("measure", "_value")
        .agg(F.sum("_early").alias("_early"), F.sum("_recent").alias("_recent"))
        .withColumn("_apart", weight.cast(whole))
    )
    placed = running_sum_before(values, [F.col("_value").asc()], "_apart", ["measure"], "_before", sum_type=whole)

    def mean(rows: str):
        total = F.sum(F.when(F.col(rows) > 0, F.col("_value") * F.col(rows)))
        return F.try_divide(total, F.sum(rows).cast("double"))

    pairs = float(sizes["early"] or 0) * float(sizes["recent"] or 0)
    figures = placed.groupBy("measure").agg(
        mean("_early").alias("early_mean"),
        mean("_recent").alias("recent_mean"),
        (F.max(F.abs(F.col("_before").cast(whole) + F.col("_apart"))).cast("double") / F.lit(pairs or None).cast("double")).alias("ks_distance"),
    )
    names = scored.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, measures))).alias("measure"))
    return names.join(figures, "measure", "left")


def weekly_models(clean: DataFrame) -> tuple[list[tuple[object, LinearModel]], DataFrame]:
    """A model for each week, fitted to the clean rows received before it and tested on the week's new transactions.

    Returns the models with the Monday of their week, and one row per week but
    the first: week_start, train_rows, train_frauds, test_rows, test_frauds, auc.
    A week before which only one class was seen has no model; its auc is null, as
    is that of a week without both classes.  Rows that arrive later change no earlier week.
    """
    spark = clean.sparkSession
    week = F.date_trunc("week", F.col("received_at")).cast("date")
    rows = reliable_checkpoint(clean.withColumn("week_start", week))
    # a transaction is new in the week of its first delivery only
    first_week = rows.groupBy("txn_id").agg(F.min("week_start").alias("_first_week"))
    rows = reliable_checkpoint(rows.join(first_week, "txn_id").withColumn("_new", F.col("week_start") == F.col("_first_week")))
    fraud = F.col("Class") == 1
    per_week = rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fraud).alias("frauds"), F.count_if("_new").alias("test_rows"), F.count_if(F.col("_new") & fraud).alias("test_frauds")
    )
    models, records, tested = [], [], None
    train_rows = train_frauds = 0
    for n, w in enumerate(per_week.orderBy("week_start").collect()):
        if n:
            records.append((w["week_start"], train_rows, train_frauds, w["test_rows"], w["test_frauds"]))
            if 0 < train_frauds < train_rows:
                model = fit_fraud_model(rows.where(F.col("week_start") < F.lit(w["week_start"])), n, f"week of {w['week_start']}")
                models.append((w["week_start"], model))
                test = rows.where((F.col("week_start") == F.lit(w["week_start"])) & F.col("_new"))
                test = test.select("week_start", "Class", probability(model).alias("ml_probability"))
                tested = test if tested is None else tested.unionByName(test)
        train_rows, train_frauds = train_rows + w["rows"], train_frauds + w["frauds"]
    report = spark.createDataFrame(
        records, "week_start date, train_rows long, train_frauds long, test_rows long, test_frauds long"
    )
    if tested is None:
        return models, report.withColumn("auc", F.lit(None).cast("double"))
    auc = roc_auc(tested, "ml_probability", "Class", ["week_start"]).select("week_start", "auc")
    return models, report.join(auc, "week_start", "left")
