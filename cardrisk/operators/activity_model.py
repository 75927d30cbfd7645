"""Does recent customer activity improve the fraud model on later transactions?

Two models learn from the same earlier transactions, one with the customers' activity among its
features and one without it, and are measured on the last days, which neither has seen.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.config import V_COLUMNS
from cardrisk.operators.activity import WINDOWS
from cardrisk.operators.features import scaler_divisor
from cardrisk.operators.model import fit_logistic_newton, roc_auc, with_balanced_weight

ACTIVITY = (*[f"{kind}_{w}" for kind in ("count", "amount") for w in WINDOWS], "new_merchant")
#: The features of each model.
MODELS = {"base": (*V_COLUMNS, "Amount"), "activity": (*V_COLUMNS, "Amount", *ACTIVITY)}
RECORD = "model string, trained_at timestamp_ntz, intercept double, terms array<string>, weights array<double>, means array<double>, deviations array<double>"


@dataclass(frozen=True)
class ScaledModel:
    """A logistic model of features that are each shifted by a mean and divided by a deviation."""

    name: str
    intercept: float
    terms: tuple[str, ...]
    weights: tuple[float, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def log_odds(self) -> Column:
        """The log-odds of fraud of a row that holds the features."""
        parts = zip(self.terms, self.weights, self.means, self.deviations)
        return sum(((F.col(term) - mean) / deviation * weight for term, weight, mean, deviation in parts), F.lit(self.intercept))

    def record(self, spark) -> DataFrame:
        """The model as one row to be stored."""
        now = datetime.datetime.now().replace(microsecond=0)
        return spark.createDataFrame(
            [(self.name, now, self.intercept, list(self.terms), list(self.weights), list(self.means), list(self.deviations))], RECORD
        )


def first_test_date(rows: DataFrame, days: int) -> datetime.date | None:
    """The earliest of the last ``days`` dates that have transactions."""
    dates = rows.select(F.to_date("transaction_time").alias("date")).distinct().orderBy(F.desc("date")).limit(days).collect()
    return dates[-1]["date"] if dates else None


def _fit(name: str, training: DataFrame, terms: Sequence[str], facts: dict) -> ScaledModel:
    """Fit one model on the training rows, whose class counts, means and deviations are in ``facts``."""
    scaled = [t not in V_COLUMNS for t in terms]
    means = tuple(float(facts[f"mean_{t}"]) if s else 0.0 for t, s in zip(terms, scaled))
    deviations = tuple(scaler_divisor(facts[f"sd_{t}"]) if s else 1.0 for t, s in zip(terms, scaled))
    features = [((F.col(t) - m) / d).alias(t) for t, m, d in zip(terms, means, deviations)]
    counts = {1: facts["train_frauds"], 0: facts["train_rows"] - facts["train_frauds"]}
    data = with_balanced_weight(training.select(*features, "Class"), counts).persist()
    try:
        intercept, *weights = fit_logistic_newton(data, terms, label="Class")
    finally:
        data.unpersist()
    return ScaledModel(name, intercept, tuple(terms), tuple(weights), means, deviations)


def compare_models(rows: DataFrame, test_days: int = 7) -> tuple[DataFrame, ScaledModel | None]:
    """Fit both models on all but the last ``test_days`` dates and measure them on those.

    ``rows`` are stored transactions with their Class, transaction_time and all features.  Returns
    one row per model, and the model with the larger AUC, ``base`` if they are equal.
    Where the earlier or the later rows lack a class, no AUC is known: it is null, and there is no
    better model.  Fails when a feature is infinite.
    """
    start = first_test_date(rows, test_days)
    every = MODELS["activity"]
    later = F.to_date("transaction_time") >= F.lit(start)
    earlier, fraud = ~later, F.col("Class") == 1
    facts = rows.agg(
        F.count_if(F.exists(F.array(*[F.col(c).cast("double") for c in every]), lambda x: F.abs(x) == float("inf"))).alias("infinite"),
        F.count_if(earlier).alias("train_rows"),
        F.count_if(earlier & fraud).alias("train_frauds"),
        F.count_if(later).alias("test_rows"),
        F.count_if(later & fraud).alias("test_frauds"),
        *[F.avg(F.when(earlier, F.col(c))).alias(f"mean_{c}") for c in every if c not in V_COLUMNS],
        *[F.stddev_pop(F.when(earlier, F.col(c))).alias(f"sd_{c}") for c in every if c not in V_COLUMNS],
    ).first().asDict()
    if facts["infinite"]:
        raise ValueError(f"training needs finite features, but {facts['infinite']} rows hold an infinite value")
    known = all(0 < facts[f"{part}_frauds"] < facts[f"{part}_rows"] for part in ("train", "test"))
    models = [_fit(name, rows.where(earlier), terms, facts) for name, terms in MODELS.items()] if known else []
    areas = {}
    if models:
        scores = F.explode(F.array(*[F.struct(F.lit(m.name).alias("model"), m.log_odds().alias("score")) for m in models]))
        measured = roc_auc(rows.where(later).select("Class", scores.alias("s")).select("Class", "s.*"), "score", "Class", ["model"])
        areas = {r["model"]: r["auc"] for r in measured.collect()}
    counts = [facts[c] for c in ("train_rows", "train_frauds", "test_rows", "test_frauds")]
    report = rows.sparkSession.createDataFrame(
        [(name, *counts, areas.get(name)) for name in MODELS],
        "model string, train_rows long, train_frauds long, test_rows long, test_frauds long, auc double",
    )
    return report, max(models, key=lambda m: areas[m.name], default=None)
