"""The logistic fraud model: class weights, training and scoring.

Scoring is a plain column expression ``1 / (1 + exp(-(b + sum w_i x_i)))``
with the coefficients as literals, so it runs inside whole-stage codegen and
needs no vector column or Python code.  Training is a distributed Newton
iteration over one stored copy of the rows: the executors add up the gradient and
the Hessian of all tasks, so only class counts, the amount scaler and one sum for each
pass reach the driver, whatever the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cardrisk.config import FEATURE_COLUMNS, V_COLUMNS, LinearModel
from cardrisk.functions.expressions import nan_to_null
from cardrisk.functions.ranking import running_sum_before
from cardrisk.operators.features import scaled_amount, scaler_divisor
from cardrisk.session import reliable_checkpoint

# Largest absolute change in coefficients accepted as convergence of the fit,
# and the iteration budget.
FIT_TOLERANCE = 1e-10
FIT_MAX_ITERATIONS = 1000


def model_from_row(row: Row | dict) -> LinearModel:
    """A :class:`LinearModel` from a stored model record, matching terms by name."""
    r = row.asDict() if isinstance(row, Row) else dict(row)
    terms = list(r["terms"])
    weights = list(r["weights"])
    if len(terms) != len(weights):
        raise ValueError(f"model {r.get('model_id')}: {len(terms)} terms but {len(weights)} weights")
    by_term = dict(zip(terms, weights))
    unknown = sorted(set(terms) - set(FEATURE_COLUMNS))
    missing = [t for t in FEATURE_COLUMNS if t not in by_term]
    if unknown or missing:
        raise ValueError(f"model {r.get('model_id')}: unknown terms {unknown}, missing terms {missing}")
    return LinearModel(
        intercept=float(r["intercept"]),
        weights=tuple(float(by_term[t]) for t in FEATURE_COLUMNS),
        amount_mean=float(r["amount_mean"]),
        amount_std=float(r["amount_std"]),
        model_id=int(r["model_id"]),
        model_name=str(r.get("model_name") or f"model_{r['model_id']}"),
    )


def load_models(models: DataFrame, model_ids: Iterable[int] | None = None) -> list[LinearModel]:
    """Stored models as :class:`LinearModel` objects, ordered by ``model_id``.

    The model table is a small registry (one row per fitted model), so its
    rows are read on the driver.
    """
    if model_ids is not None:
        ids = [int(i) for i in model_ids]
        models = models.where(F.col("model_id").isin(ids))
    rows = models.orderBy("model_id").collect()
    return [model_from_row(r) for r in rows]


def load_model(models: DataFrame, model_id: int = 1) -> LinearModel:
    """One stored model by id; a missing id is an error."""
    found = load_models(models, [model_id])
    if not found:
        raise ValueError(f"no stored model with model_id {model_id}")
    return found[0]


def linear_predictor(model: LinearModel) -> Column:
    """``intercept + sum w_i x_i`` over the model's features, scaling Amount with its scaler."""
    z = F.lit(float(model.intercept))
    for name, weight in zip(model.features, model.weights):
        if name == "Amount_scaled":
            value = scaled_amount(model.amount_mean, model.amount_std)
        else:
            value = F.col(name)
        z = z + F.lit(float(weight)) * value
    return z


def probability(model: LinearModel) -> Column:
    """P(Class = 1) under ``model``: ``1 / (1 + exp(-z))``; NaN becomes null."""
    z = linear_predictor(model)
    return nan_to_null(F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


def with_reasons(df: DataFrame, model: LinearModel, most: int = 3) -> DataFrame:
    """Add ``reasons``: the terms that raise the predictor most, as (term, term_value, contribution).

    A term's contribution is its weight times its value; only positive ones
    count, the largest first, and equal ones in the order of the standard features.
    """
    value = {name: F.col(name) for name in V_COLUMNS} | {"Amount_scaled": scaled_amount(model.amount_mean, model.amount_std)}
    weight = dict(zip(model.features, model.weights))
    terms = [
        F.struct(
            (-F.lit(float(weight[name])) * value[name]).alias("order"),
            F.lit(place).alias("place"),
            F.lit(name).alias("term"),
            value[name].cast("double").alias("term_value"),
            (F.lit(float(weight[name])) * value[name]).alias("contribution"),
        )
        for place, name in enumerate(FEATURE_COLUMNS)
    ]
    raising = F.filter(F.array(*terms), lambda t: t["contribution"] > 0)
    kept = F.slice(F.sort_array(raising), 1, most)
    return df.withColumn("reasons", F.transform(kept, lambda t: F.struct(t["term"], t["term_value"], t["contribution"])))


def calibration(probabilities: DataFrame, deciles: int = 10) -> DataFrame:
    """Predicted and observed fraud rates by probability decile of each model.

    ``probabilities`` holds model_id, ml_probability and Class.  Equal
    probabilities share a decile, so rows are first reduced to one for each
    distinct probability, and running sums over these tell the decile.
    """
    known = nan_to_null(F.col("ml_probability")).isNotNull()
    equal = probabilities.where(known).groupBy("model_id", "ml_probability").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("Class") == 1).alias("_frauds")
    )
    placed = running_sum_before(equal, [F.col("ml_probability").asc()], "_rows", ["model_id"], "_before")
    sizes = equal.groupBy("model_id").agg(F.sum("_rows").alias("_n"))
    upto = (F.col("_before") + F.col("_rows")) * deciles
    placed = placed.join(sizes, "model_id").withColumn("decile", ((upto - 1 - F.pmod(upto - 1, F.col("_n"))) / F.col("_n") + 1).cast("int"))
    return placed.groupBy("model_id", "decile").agg(
        F.sum("_rows").alias("transaction_count"),
        F.sum("_frauds").alias("fraud_count"),
        F.min("ml_probability").alias("min_probability"),
        F.max("ml_probability").alias("max_probability"),
        (F.sum(F.col("ml_probability") * F.col("_rows")) / F.sum("_rows")).alias("predicted_rate"),
        (F.sum("_frauds") / F.sum("_rows")).alias("observed_rate"),
    )


def predict_fraud_probability(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``ml_probability`` under a given model."""
    return df.withColumn("ml_probability", probability(model))


def balanced_class_weights(df: DataFrame) -> DataFrame:
    """One row per label present: ``rows`` and ``weight = n / (2 * rows)``.

    The weights of all rows then sum to ``n`` and both classes weigh the same.
    """
    per_class = df.groupBy(F.col("Class").cast("int").alias("Class")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return per_class.select(
        "Class", "rows", (total.cast("double") / (F.lit(2.0) * F.col("rows"))).alias("weight")
    )


def with_balanced_weight(df: DataFrame, counts: dict[int, int], weight_col: str = "weight") -> DataFrame:
    """Attach each row's class weight as a literal-valued column."""
    n = sum(counts.values())
    w = {label: n / (2.0 * rows) for label, rows in counts.items()}
    return df.withColumn(
        weight_col,
        F.when(F.col("Class") == 1, F.lit(w.get(1, 0.0))).otherwise(F.lit(w.get(0, 0.0))),
    )


def training_summary(df: DataFrame) -> DataFrame:
    """One row: ``samples``, ``frauds`` and ``prevalence`` (null when there are no rows)."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.coalesce(F.sum(F.when(F.col("Class") == 1, 1)), F.lit(0)).cast("long").alias("frauds"),
    ).withColumn("prevalence", F.try_divide(F.col("frauds").cast("double"), F.col("samples").cast("double")))


def _newton_partials(features: Sequence[str], label: str, weight: str, beta: list[float]):
    """Per-task loss, gradient and upper half of the Hessian of the weighted log-loss at ``beta``, numbered in that order.

    Runs inside ``mapInPandas`` on Arrow batches; each task emits a few hundred
    sums, never its input rows.
    """
    import numpy as np
    import pandas as pd

    b = np.asarray(beta, dtype=float)
    k = len(b)

    def fn(batches):
        loss = 0.0
        grad = np.zeros(k)
        hess = np.zeros((k, k))
        for pdf in batches:
            x = np.column_stack([np.ones(len(pdf)), pdf[list(features)].to_numpy(dtype=float)])
            y = pdf[label].to_numpy(dtype=float)
            w = pdf[weight].to_numpy(dtype=float)
            z = x @ b
            p = 1.0 / (1.0 + np.exp(-z))
            # log(1 + exp(z)) - y z, computed without overflow
            loss += float(np.sum(w * (np.logaddexp(0.0, z) - y * z)))
            grad += x.T @ (w * (p - y))
            hess += (x * (w * p * (1.0 - p))[:, None]).T @ x
        sums = np.concatenate([[loss], grad, hess[np.triu_indices(k)]])
        yield pd.DataFrame({"position": np.arange(len(sums)), "value": sums})

    return fn


def fit_logistic_newton(
    data: DataFrame,
    features: Sequence[str],
    label: str = "label",
    weight: str = "weight",
    l2: float = 1.0,
    tol: float = FIT_TOLERANCE,
    max_iter: int = FIT_MAX_ITERATIONS,
) -> list[float]:
    """Minimise ``sum w_i logloss_i + l2/2 ||beta_features||^2`` by Newton's method.

    Each iteration is one distributed pass: the executors add up the tasks' loss,
    gradient and Hessian, and the driver uses the sums to solve a
    small (features + 1) linear system.  The objective is strictly convex,
    so the iteration converges quadratically to its unique optimum; a step
    that would raise the objective is halved.  Returns ``[intercept, *coefs]``.
    """
    import numpy as np

    k = len(features) + 1
    penalty = np.eye(k) * l2
    penalty[0, 0] = 0.0
    upper = np.triu_indices(k)

    def evaluate(beta):
        parts = data.mapInPandas(_newton_partials(features, label, weight, beta.tolist()), "position int, value double")
        sums = np.zeros(1 + k + len(upper[0]))
        for row in parts.groupBy("position").agg(F.sum("value").alias("value")).collect():
            sums[row["position"]] = row["value"]
        hess = np.zeros((k, k))
        hess[upper] = hess.T[upper] = sums[1 + k :]
        loss = float(sums[0]) + 0.5 * float(beta @ penalty @ beta)
        return loss, sums[1 : 1 + k] + penalty @ beta, hess + penalty

    beta = np.zeros(k)
    loss, grad, hess = evaluate(beta)
    for _ in range(max_iter):
        step = np.linalg.solve(hess, grad)
        scale = 1.0
        while True:
            candidate = beta - scale * step
            new_loss, new_grad, new_hess = evaluate(candidate)
            if new_loss <= loss + 1e-12 * max(1.0, abs(loss)) or scale < 1e-6:
                break
            scale /= 2.0
        moved = np.max(np.abs(candidate - beta))
        beta, loss, grad, hess = candidate, new_loss, new_grad, new_hess
        if moved < tol:
            return beta.tolist()
        if scale < 1e-6:
            break
    raise RuntimeError(f"the fit did not converge within {max_iter} iterations and a tolerance of {tol}")


def training_rows(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """What training and scoring need of clean rows, stored once, so that ``df`` is computed a single time."""
    return reliable_checkpoint(df.select(*keys, *V_COLUMNS, "Amount", F.col("Class").cast("int").alias("Class")))


def fit_fraud_model(
    rows: DataFrame,
    model_id: int = 0,
    model_name: str = "trained",
    tol: float = FIT_TOLERANCE,
    max_iter: int = FIT_MAX_ITERATIONS,
) -> LinearModel:
    """Fit the class-balanced L2 logistic model on stored rows, such as those of :func:`training_rows`.

    The objective is ``sum_i w_i * logloss_i + 0.5 * ||beta||^2`` with the
    intercept unpenalised, balanced class weights (``n / (2 * rows in the
    class)``) and raw features: ``V1``..``V28`` and the z-scored amount.  It
    is minimised exactly by :func:`fit_logistic_newton`.  One aggregate gives the class
    counts and the amount scaler.  Fails when the rows hold only one class or an infinite feature.
    """
    from pyspark import StorageLevel

    label = F.col("Class")
    infinite = F.exists(F.array(*V_COLUMNS, "Amount"), lambda x: F.abs(x) == float("inf"))
    facts = rows.agg(
        F.count_if(label == 0).alias("0"),
        F.count_if(label == 1).alias("1"),
        F.count_if(~label.isin(0, 1)).alias("other"),
        F.count_if(infinite).alias("infinite"),
        F.avg("Amount").alias("mean"),
        F.stddev_pop("Amount").alias("sd"),
    ).first()
    counts = {0: facts["0"], 1: facts["1"]}
    if not facts["0"] or not facts["1"] or facts["other"]:
        raise ValueError(f"training needs both classes 0 and 1, got row counts {counts} and {facts['other']} other rows")
    if facts["infinite"]:
        raise ValueError(f"training needs finite features, but {facts['infinite']} rows hold an infinite value")
    features = rows.select(*V_COLUMNS, scaled_amount(facts["mean"], facts["sd"]).alias("Amount_scaled"), "Class")
    data = with_balanced_weight(features, counts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        beta = fit_logistic_newton(data, FEATURE_COLUMNS, label="Class", tol=tol, max_iter=max_iter)
    finally:
        data.unpersist()
    return LinearModel(
        intercept=float(beta[0]),
        weights=tuple(float(v) for v in beta[1:]),
        amount_mean=float(facts["mean"]),
        amount_std=scaler_divisor(facts["sd"]),
        model_id=model_id,
        model_name=model_name,
    )


def train_fraud_model(df: DataFrame, tol: float = FIT_TOLERANCE, max_iter: int = FIT_MAX_ITERATIONS) -> LinearModel:
    """Fit the model on all rows of ``df``, which are computed once."""
    return fit_fraud_model(training_rows(df), tol=tol, max_iter=max_iter)


def coefficients_frame(spark, model: LinearModel) -> DataFrame:
    """The model as 30 rows ``(position, term, coefficient)``; position 0 is the intercept."""
    rows = [(0, "intercept", float(model.intercept))]
    rows += [(i + 1, name, float(w)) for i, (name, w) in enumerate(zip(model.features, model.weights))]
    return spark.createDataFrame(rows, "position int, term string, coefficient double")


def model_record(spark, model: LinearModel, trained_at=None) -> DataFrame:
    """The model as one stored-model row (the layout of the model registry)."""
    import datetime as _dt

    trained_at = trained_at or _dt.datetime.now().replace(microsecond=0)
    return spark.createDataFrame(
        [
            (
                int(model.model_id),
                model.model_name,
                trained_at,
                float(model.intercept),
                list(model.features),
                [float(w) for w in model.weights],
                float(model.amount_mean),
                float(model.amount_std),
            )
        ],
        "model_id bigint, model_name string, trained_at timestamp_ntz, intercept double, "
        "terms array<string>, weights array<double>, amount_mean double, amount_std double",
    )


def train_and_score(df: DataFrame, keys: Sequence[str] = ("txn_id", "received_at")) -> tuple[LinearModel, DataFrame]:
    """Fit on all rows of ``df`` and score those same rows (no hold-out).

    Returns the fitted model (with its scaler) and ``keys``, ``Amount_scaled``
    and ``ml_probability`` per row.
    """
    rows = training_rows(df, keys)
    model = fit_fraud_model(rows)
    scored = rows.select(
        *keys,
        scaled_amount(model.amount_mean, model.amount_std).alias("Amount_scaled"),
        probability(model).alias("ml_probability"),
    )
    return model, scored


def roc_auc(scored: DataFrame, score_col: str, label_col: str = "Class", group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group: the chance a fraud outscores a legitimate row, ties counting half.

    Rows are first counted per distinct score (a hash aggregate).  The number
    of legitimate rows strictly below each score is a running sum over the
    distinct scores, computed slice by slice on range-partitioned data
    (:func:`cardrisk.functions.ranking.running_sum_before`), so no group's
    scores are gathered into one task.
    """
    from cardrisk.functions.ranking import running_sum_before

    group_cols = list(group_cols)
    label = F.col(label_col)
    per_score = scored.where(F.col(score_col).isNotNull()).groupBy(*group_cols, score_col).agg(
        F.count_if(label == 1).cast("long").alias("_pos"),
        F.count_if(label == 0).cast("long").alias("_neg"),
    )
    pairs = running_sum_before(per_score, [F.col(score_col).asc()], "_neg", group_cols, out_col="_neg_below")
    contrib = F.col("_pos").cast("double") * (F.col("_neg_below").cast("double") + F.col("_neg") * F.lit(0.5))
    agg = pairs.groupBy(*group_cols).agg(
        (F.sum("_pos") + F.sum("_neg")).cast("long").alias("rows"),
        F.sum("_pos").cast("long").alias("frauds"),
        F.sum("_neg").cast("long").alias("_legit"),
        F.sum(contrib).alias("_u"),
    )
    auc = F.when(
        (F.col("frauds") > 0) & (F.col("_legit") > 0),
        F.col("_u") / (F.col("frauds").cast("double") * F.col("_legit").cast("double")),
    )
    return agg.select(*group_cols, "rows", "frauds", auc.alias("auc"))
