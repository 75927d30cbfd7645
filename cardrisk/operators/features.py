"""Model features: the standardised amount and the 29-column feature matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.config import V_COLUMNS


def amount_moments(df: DataFrame) -> tuple[int, float | None, float | None]:
    """Row count, mean and population deviation of ``Amount``, from one aggregate.

    Only these three numbers reach the driver.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("Amount").alias("mean"),
        F.stddev_pop("Amount").alias("sd"),
    ).first()
    return int(row["n"]), row["mean"], row["sd"]


def scaler_divisor(sd: float | None) -> float:
    """The deviation to divide by: 1 when it is 0 (all amounts equal) or undefined."""
    return 1.0 if sd is None or sd == 0.0 else float(sd)


def scaled_amount(mean: float, sd: float, amount: Column | str = "Amount") -> Column:
    """``(Amount - mean) / sd`` with literal statistics, dividing by 1 when ``sd`` is 0."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (a - F.lit(float(mean))) / F.lit(scaler_divisor(sd))


def standardize_amount(df: DataFrame, mean: float | None = None, sd: float | None = None) -> DataFrame:
    """Add ``Amount_scaled``, the z-score of ``Amount`` over all rows of ``df``.

    The population deviation is used (divide by the row count), or 1 when
    it is 0.  Pass ``mean`` and ``sd`` to apply a stored scaler instead.
    """
    if mean is None:
        _, mean, sd = amount_moments(df)
        mean = 0.0 if mean is None else mean
    return df.withColumn("Amount_scaled", scaled_amount(mean, sd))


def feature_matrix(
    df: DataFrame,
    mean: float | None = None,
    sd: float | None = None,
    keys: Sequence[str] = ("txn_id", "received_at"),
) -> DataFrame:
    """The model input: row keys, ``V1``..``V28``, ``Amount_scaled`` and the label ``Class``.

    ``Time`` and the ids are not features.
    """
    scaled = standardize_amount(df, mean, sd)
    return scaled.select(*keys, *V_COLUMNS, "Amount_scaled", F.col("Class").cast("int").alias("Class"))
