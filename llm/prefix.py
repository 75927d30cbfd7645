"""Running sums over rows in a hash-random order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of the 64-bit hash order into which each group is cut.
RANGES = 4096


def random_key(seed: int, *columns: str) -> Column:
    """A reproducible random key of a row: a hash of ``columns`` and ``seed``."""
    return F.xxhash64(F.lit(seed), *columns)


def sum_before(df: DataFrame, group: list[str], key: str, ties: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that come before, by ``key`` and ``ties``.

    ``key`` is a hash, so equal ranges of it hold about equally many rows.  Each
    range of each group is sorted by itself; the ranges' own totals, at most
    RANGES rows for a group, are summed up and added to what each range starts with.
    Null is a group of its own.
    """
    ranged = df.withColumn("_range", F.shiftrightunsigned(F.col(key), 52))
    totals = ranged.groupBy(*group, "_range").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(g).alias(f"_{g}") for g in group], F.col("_range").alias("_of"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")
    )
    same = F.col("_range") == F.col("_of")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    within = Window.partitionBy(*group, "_range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (
        summed.join(starts, same)
        .withColumn(out, F.col("_start") + F.col("_within"))
        .drop("_range", "_of", "_start", "_within", *[f"_{g}" for g in group])
    )
