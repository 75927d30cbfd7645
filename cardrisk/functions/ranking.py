"""Distributed running sums and ranks over a total order.

A window with no partition key moves every row into one task.  Instead the
rows are range-partitioned on the sort key (balanced, sampled boundaries),
each task computes running sums over its own sorted slice, and the per-slice
totals -- one small row per (slice, group) -- are turned into offsets that
are joined back.  The ranged frame is checkpointed so that both passes
see the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import reliable_checkpoint

_PID = "_slice"
_LOCAL = "_local_before"


def running_sum_before(
    df: DataFrame,
    order: Sequence[Column],
    value_col: str | None = None,
    group_cols: Sequence[str] = (),
    out_col: str = "sum_before",
    slices: int | None = None,
    sum_type: str = "long",
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` (or the row count) over rows before this one.

    Rows are ordered by ``order`` within each group of ``group_cols``; the
    order should be total (unique), so "before" is well defined.  Sums are
    exact: ``sum_type`` is ``long``, or a decimal for larger values.
    """
    group_cols = list(group_cols)
    spark = df.sparkSession
    if slices is None:
        slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    value = F.col(value_col).cast(sum_type) if value_col else F.lit(1).cast(sum_type)
    sort_keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    ranged = (
        df.withColumn("_w", value)
        .repartitionByRange(slices, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(_PID, F.spark_partition_id())
    )
    ranged = reliable_checkpoint(ranged)

    totals = ranged.groupBy(_PID, *group_cols).agg(F.sum("_w").alias("_slice_total"))
    prior = Window.partitionBy(*(group_cols or [F.lit(1)])).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID, *group_cols, F.coalesce(F.sum("_slice_total").over(prior), F.lit(0)).cast(sum_type).alias("_offset")
    )

    own = Window.partitionBy(_PID, *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn(_LOCAL, F.coalesce(F.sum("_w").over(own), F.lit(0)))
    joined = local.join(offsets, on=[_PID, *group_cols], how="left")
    return joined.withColumn(out_col, (F.col("_offset") + F.col(_LOCAL)).cast(sum_type)).drop(
        _PID, _LOCAL, "_offset", "_w"
    )


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank_col`` by a total order, without gathering rows in one task."""
    ranked = running_sum_before(df, order, None, group_cols, out_col="_before")
    return ranked.withColumn(rank_col, (F.col("_before") + 1).cast("long")).drop("_before")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_cols: Sequence[str],
    salts: int = 16,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), exactly.

    First each (group, salt) slice keeps its own top ``k`` -- the salt is a
    hash of ``salt_cols`` -- so a hot group is sorted by ``salts`` tasks;
    then each group keeps the top ``k`` of at most ``k * salts`` survivors.
    """
    group_cols = list(group_cols)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts)).alias("_salt")
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    second = Window.partitionBy(*(group_cols or [F.lit(1)])).orderBy(*order)
    return survivors.withColumn("_r", F.row_number().over(second)).where(F.col("_r") <= k).drop("_r")
