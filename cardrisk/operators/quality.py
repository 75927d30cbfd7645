"""Data-quality operators: schema check, null and duplicate removal, range filters.

Cleaning runs four steps in a fixed order -- nulls, duplicates, amounts,
labels -- and every removed row is charged to the first step that rejects it.

Duplicates are rows equal on every column but the row key.  They are found
with one hash aggregate over the payload columns, whose partial (map-side)
step collapses repeated rows before the shuffle, so a key or a group of
copies holding a large share of the feed does not become one hot task.
Rows holding a null are collapsed into a single group by masking their
payload, so the same aggregate also yields the per-step audit counts.  The
payload is grouped as one struct key, which keeps the generated code of the
aggregate small however many columns the feed has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.config import CLEANING_STEPS, MAX_AMOUNT, MIN_AMOUNT, REQUIRED_COLUMNS
from cardrisk.functions.expressions import any_null_or_nan

DEFAULT_KEYS: tuple[str, ...] = ("txn_id",)

_NULL_FLAG = "_has_null"
_KEEP = "_keep"
_COPIES = "_copies"
_PAYLOAD = "_payload"


def missing_required_columns(columns: Sequence[str]) -> list[str]:
    """Required columns absent from ``columns``, in the order of REQUIRED_COLUMNS; names are case-sensitive."""
    present = set(columns)
    return [c for c in REQUIRED_COLUMNS if c not in present]


def validate_schema(df: DataFrame) -> DataFrame:
    """Fail with a ``ValueError`` listing every missing required column; else return ``df``.

    Only ``df.columns`` is read, so no Spark job runs.  Extra columns pass.
    """
    missing = missing_required_columns(df.columns)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def row_has_null(df: DataFrame) -> Column:
    """True when any column of the row is null, or NaN for a floating column."""
    return any_null_or_nan([(name, dtype) for name, dtype in df.dtypes])


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no null and no NaN in any column; infinity is a value and stays.

    Repeated rows stay repeated.  ``na.drop`` is a single codegen'd filter.
    """
    return df.na.drop(how="any")


def amount_in_range(amount: Column | str = "Amount") -> Column:
    """``MIN_AMOUNT <= Amount <= MAX_AMOUNT``; NaN and infinity fail."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (a >= F.lit(MIN_AMOUNT)) & (a <= F.lit(MAX_AMOUNT)) & ~F.isnan(a)


def label_is_binary(label: Column | str = "Class") -> Column:
    """``Class`` is exactly 0 or 1 (so 0.5, 2 and -1 fail)."""
    c = F.col(label) if isinstance(label, str) else label
    return c.isin(0.0, 1.0)


def filter_amount_range(df: DataFrame) -> DataFrame:
    """Keep rows with 0 <= Amount <= 50000."""
    return df.where(amount_in_range())


def filter_binary_labels(df: DataFrame) -> DataFrame:
    """Keep rows whose Class is 0 or 1, then make Class an integer."""
    return df.where(label_is_binary()).withColumn("Class", F.col("Class").cast("int"))


def drop_duplicate_rows(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per set of rows equal on every column but ``keys``, carrying the smallest key.

    For the comparison null equals null, NaN equals NaN and -0.0 equals 0.0
    (Spark normalises floating grouping keys).  The rows are not cleaned first.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    grouped = df.groupBy(F.struct(*payload).alias(_PAYLOAD)).agg(_smallest(keys).alias(_KEEP))
    return grouped.select(*_restore(df.columns, keys))


def _restore(columns: Sequence[str], keys: Sequence[str]) -> list[Column]:
    return [
        F.col(f"{_KEEP}.{c}").alias(c) if c in keys else F.col(f"{_PAYLOAD}.{c}").alias(c) for c in columns
    ]


def feed_groups(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, null_flag: str | None = None) -> DataFrame:
    """The feed grouped by payload, the core of cleaning and of its audit.

    One row per set of null-free rows equal on every column but ``keys``,
    with ``_keep`` (the smallest key) and ``_copies`` (how many rows); all
    rows holding a null or NaN collapse into one row flagged ``_has_null``.
    ``null_flag`` names a boolean column to use as the null test instead
    (it is not part of the payload).
    """
    keys = list(keys)
    if null_flag is not None:
        test = F.col(null_flag)
        df = df.withColumn(_NULL_FLAG, test).drop(null_flag)
        payload = [(c, t) for c, t in df.dtypes if c not in keys and c != _NULL_FLAG]
        flagged = df
    else:
        payload = [(c, t) for c, t in df.dtypes if c not in keys]
        flagged = df.withColumn(_NULL_FLAG, row_has_null(df))
    payload_struct = F.struct(*[F.col(c) for c, _ in payload])
    masked = F.when(F.col(_NULL_FLAG), F.lit(None).cast(payload_struct_type(df, payload))).otherwise(payload_struct)
    return (
        flagged.select(masked.alias(_PAYLOAD), F.col(_NULL_FLAG), *keys)
        .groupBy(_PAYLOAD, _NULL_FLAG)
        .agg(_smallest(keys).alias(_KEEP), F.count(F.lit(1)).alias(_COPIES))
    )


def _smallest(keys: Sequence[str]) -> Column:
    """The smallest key as a struct; a single plain key lets Spark aggregate by hash, without a sort."""
    return F.struct(F.min(keys[0]).alias(keys[0])) if len(keys) == 1 else F.min(F.struct(*keys))


def payload_struct_type(df: DataFrame, payload: Sequence[tuple[str, str]]):
    """The struct type of the payload columns, for a typed null of the whole payload."""
    from pyspark.sql.types import StructType

    fields = {f.name: f for f in df.schema.fields}
    return StructType([fields[c] for c, _ in payload])


def clean_from_groups(groups: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Clean rows from :func:`feed_groups`: survivors of all four steps, Class as int."""
    amount = F.col(f"{_PAYLOAD}.Amount")
    label = F.col(f"{_PAYLOAD}.Class")
    kept = groups.where(~F.col(_NULL_FLAG) & amount_in_range(amount) & label_is_binary(label))
    out = kept.select(*_restore(columns, keys))
    return out.withColumn("Class", F.col("Class").cast("int"))


def audit_from_groups(groups: DataFrame) -> DataFrame:
    """Per-step audit rows (position, step, rows_in, rows_removed, rows_out) from :func:`feed_groups`."""
    nf = F.col(_NULL_FLAG)
    ok_amount = amount_in_range(F.col(f"{_PAYLOAD}.Amount"))
    ok_label = label_is_binary(F.col(f"{_PAYLOAD}.Class"))
    totals = groups.agg(
        F.coalesce(F.sum(_COPIES), F.lit(0)).cast("long").alias("loaded"),
        F.coalesce(F.sum(F.when(nf, F.col(_COPIES))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(~nf, F.col(_COPIES) - 1)), F.lit(0)).cast("long").alias("duplicates"),
        F.count_if(~nf & ~ok_amount).cast("long").alias("amounts"),
        F.count_if(~nf & ok_amount & ~ok_label).cast("long").alias("labels"),
    )
    removed_so_far = F.lit(0).cast("long")
    rows = []
    for position, step, _ in CLEANING_STEPS:
        rows_in = F.col("loaded") - removed_so_far
        removed_so_far = removed_so_far + F.col(step)
        rows.append(
            F.struct(
                F.lit(position).cast("int").alias("position"),
                F.lit(step).alias("step"),
                rows_in.alias("rows_in"),
                F.col(step).alias("rows_removed"),
                (F.col("loaded") - removed_so_far).alias("rows_out"),
            )
        )
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def clean_transactions(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Validate the feed, then drop nulls, duplicates, bad amounts and bad labels, in order.

    The output has the input's columns, one row per surviving set of
    duplicates (carrying the smallest key), with ``Class`` as an integer.
    Re-deliveries that differ in any column (such as ``received_at``) stay.
    """
    validate_schema(df)
    return clean_from_groups(feed_groups(df, keys), df.columns, keys)


def cleaning_audit(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Rows entering, removed by and leaving each cleaning step; zero counts included."""
    validate_schema(df)
    return audit_from_groups(feed_groups(df, keys))


def quarantine_rejected_rows(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Every input row that cleaning rejects, as given, with ``reason``.

    Reasons are ``null``, ``duplicate`` (every copy but the kept one, so an
    exact repeat appears once per removal), ``amount`` and ``label``.  The
    duplicates are found by joining per-row multiplicities to their group's
    kept key on the payload columns; adaptive execution splits a hot group.
    """
    validate_schema(df)
    keys = list(keys)
    columns = df.columns
    payload = [c for c in columns if c not in keys]
    has_null = row_has_null(df)

    null_rows = df.where(has_null).withColumn("reason", F.lit("null"))

    clean_side = df.where(~has_null).select(F.struct(*payload).alias(_PAYLOAD), *keys)
    per_key = clean_side.groupBy(_PAYLOAD, *keys).agg(F.count(F.lit(1)).alias("_n"))
    groups = per_key.groupBy(_PAYLOAD).agg(F.min(F.struct(*keys)).alias(_KEEP), F.sum("_n").alias(_COPIES))
    repeated = groups.where(F.col(_COPIES) > 1).select(_PAYLOAD, _KEEP)
    removed = F.when(F.struct(*keys) == F.col(_KEEP), F.col("_n") - 1).otherwise(F.col("_n"))
    duplicates = (
        per_key.join(repeated, on=_PAYLOAD, how="inner")
        .withColumn("_removed", removed)
        .where(F.col("_removed") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_removed").cast("int"))))
        .select(*[F.col(c) if c in keys else F.col(f"{_PAYLOAD}.{c}").alias(c) for c in columns])
        .withColumn("reason", F.lit("duplicate"))
    )

    survivors = groups.select(*_restore(columns, keys))
    ok_amount = amount_in_range()
    amount_rows = survivors.where(~ok_amount).withColumn("reason", F.lit("amount"))
    label_rows = survivors.where(ok_amount & ~label_is_binary()).withColumn("reason", F.lit("label"))
    return null_rows.unionByName(duplicates).unionByName(amount_rows).unionByName(label_rows)
