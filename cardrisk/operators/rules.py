"""Rule scoring: amount tier, customer velocity and off-hours, combined into rule risk.

The velocity rule counts each customer's clean rows over the whole input.
It is a hash aggregate (partial counts per task, so a very active customer
costs one row per task) joined back on ``customer_id``.  The count side has
one row per customer; adaptive execution broadcasts it when its measured
size allows and otherwise splits the hot customer's partition of the row
side, so no customer's rows are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.config import RuleConfig
from cardrisk.functions.expressions import clip_unit

STANDARD = RuleConfig()


def amount_score(config: RuleConfig = STANDARD, amount: Column | str = "Amount") -> Column:
    """The highest amount tier reached: very high, high, moderate, else 0; tiers do not add."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (
        F.when(a >= F.lit(config.amount_very_high), F.lit(config.score_very_high))
        .when(a >= F.lit(config.amount_high), F.lit(config.score_high))
        .when(a >= F.lit(config.amount_moderate), F.lit(config.score_moderate))
        .otherwise(F.lit(0.0))
    )


def velocity_score(config: RuleConfig = STANDARD, customer_rows: Column | str = "customer_rows") -> Column:
    """The velocity score when the customer has at least ``velocity_cutoff`` rows, else 0."""
    c = F.col(customer_rows) if isinstance(customer_rows, str) else customer_rows
    return F.when(c >= F.lit(config.velocity_cutoff), F.lit(config.velocity_score)).otherwise(F.lit(0.0))


def off_hours_score(config: RuleConfig = STANDARD, ts: Column | str = "transaction_time") -> Column:
    """The off-hours score when the hour of the time lies in the inclusive off-hours range.

    The hour of a ``timestamp_ntz`` does not depend on the session zone.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    hour = F.hour(t)
    return F.when(
        hour.between(config.off_hours_start, config.off_hours_end), F.lit(config.off_hours_score)
    ).otherwise(F.lit(0.0))


def rule_risk(amount: Column | str, velocity: Column | str, off_hours: Column | str) -> Column:
    """``(amount + velocity) + off_hours`` in double precision, limited to [0, 1]."""

    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    return clip_unit((c(amount) + c(velocity)) + c(off_hours))


def customer_counts(df: DataFrame, customer_col: str = "customer_id") -> DataFrame:
    """Rows per customer, compared as exact text, over the whole input."""
    return df.groupBy(customer_col).agg(F.count(F.lit(1)).cast("long").alias("customer_rows"))


def with_customer_rows(df: DataFrame, customer_col: str = "customer_id") -> DataFrame:
    """Attach ``customer_rows`` to every row; a null customer gets 0."""
    counts = customer_counts(df, customer_col)
    joined = df.join(counts, on=customer_col, how="left")
    return joined.withColumn("customer_rows", F.coalesce(F.col("customer_rows"), F.lit(0).cast("long")))


def rule_amount_tier(df: DataFrame, config: RuleConfig = STANDARD) -> DataFrame:
    """Add ``amount_score``."""
    return df.withColumn("amount_score", amount_score(config))


def rule_customer_velocity(df: DataFrame, config: RuleConfig = STANDARD) -> DataFrame:
    """Add ``customer_rows`` and ``velocity_score``."""
    return with_customer_rows(df).withColumn("velocity_score", velocity_score(config))


def rule_off_hours(df: DataFrame, config: RuleConfig = STANDARD) -> DataFrame:
    """Add ``off_hours_score``; a frame without ``transaction_time`` scores 0."""
    if "transaction_time" not in df.columns:
        return df.withColumn("off_hours_score", F.lit(0.0))
    return df.withColumn("off_hours_score", off_hours_score(config))


def apply_rules(df: DataFrame, config: RuleConfig = STANDARD) -> DataFrame:
    """Add the three rule scores and their clipped sum ``rule_risk``."""
    scored = rule_off_hours(rule_customer_velocity(rule_amount_tier(df, config), config), config)
    return scored.withColumn("rule_risk", rule_risk("amount_score", "velocity_score", "off_hours_score"))


def config_from_row(row) -> RuleConfig:
    """A :class:`RuleConfig` from a stored config record."""
    r = row.asDict() if hasattr(row, "asDict") else dict(row)
    fields = RuleConfig.__dataclass_fields__
    values = {k: r[k] for k in fields if k in r and r[k] is not None}
    for k in ("config_id", "velocity_cutoff", "off_hours_start", "off_hours_end"):
        if k in values:
            values[k] = int(values[k])
    for k, f in fields.items():
        if k in values and f.type in ("float", float):
            values[k] = float(values[k])
    return RuleConfig(**values)


def load_configs(configs: DataFrame, config_ids=None) -> list[RuleConfig]:
    """Stored rule configs, ordered by ``config_id``; the table is a small registry."""
    if config_ids is not None:
        configs = configs.where(F.col("config_id").isin([int(i) for i in config_ids]))
    return [config_from_row(r) for r in configs.orderBy("config_id").collect()]


def load_config(configs: DataFrame, config_id: int = 1) -> RuleConfig:
    """One stored config by id; a missing id is an error."""
    found = load_configs(configs, [config_id])
    if not found:
        raise ValueError(f"no stored config with config_id {config_id}")
    return found[0]
