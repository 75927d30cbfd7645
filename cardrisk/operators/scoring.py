"""Hybrid scoring: blend rule risk with the model probability and label the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.config import LinearModel, RuleConfig
from cardrisk.functions.expressions import clip_unit, nan_to_null
from cardrisk.operators.model import probability
from cardrisk.operators.rules import (
    STANDARD,
    amount_score,
    off_hours_score,
    rule_risk,
    velocity_score,
    with_customer_rows,
)

SCORE_COLUMNS = ("rule_risk", "ml_probability", "final_risk_score", "risk_label")


def hybrid_score(rule: Column | str, prob: Column | str, config: RuleConfig = STANDARD) -> Column:
    """``rule_weight * rule_risk + ml_weight * ml_probability``, limited to [0, 1]."""

    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    return clip_unit(F.lit(config.rule_weight) * c(rule) + F.lit(config.ml_weight) * c(prob))


def risk_label(score: Column | str, config: RuleConfig = STANDARD) -> Column:
    """``HIGH`` at or above the high cut-off, ``MEDIUM`` at or above the medium one, else ``LOW``.

    A null or NaN score is ``LOW``.
    """
    s = nan_to_null(F.col(score) if isinstance(score, str) else score)
    return (
        F.when(s >= F.lit(config.high_cutoff), F.lit("HIGH"))
        .when(s >= F.lit(config.medium_cutoff), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def score_each_row(df: DataFrame, model: LinearModel, config: RuleConfig = STANDARD) -> DataFrame:
    """Add what a row's own values decide: ``amount_score``, ``off_hours_score`` and ``ml_probability``."""
    return df.withColumns(
        {
            "amount_score": amount_score(config),
            "off_hours_score": off_hours_score(config),
            "ml_probability": probability(model),
        }
    )


def blend_scores(df: DataFrame, config: RuleConfig = STANDARD) -> DataFrame:
    """Add the velocity score, counted over all of ``df``, and the blended score and label.

    ``df`` comes from :func:`score_each_row`; it no longer needs the model's features.
    """
    return blend_counted(with_customer_rows(df), config)


def blend_counted(df: DataFrame, config: RuleConfig = STANDARD) -> DataFrame:
    """Add the velocity score and the blended score and label to rows that know their ``customer_rows``."""
    scored = df.withColumn("velocity_score", velocity_score(config))
    scored = scored.withColumn("rule_risk", rule_risk("amount_score", "velocity_score", "off_hours_score"))
    scored = scored.withColumn("final_risk_score", hybrid_score("rule_risk", "ml_probability", config))
    return scored.withColumn("risk_label", risk_label("final_risk_score", config))


def score_rows(df: DataFrame, model: LinearModel, config: RuleConfig = STANDARD) -> DataFrame:
    """Add rule scores, ``rule_risk``, ``ml_probability``, ``final_risk_score`` and ``risk_label``.

    ``df`` holds enriched clean rows; velocity counts are taken over all of
    them, so scope a report only after scoring.  Values are unrounded.
    """
    return blend_scores(score_each_row(df, model, config), config)


def score_transactions(
    df: DataFrame,
    model: LinearModel,
    config: RuleConfig = STANDARD,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Scored rows: the enriched columns (or ``keep``) followed by the four score columns."""
    scored = score_rows(df, model, config)
    base = list(keep) if keep is not None else [c for c in df.columns]
    return scored.select(*base, *SCORE_COLUMNS)


def scored_variants(
    df: DataFrame,
    models: Sequence[LinearModel],
    configs: Sequence[RuleConfig],
) -> DataFrame:
    """Score every row under each (model, config) pair in one pass.

    Each pair becomes one struct holding its rule scores, probability and
    blend settings; ``explode`` emits one row per pair, and the clip, blend
    and label are then computed once on named columns.  The input is
    scanned, and its velocity join run, once for all pairs.  Columns: the
    input's, then ``model_id``, ``config_id``, ``rule_risk``,
    ``ml_probability``, ``final_risk_score`` and ``risk_label``.
    """
    with_counts = with_customer_rows(df)
    variants = []
    for cfg in configs:
        raw_rule = (amount_score(cfg) + velocity_score(cfg)) + off_hours_score(cfg)
        for m in models:
            variants.append(
                F.struct(
                    F.lit(m.model_id).cast("long").alias("model_id"),
                    F.lit(cfg.config_id).cast("long").alias("config_id"),
                    raw_rule.alias("_raw_rule"),
                    probability(m).alias("ml_probability"),
                    F.lit(cfg.rule_weight).alias("_rule_weight"),
                    F.lit(cfg.ml_weight).alias("_ml_weight"),
                    F.lit(cfg.medium_cutoff).alias("_medium"),
                    F.lit(cfg.high_cutoff).alias("_high"),
                )
            )
    exploded = with_counts.select(*df.columns, F.explode(F.array(*variants)).alias("_v")).select(*df.columns, "_v.*")
    blended = exploded.withColumn("rule_risk", clip_unit("_raw_rule")).withColumn(
        "final_risk_score",
        clip_unit(F.col("_rule_weight") * F.col("rule_risk") + F.col("_ml_weight") * F.col("ml_probability")),
    )
    score = nan_to_null(F.col("final_risk_score"))
    label = (
        F.when(score >= F.col("_high"), F.lit("HIGH"))
        .when(score >= F.col("_medium"), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
    return blended.withColumn("risk_label", label).select(
        *df.columns, "model_id", "config_id", "rule_risk", "ml_probability", "final_risk_score", "risk_label"
    )
