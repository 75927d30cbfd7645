"""Constants and frozen settings objects shared by the operators.

Every threshold, weight and cut-off that changes a score lives here as a field
with its standard value as the default, so a job can be re-run with other
settings without editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Required transaction columns, in the order used when reporting missing ones.
V_COLUMNS: tuple[str, ...] = tuple(f"V{i}" for i in range(1, 29))
REQUIRED_COLUMNS: tuple[str, ...] = ("Time", "Amount", "Class", *V_COLUMNS)

# Model inputs, in model order: the 28 anonymised features, then the scaled amount.
FEATURE_COLUMNS: tuple[str, ...] = (*V_COLUMNS, "Amount_scaled")

# Amount range kept by cleaning, both ends inclusive (USD).
MIN_AMOUNT = 0.0
MAX_AMOUNT = 50000.0

# `Time` counts seconds after this wall-clock instant (no zone).
BASE_TIMESTAMP = "2024-01-01 00:00:00"

# Default high-risk threshold of the review slider and its step.
DEFAULT_THRESHOLD = 0.70
THRESHOLD_STEP = 0.05

# Report sizes.
HISTOGRAM_BINS = 60
REVIEW_QUEUE_SIZE = 200

# Synthetic id assignment: seed and the number of ids to spread rows over.
ID_SEED = 42
SYNTHETIC_MERCHANTS = 20
SYNTHETIC_CUSTOMERS = 200

# Text that CSV feeds use for a missing cell.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "n/a", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Cleaning steps, in order, with the reason code used in the quarantine.
CLEANING_STEPS: tuple[tuple[int, str, str], ...] = (
    (1, "nulls", "null"),
    (2, "duplicates", "duplicate"),
    (3, "amounts", "amount"),
    (4, "labels", "label"),
)

# Upper bound on models or configs inlined into one scoring pass.
MAX_INLINE_VARIANTS = 64


@dataclass(frozen=True)
class RuleConfig:
    """Rule and blend settings; the defaults are the standard configuration."""

    config_id: int = 1
    config_name: str = "default"
    amount_moderate: float = 200.0
    amount_high: float = 1000.0
    amount_very_high: float = 3000.0
    score_moderate: float = 0.2
    score_high: float = 0.4
    score_very_high: float = 0.6
    velocity_cutoff: int = 10
    velocity_score: float = 0.2
    off_hours_start: int = 0
    off_hours_end: int = 5
    off_hours_score: float = 0.2
    rule_weight: float = 0.35
    ml_weight: float = 0.65
    medium_cutoff: float = 0.40
    high_cutoff: float = 0.70


@dataclass(frozen=True)
class LinearModel:
    """A logistic fraud model: intercept, one weight per feature and its amount scaler.

    ``weights`` follows ``FEATURE_COLUMNS``.  ``amount_std`` of 0 means the
    amount is only centred, never divided by zero.
    """

    intercept: float
    weights: tuple[float, ...]
    amount_mean: float
    amount_std: float
    model_id: int = 0
    model_name: str = "model"
    features: tuple[str, ...] = field(default=FEATURE_COLUMNS)

    def __post_init__(self) -> None:
        if len(self.weights) != len(self.features):
            raise ValueError(
                f"model {self.model_id} has {len(self.weights)} weights for "
                f"{len(self.features)} features"
            )
