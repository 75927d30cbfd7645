"""Column builders shared by the operators.

All are built-in Spark SQL expressions, so they stay inside whole-stage
codegen; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrisk.config import BASE_TIMESTAMP, ID_SEED


def round_half_even(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even, as NumPy's ``round`` does.

    ``rint(x * 10^p) / 10^p`` reproduces NumPy exactly, where Spark's
    ``round`` (half up) and ``bround`` (on the decimal value) do not.
    """
    scale = float(10**places)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale)


def nan_to_null(col: Column | str) -> Column:
    """Map NaN to null, so later comparisons treat it as missing."""
    c = _col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clip_unit(col: Column | str) -> Column:
    """Limit a score to [0, 1], keeping null as null and turning NaN into null.

    ``least(greatest(x, 0), 1)`` alone is not enough: it maps null to 0 and
    NaN to 1, so missing values are screened out first.
    """
    c = _col(col)
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def transaction_time(time_col: Column | str = "Time") -> Column:
    """The base instant plus ``Time`` seconds, to the microsecond, with no zone.

    The offset is rounded to whole microseconds and added to a
    ``timestamp_ntz`` literal, so neither the session zone nor daylight
    saving changes the result; negative and fractional offsets are kept.
    """
    micros = F.rint(_col(time_col) * F.lit(1e6)).cast("long")
    base = F.lit(BASE_TIMESTAMP).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, base)


def hashed_bucket(key: Column | str, salt: str, buckets: int, seed: int = ID_SEED) -> Column:
    """A reproducible bucket in [1, buckets] from the text '<seed>:<salt>:<key>'.

    The first 8 hex digits of the MD5 digest, read as an unsigned 32-bit
    integer, modulo ``buckets``, plus one.  It depends only on the key, so
    partitioning and row order change nothing.
    """
    text = F.concat(F.lit(f"{seed}:{salt}:"), _col(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return (h % F.lit(buckets)) + F.lit(1)


def synthetic_id(
    key: Column | str, salt: str, buckets: int, prefix: str, width: int, seed: int = ID_SEED
) -> Column:
    """``prefix`` plus the zero-padded bucket of :func:`hashed_bucket`.

    ``format_string`` pads without truncating, unlike ``lpad``.
    """
    return F.format_string(f"{prefix}%0{width}d", hashed_bucket(key, salt, buckets, seed))


def any_null_or_nan(columns: list[tuple[str, str]]) -> Column:
    """True when any of the given ``(name, type)`` columns is null, or NaN for floats.

    The per-column tests are gathered in one array and reduced with
    ``exists``: a single expression that the optimizer does not split into
    one inferred constraint per column, which on wide rows with many aliases
    makes constraint propagation grow without bound.
    """
    checks = []
    for name, dtype in columns:
        c = F.col(name)
        if dtype in ("double", "float"):
            checks.append(c.isNull() | F.isnan(c))
        else:
            checks.append(c.isNull())
    if not checks:
        return F.lit(False)
    return F.exists(F.array(*checks), lambda flag: flag)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
