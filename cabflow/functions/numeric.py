"""Numeric helpers: half-to-even rounding, NULL-safe ratios, flags, sigmoid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c) -> Column:
    """Widen to double before arithmetic, so float money is not summed in float."""
    return _col(c).cast("double")


def round_half_even(c, decimals: int) -> Column:
    """Round a double to ``decimals`` places, ties to even.

    ``rint`` on the scaled value rounds the binary value the way a
    round-half-even on doubles does; ``+ 0.0`` turns ``-0.0`` into ``0.0``.
    """
    scale = float(10 ** decimals)
    return F.rint(as_double(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator in double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def flag(condition: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def sigmoid(logit) -> Column:
    """Logit to probability, 1 / (1 + exp(-x)); a very negative logit gives 0."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-as_double(logit)))


def tip_label(tip, fare, threshold: float = 0.2) -> Column:
    """1 when tip / fare is strictly above ``threshold``; 0 otherwise, also for NULL."""
    return flag(safe_ratio(tip, fare) > F.lit(threshold))
