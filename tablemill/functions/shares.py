"""Exact comparisons of counts against fractional thresholds, avoiding floating-point error."""

import math
from fractions import Fraction


def to_exact_fraction(ratio: float) -> Fraction:
    """Convert a ratio in [0, 1] to the nearest fraction with a denominator of at most 10**6."""
    if not 0 <= ratio <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {ratio}.")
    return Fraction(ratio).limit_denominator(10**6)


def min_count(min_fraction: float, total: int) -> int:
    """Return the smallest positive count that is at least ``min_fraction`` of ``total``."""
    return max(1, math.ceil(to_exact_fraction(min_fraction) * total))


def meets_min_fraction_sql(count: str, total: str, min_fraction: float) -> str:
    """Check that ``count`` is at least ``min_fraction`` of ``total``."""
    fraction = to_exact_fraction(min_fraction)
    return f"{count} * {fraction.denominator} >= {total} * {fraction.numerator}"
