"""Exact half-up rounding of ratios.

Spark's decimal division keeps six fractional digits and rounds there, so
rounding that result again to one place can flip a value lying just below
a half.  These helpers round the *exact* rational value instead, with
integer arithmetic on decimal(38,0) operands:

    round_half_up(p / q, s) = sign * ((2 * |p| * 10^s + |q|) div (2 * |q|)) / 10^s

Numerators and denominators must be integral-valued; callers scale money
to cents and durations to microseconds first.  Everything stays a JVM
expression, so it compiles into the surrounding whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT38 = "decimal(38,0)"


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _int(value) -> Column:
    return _col(value).cast(INT38)


def _idiv(a: Column, b: Column) -> Column:
    """Truncating division of non-negative integral decimals, exactly."""
    return ((a - a % b) / b).cast(INT38)


def half_up_ratio(num, den, scale: int, precision: int = 38) -> Column:
    """``round_half_up(num / den, scale)`` as ``decimal(precision, scale)``.

    NULL when either side is NULL or ``den`` is 0.
    """
    n = _int(num)
    d = _int(den)
    d = F.when(d != 0, d)
    factor = _int(10**scale)
    two = _int(2)
    magnitude = _idiv((two * F.abs(n) * factor + F.abs(d)).cast(INT38), (two * F.abs(d)).cast(INT38))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude).cast(INT38)
    return (signed / factor).cast(f"decimal({precision},{scale})")


def pct(part, whole, scale: int = 1, precision: int = 5) -> Column:
    """100 x part / whole, rounded half up from the exact ratio.

    ``part`` and ``whole`` are integral (counts) columns.
    """
    return half_up_ratio(_int(part) * _int(100), whole, scale, precision)


def money_pct(part, whole, scale: int = 1, precision: int = 5) -> Column:
    """Percentage of two money amounts (decimals with 2 places)."""
    return pct(cents(part), cents(whole), scale, precision)


def cents(amount) -> Column:
    """A 2-place money amount as an integral decimal count of cents."""
    return (_col(amount).cast("decimal(38,2)") * 100).cast(INT38)


def money_mean(total, count, precision: int = 14) -> Column:
    """Mean of money values (sum in cents / count), rounded half up to cents."""
    return half_up_ratio(cents(total), _int(count) * _int(100), 2, precision)
