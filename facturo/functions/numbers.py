"""Exact decimal arithmetic helpers.

Money stays in ``DecimalType`` end to end.  Spark's ``round`` on decimals
rounds half up (away from zero), which is the rounding every report uses.
ANSI mode raises on division by zero, so divisions go through
``try_divide`` and a guard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_money() -> Column:
    """0 as report money."""
    return F.lit(0).cast("decimal(28,2)")


def as_money(col: Column) -> Column:
    """Report money type: 28 digits, cents."""
    return col.cast("decimal(28,2)")


def as_usd_total(col: Column) -> Column:
    """Report dollar-total type: 34 digits, six decimals."""
    return col.cast("decimal(34,6)")


def ratio_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as an exact decimal with ten fractional digits.

    Inputs are narrowed to ``decimal(24,6)`` so Spark keeps ten digits after
    the point in the quotient; rounding that to one decimal afterwards is
    then half up on the true value.
    """
    hundred = F.lit(100).cast("decimal(3,0)")
    return F.try_divide(part.cast("decimal(24,6)") * hundred, whole.cast("decimal(24,6)"))


def percent_of(part: Column, whole: Column, scale: int = 1,
               precision: int = 12) -> Column:
    """``100 * part / whole`` rounded half up; 0 unless ``whole`` is positive."""
    pct = F.round(ratio_percent(part, whole), scale)
    return (F.when(whole > 0, F.coalesce(pct, F.lit(0)))
            .otherwise(F.lit(0))
            .cast(f"decimal({precision},{scale})"))


def growth_percent(before: Column, after: Column, when_no_base: Column | None = None,
                   scale: int = 1, precision: int = 12) -> Column:
    """Percent change from ``before`` to ``after``, rounded half up.

    ``when_no_base`` is returned unless ``before`` is positive (NULL by
    default).
    """
    pct = F.round(ratio_percent(after - before, before), scale)
    fallback = when_no_base if when_no_base is not None else F.lit(None)
    return (F.when(before > 0, pct).otherwise(fallback)
            .cast(f"decimal({precision},{scale})"))
