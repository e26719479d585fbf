"""Arithmetic that behaves the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns or SQL expressions as doubles, returning null if the denominator is 0."""
    operands = (numerator, denominator)
    return F.try_divide(
        *[
            F.expr(f"double({x})") if isinstance(x, str) else x.cast("double")
            for x in operands
        ]
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
