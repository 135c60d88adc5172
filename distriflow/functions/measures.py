"""Measure arithmetic with explicit null and zero handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(value: Column) -> Column:
    """Half-up rounding to two decimals."""
    return F.round(value, 2)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, or 0 when the denominator is 0."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(F.try_divide(numerator, denominator))


def clamp_non_negative(value: Column) -> Column:
    """Floors at 0 and keeps null (``greatest`` would turn a null into 0)."""
    return F.when(value < 0, F.lit(0.0)).otherwise(value)


def sum_or_zero(value: Column) -> Column:
    """Sum in which an all-null group gives 0."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def sum_nulls_as_zero(value: Column) -> Column:
    return F.sum(F.coalesce(value, F.lit(0.0)))


def exact_product(quantity: Column, factor: Column) -> Column:
    """``quantity * factor`` in decimal arithmetic, nulls as 0.

    Products keep 15 decimals and totals are rounded last, so a total that is exactly a half cent is never
    pushed to the wrong side by binary floating-point error or by summation order.
    """
    return F.coalesce(quantity, F.lit(0.0)).cast("decimal(24,8)") * F.coalesce(factor, F.lit(0.0)).cast("decimal(18,12)")


def round2_exact(total: Column) -> Column:
    """Half-up rounding of a decimal total to two decimals, returned as a double."""
    return F.round(total, 2).cast("double")
