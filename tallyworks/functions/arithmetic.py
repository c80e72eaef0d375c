"""Exact half-up rounding (ties away from zero) for amounts and ratios.

Values stay decimal until they are reported, because floating-point error would make rounded
amounts, buckets and ranks depend on how the rows are partitioned.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PLACES = 6


def ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide integers or decimals and return a rounded decimal, or null on division by zero.

    Spark's decimal division already rounds, and double rounding can change the last digit. To
    avoid this, the quotient is truncated exactly to `places + 1` decimal places before rounding.
    """
    if not 0 <= places <= MAX_PLACES:
        raise ValueError(f"places must be between 0 and {MAX_PLACES}")
    scale = places + 1
    scaled = _to_wide_decimal(numerator) * 10**scale
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return F.round(truncated.cast("decimal(30,0)") * Decimal(10) ** -scale, places)


def percentage(part: Column, total: Column, places: int = 2) -> Column:
    """Return `100 * part / total`, rounded exactly, as a double."""
    return ratio(_to_wide_decimal(part) * 100, total, places).cast("double")


def mean(column: str, places: int = 2) -> Column:
    """Aggregate the non-null values into an exactly rounded decimal mean."""
    return ratio(F.sum(column), F.count(column), places)


def money(amount: Column | str) -> Column:
    """Round a decimal amount to cents and cast it to double."""
    return F.round(amount, 2).cast("double")


def _to_wide_decimal(value: Column) -> Column:
    return value.cast(f"decimal(38,{MAX_PLACES})")
