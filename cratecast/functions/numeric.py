"""Arithmetic helpers that handle nulls, division by zero and rounding ties."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

HALF_TOLERANCE = 1e-9


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def count_non_null(values: Sequence[Column]) -> Column:
    """Count the non-null values across the given columns."""
    return sum(value.isNotNull().cast("int") for value in values)


def mean_non_null(values: Sequence[Column]) -> Column:
    """Average the non-null values across the given columns; null if all are null."""
    return try_divide(sum(map(coalesce_zero, values)), count_non_null(values))


def round_half_even(value: Column, decimals: int) -> Column:
    """Apply banker's rounding, treating near-ties as ties so that float summation order cannot change the result."""
    scale = 10.0**decimals
    scaled = value * scale
    nearest_half = rint(scaled - 0.5) + 0.5
    is_tie = F.abs(scaled - nearest_half) <= HALF_TOLERANCE * scale
    return rint(when(is_tie, nearest_half).otherwise(scaled)) / scale + 0.0
