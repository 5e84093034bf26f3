"""Null-safe sums and ratios: null counts sum to 0, and division by zero returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if the group has no non-null values."""
    return coalesce_zero(F.sum(column))


def sum_columns(*names: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to the original column name."""
    return [total(name).alias(name) for name in names]


def safe_rate(numerator: str, denominator: str, per: float = 1.0) -> Column:
    """Return ``numerator * per / denominator``, or null unless the denominator is positive."""
    return when(col(denominator) > 0, col(numerator) * float(per) / col(denominator))


def incidence(cases: str = "faelle", population: str = "population") -> Column:
    """Return the number of cases per 100,000 inhabitants."""
    return safe_rate(cases, population, per=100_000)
