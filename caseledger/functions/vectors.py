"""Arithmetic on numeric array columns, such as a district's weekly time series."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, sqrt, transform


def array_sum(array: Column | str) -> Column:
    return aggregate(array, lit(0.0), lambda acc, x: acc + x)


def l2_norm(array: Column | str) -> Column:
    return sqrt(array_sum(transform(array, lambda x: F.pow(x, 2))))


def scaled(array: Column | str, factor: Column) -> Column:
    return transform(array, lambda x: x * factor)


def elementwise_sum(name: str) -> Column:
    """Sum equal-length arrays element-wise, with map-side partial aggregation like ``F.sum``."""
    return vector_to_array(Summarizer.sum(array_to_vector(col(name))))


def elementwise_mean(name: str) -> Column:
    return vector_to_array(Summarizer.mean(array_to_vector(col(name))))
