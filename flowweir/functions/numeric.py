"""Arithmetic that safely handles nulls, NaN, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    return F.when(is_finite(value), value.cast("double"))


def finite_or_zero_sql(name: str) -> str:
    """Return ``finite_or_zero`` as a SQL string so it can be saved with an MLlib model."""
    return f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), 0D)"


def finite_or_zero(name: str) -> Column:
    """Cast the named column to double, replacing null, NaN and infinities with 0."""
    return F.expr(finite_or_zero_sql(name))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, preserving the value's type."""
    return F.coalesce(value, F.lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability. Extreme margins saturate at exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(-margin))
