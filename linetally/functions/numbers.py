"""Sums, quotients and scores that behave the same with and without ANSI mode."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(value))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the conversion to double that ``/`` makes."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_and_round(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round to two decimals, half away from zero. Return null if the divisor is 0."""
    return F.try_divide(
        dividend.cast("decimal(19,0)"), divisor.cast("decimal(19,0)")
    ).try_cast("decimal(17,2)")


def weighted_score(weights: Mapping[str, float], decimals: int) -> Column:
    """Return the weighted sum of the named ratio columns, rounded half away from zero, or null if any is null.

    Floating-point error is removed first, so that an exact 0.125 computed as 0.12499999999999999 rounds up.
    """
    score = sum_columns(F.col(name) * weight for name, weight in weights.items())
    return score.try_cast("decimal(38,14)").try_cast(f"decimal(17,{decimals})")


def squared_distance(left: Iterable[Column], right: Iterable[Column | float]) -> Column:
    """Return the squared Euclidean distance between two points given by their coordinates."""
    diffs = [a - b for a, b in zip(left, right, strict=True)]
    return sum_columns(diff * diff for diff in diffs)


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate function: return whether the values differ, without the floating-point error of ``variance > 0``."""
    return F.min(value) < F.max(value)
