"""Exact decimal arithmetic for monetary amounts. All rounding is to cents, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(17,2)"
TOTAL_TYPE = "decimal(27,2)"


def cents(amount: Column) -> Column:
    """Round the amount to cents, returning null for NaN, infinity or overflow.

    Doubles are rounded from their string representation, so 1.005 gives 1.01 although its binary value is smaller.
    """
    return amount.try_cast(AMOUNT_TYPE)


def round_to_cents(df: DataFrame) -> DataFrame:
    """Round the ``importe`` column of invoices or offers to cents."""
    return df.withColumn("importe", cents(F.col("importe")))


def scale_amount_if(condition: Column, amount: Column, factor: Decimal) -> Column:
    """Multiply the amount by ``factor`` and round to cents where ``condition`` is true; otherwise leave it as is."""
    return F.when(condition, cents(amount * F.lit(factor))).otherwise(amount)


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the amounts, or 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)
