"""Operators over daily time series.

Each aggregates a group to one row per date before applying a window, so the window size is bounded
by the number of dates regardless of how many records the group has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.joins import lookup_join
from linetally.sources.scratch import materialize


def sum_to_date(value: Column | str, by: Sequence[str], date_col: str) -> Column:
    """Return the running total for a table with one row per group and date."""
    window = (
        Window.partitionBy(*by)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window)


def threshold_date(
    df: DataFrame, by: Sequence[str], date_col: str, value_col: str, threshold: int
) -> DataFrame:
    """Return each group's ``total`` and the first date, ``reached_on``, when its running sum reaches ``threshold``.

    Records accumulate in date order, larger values first within a date. The running sum therefore peaks after
    a day's positive values, and a credit on the same day does not undo reaching the threshold.
    ``reached_on`` is null if the threshold is never reached.
    """
    amount = F.col(value_col)
    daily_df = df.groupBy(*by, date_col).agg(
        F.sum(amount).alias("net"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.max(amount)).alias("rise"),
    )
    daily_peak = sum_to_date("net", by, date_col) - F.col("net") + F.col("rise")
    return (
        daily_df.withColumn("reached", daily_peak >= threshold)
        .groupBy(*by)
        .agg(
            F.min(F.when(F.col("reached"), F.col(date_col))).alias("reached_on"),
            F.sum("net").alias("total"),
        )
    )


def latest_change_day(
    df: DataFrame, changes: DataFrame, by: Sequence[str], date_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the date of the group's latest change on or before each record's date (an as-of join).

    ``changes`` has one row per group and date, so each group's date array is bounded by the date range, and each
    record joins to only that array. The result is null before the first change, or if the group has none.
    """
    change_dates = materialize(
        changes.groupBy(*by).agg(F.collect_list(date_col).alias(output_col))
    )
    latest_date = F.array_max(
        F.filter(output_col, lambda change_date: change_date <= F.col(date_col))
    )
    return lookup_join(df, change_dates, by, "left").withColumn(output_col, latest_date)
