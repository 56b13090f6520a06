"""Strict date parsing and calendar helpers for the reports."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# ISO weekdays that count as the weekend: Friday, Saturday and Sunday.
WEEKEND_DAYS = (5, 6, 7)
# The last day of a month's first half.
MID_MONTH = 15


def strict_date(value: Column) -> Column:
    """Parse a date in exact ``yyyy-MM-dd`` format, returning null for malformed or invalid dates.

    A plain cast would also accept ``2024-8-5``, padding, a trailing time and the year 0. The checks
    here rule those out at half the cost of a regular expression, and leave the rest to the cast.
    """
    text = value.cast("string")
    is_iso_format = (
        (F.octet_length(text) == 10)
        & (F.instr(text, "-") == 5)
        & (F.locate("-", text, 6) == 8)
        & F.contains(F.lit(b"0123456789"), text.cast("binary").substr(10, 1))
        & (text >= "0001")
    )
    return F.when(is_iso_format, text.try_cast("date"))


def with_dates(records: DataFrame) -> DataFrame:
    """Parse ``fecha`` as a date, setting invalid values to null. No-op if it is already a date column."""
    if _has_date_type(records):
        return records
    return records.withColumn("fecha", strict_date(F.col("fecha")))


def filter_valid_dates(records: DataFrame) -> DataFrame:
    """Keep records with a valid ``fecha`` and cast that column to a date."""
    date_col = F.col("fecha")
    if _has_date_type(records):
        return records.where(date_col.isNotNull())
    # Filtering first validates the format once per row instead of in both the filter and the projection.
    return records.where(strict_date(date_col).isNotNull()).withColumn(
        "fecha", date_col.try_cast("date")
    )


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str, weekend: Collection[int] = WEEKEND_DAYS) -> Column:
    """Return whether the date falls on one of the given ISO weekdays."""
    return iso_weekday(day).isin(*weekend)


def in_first_half(day: Column | str, last_day: int = MID_MONTH) -> Column:
    """Return whether the day of the month is at most ``last_day``."""
    return F.dayofmonth(day) <= last_day


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``, avoiding the session time zone conversion in ``date_format``."""
    return day.cast("string").substr(1, 7)


def _has_date_type(records: DataFrame) -> bool:
    return isinstance(records.schema["fecha"].dataType, DateType)
