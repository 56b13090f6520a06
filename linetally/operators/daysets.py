"""Sets of calendar days as bit masks.

A block is 64 consecutive days and a mask has one bit per day. Grouping by block with ``bit_or``
counts distinct days with a fraction of the rows that grouping by date would shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_DAYS = 64


def day_block(day: Column | str) -> Column:
    """Return the index of the ``block`` containing a date."""
    return F.shiftright(F.unix_date(day), 6).alias("block")


def day_mask(day: Column | str) -> Column:
    """Aggregate the non-null dates within one block into a bit mask."""
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.unix_date(day).bitwiseAND(BLOCK_DAYS - 1),
    )
    return F.zeroifnull(F.bit_or(bit))


def subtract_day_mask(mask: Column, excluded: Column) -> Column:
    """Return the mask of days in ``mask`` but not in ``excluded``."""
    return mask.bitwiseAND(F.bitwise_not(excluded))


def day_runs(masks: DataFrame, keys: Sequence[str], mask: Column) -> DataFrame:
    """Return the maximal runs of consecutive days per group, as ``first_day`` and ``last_day``.

    ``masks`` has one row per group and block, so the date range bounds the size of each window partition.
    """
    return merge_adjacent_runs(runs_within_blocks(masks, keys, mask), keys)


def merge_adjacent_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's runs where one starts on the day after another ends."""
    window = Window.partitionBy(*keys).orderBy("first_day")
    starts_new_run = F.datediff("first_day", F.lag("last_day").over(window)) > 1
    return (
        runs.withColumn("breaks", starts_new_run)
        .withColumn("run", F.count_if("breaks").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("run")
    )


def day_gaps(masks: DataFrame, keys: Sequence[str], mask: Column) -> DataFrame:
    """Return the gaps between each group's runs of days, as ``first_day`` and ``last_day``."""
    prev_last_day = F.lag("last_day").over(
        Window.partitionBy(*keys).orderBy("first_day")
    )
    return (
        runs_within_blocks(masks, keys, mask)
        .select(
            *keys,
            F.date_add(prev_last_day, 1).alias("first_day"),
            F.date_sub("first_day", 1).alias("last_day")
        )
        .where(F.col("first_day") <= F.col("last_day"))
    )


def run_length() -> Column:
    """Return the length in days of a range from :func:`day_runs` or :func:`day_gaps`."""
    return F.datediff("last_day", "first_day") + 1


def runs_within_blocks(
    masks: DataFrame, keys: Sequence[str], mask: Column
) -> DataFrame:
    """Return runs like :func:`day_runs`, but split at block boundaries, which avoids a shuffle."""
    offset = F.col("offset")
    run_starts = subtract_day_mask(mask, F.shiftleft(mask, 1))
    shifted = F.call_function("shiftrightunsigned", F.col("days"), offset)
    # Adding 1 clears exactly the trailing ones. It overflows only when there are 63 of them.
    length = F.coalesce(
        F.bit_count(subtract_day_mask(shifted, F.try_add(shifted, F.lit(1)))),
        F.lit(BLOCK_DAYS - 1),
    )
    first_day = F.date_from_unix_date(F.col("block") * BLOCK_DAYS + offset)
    return (
        masks.select(*keys, "block", mask.alias("days"), run_starts.alias("starts"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1))))
        .where(F.bit_get("starts", offset) == 1)
        .select(
            *keys,
            first_day.alias("first_day"),
            F.date_add(first_day, length - 1).alias("last_day")
        )
    )
