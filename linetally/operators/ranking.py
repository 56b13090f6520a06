"""Top-N queries and normalization by the maximum."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_overall(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    For ``n`` below ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit in every
    task before the shuffle, so a skewed group is pruned map-side.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.where(F.col(rank_col) <= n)


def top_with_ties(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return all rows tied for their group's maximum non-null ``value_col``.

    The maxima are aggregated and joined back, because a ranking window would shuffle all ties to one task.
    """
    keyed_df = df.where(F.col(value_col).isNotNull()).withColumn(
        "_group", F.struct(*by)
    )
    # Taking the maximum of whole rows makes both sides of the join need the same columns and share their input.
    max_df = keyed_df.groupBy("_group").agg(
        F.max(F.struct(value_col, F.struct(*df.columns)))[value_col].alias(value_col)
    )
    return keyed_df.join(max_df, ["_group", value_col]).select(*df.columns)


def with_ratios_to_max(df: DataFrame, ratios: Mapping[str, str]) -> DataFrame:
    """For each ``{ratio: column}``, add the column divided by its maximum, or null if the maximum is 0.

    The maxima come from a scalar subquery, since an unpartitioned window would run in one task.
    """
    max_df = df.agg(
        F.struct(*[F.max(column).alias(ratio) for ratio, column in ratios.items()])
    )
    ratio_exprs = {
        ratio: F.try_divide(column, f"_maxima.{ratio}")
        for ratio, column in ratios.items()
    }
    return (
        df.withColumn("_maxima", max_df.scalar())
        .withColumns(ratio_exprs)
        .drop("_maxima")
    )
