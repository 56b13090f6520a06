"""Row-level joins that handle skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.skew import SALT, KeyProfile, salt_hot_keys
from linetally.sources.scratch import materialize


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise this uses a shuffle join with hot keys
    salted and a task count that scales with the row count. Adaptive query execution (AQE) alone is not
    enough: it adds no tasks to an unskewed join, and splits a skewed one only when both inputs are plain
    shuffles, which is not the case for a table just aggregated by the join key. See
    :func:`salt_hot_keys` for ``probe``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup cannot keep unmatched rows of the table, as a {how} join would"
        )
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    profile = KeyProfile.of(df if probe is None else probe, keys)
    df, lookup_df = profile.salted(df), profile.repeated(lookup_df)
    if profile.is_large:
        df, lookup_df = (
            side.repartition(profile.n_tasks, *keys, SALT) for side in (df, lookup_df)
        )
    return df.join(lookup_df, [*keys, SALT], how).drop(SALT)


def prune_to_batch_keys(
    lookup_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large lookup table to the keys of a small batch, so it is scanned but not shuffled.

    Returns ``lookup_df`` unchanged if it can already be broadcast or the batch keys cannot.
    """
    batch_keys = batch_df.select(*keys)
    if fits_broadcast(lookup_df) or not fits_broadcast(batch_keys):
        return lookup_df
    return materialize(
        lookup_df.join(F.broadcast(batch_keys.distinct()), list(keys), "left_semi")
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have hot keys. If neither can be broadcast, salt each in turn."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys))
    if fits_broadcast(left):
        return F.broadcast(left).join(right, list(keys))
    left, right = (
        side.withColumnRenamed(SALT, "_left_salt")
        for side in salt_hot_keys(left, right, keys)
    )
    right, left = salt_hot_keys(right, left, [*keys, "_left_salt"])
    return left.join(right, [*keys, "_left_salt", SALT]).drop("_left_salt", SALT)


def flag_matches(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``other`` has a row with the same keys.

    Multiple matches do not duplicate rows, and null keys never match.
    """
    other_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, other_keys, keys, "left", probe).select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )
