"""Skew handling: distribute hot keys and duplicate rows across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.numbers import integer_divide
from linetally.session import shuffle_partitions
from linetally.sources.inline import from_rows

SALT = "_salt"
CHUNK = "_chunk"

# Fraction of rows sampled to detect hot keys. Affects only load balancing, never results.
PROBE_FRACTION = 0.01
# A hot key is split into salt buckets of about a quarter of an average shuffle partition.
PIECES_PER_PARTITION = 4
# How many of the most frequent keys to check for skew (more with many partitions). Affects only load balancing.
MAX_HOT_KEY_CANDIDATES = 4096
# Target row count for a sort or aggregation task, which bounds its memory regardless of table size.
ROWS_PER_TASK = 1_000_000
# Maximum number of rows that expand_ranges generates from one input row per chunk.
EXPANSION_CHUNK = 65_536


def row_salt(df: DataFrame) -> Column:
    """Return a pseudo-random salt per row that also differs between duplicates in different partitions.

    Unlike ``rand()`` it does not depend on row order, so it is deterministic across task retries.
    """
    hashable_cols = [
        F.to_json(name) if "map<" in dtype or "variant" in dtype else name
        for name, dtype in df.dtypes
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def salted_sort(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort with a salt as the tie-breaker, so rows with equal sort keys can span multiple tasks."""
    return (
        df.withColumn("_scatter", row_salt(df))
        .orderBy(*order, "_scatter")
        .drop("_scatter")
    )


def in_sample() -> Column:
    """Return the sampling predicate for a :class:`KeyProfile`, for jobs that already scan the table."""
    return F.rand(seed=0) < PROBE_FRACTION


@dataclass(frozen=True)
class KeyProfile:
    """Sample-based estimates of a table's size and the skew of its ``keys``.

    ``n_tasks`` is the task count needed for :data:`ROWS_PER_TASK` rows each, and at least the session's shuffle
    partition count. ``is_large`` is true if Spark's default partitioning might give a task more rows than that.
    ``hot`` holds each hot key's hash, ``_key``, and its number of salt buckets, ``_ways``.
    """

    keys: Sequence[str]
    n_tasks: int
    is_large: bool
    hot: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], sample_count: str | None = None
    ) -> KeyProfile:
        """Build a profile from a single scan of the key columns.

        With ``sample_count``, ``df`` is already sampled by :func:`in_sample` and grouped, with counts in that column.
        """
        spark = df.sparkSession
        n_partitions = shuffle_partitions(df.sparkSession)
        key_hash = F.xxhash64(*keys).alias("_key")
        if sample_count:
            counts_df = (
                df.select(key_hash, sample_count)
                .rollup("_key")
                .agg(F.sum(sample_count).alias("count"))
            )
        else:
            counts_df = (
                df.select(key_hash)
                .sample(PROBE_FRACTION, seed=0)
                .rollup("_key")
                .count()
            )
        sorted_df = counts_df.orderBy(F.desc("count"), "_key")
        counts = dict(
            sorted_df.take(
                1 + max(MAX_HOT_KEY_CANDIDATES, PIECES_PER_PARTITION * n_partitions)
            )
        )
        n_sampled = counts.pop(None, 0)
        required_tasks = math.ceil(n_sampled / PROBE_FRACTION / ROWS_PER_TASK)
        n_tasks = max(required_tasks, n_partitions)
        bucket_size = n_sampled / (PIECES_PER_PARTITION * n_tasks)
        buckets_per_key = [
            (key, math.ceil(count / bucket_size))
            for key, count in counts.items()
            if count > bucket_size
        ]
        # Adaptive query execution may coalesce the shuffle partitions down to one per core.
        is_large = required_tasks > min(
            n_partitions, spark.sparkContext.defaultParallelism
        )
        return cls(
            keys,
            n_tasks,
            is_large,
            from_rows(spark, buckets_per_key, "_key bigint, _ways bigint"),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows and all other rows, without a shuffle."""
        return self._meet_hot(df, "left_semi"), self._meet_hot(df, "left_anti")

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a :data:`SALT` column that spreads each hot key over its salt buckets and is 0 for other keys."""
        return self._with_salt(df, lambda n_buckets: F.pmod(row_salt(df), n_buckets))

    def repeated(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every :data:`SALT` value that :meth:`salted` can assign to its key."""
        return self._with_salt(
            df, lambda n_buckets: F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )

    def _with_salt(
        self, df: DataFrame, salt_func: Callable[[Column], Column]
    ) -> DataFrame:
        return self._meet_hot(df, "left").select(
            *df.columns, salt_func(F.coalesce("_ways", F.lit(1))).alias(SALT)
        )

    def _meet_hot(self, df: DataFrame, how: str) -> DataFrame:
        return (
            df.withColumn("_key", F.xxhash64(*self.keys))
            .join(F.broadcast(self.hot), "_key", how)
            .drop("_key")
        )


def reduce_by(
    df: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Aggregate to one row per key in tasks of bounded size, for high-cardinality, nearly unique keys.

    ``agg_funcs`` maps each value column to an aggregate that can merge its own partial results, such as sum
    or max. A plain ``groupBy`` would hold all keys of a scan task in memory while barely reducing the data,
    so in a large table only the hot keys are pre-aggregated before the shuffle. If ``profile`` covers only a
    subset of the keys, a large result is partitioned by that subset.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        )

    profile = profile or KeyProfile.of(df, keys)
    if profile.is_large:
        hot_df, cold_df = profile.split(df.select(*keys, *agg_funcs))
        df = cold_df.unionByName(aggregate(hot_df)).repartition(
            profile.n_tasks, *profile.keys
        )
    return aggregate(df)


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by ``partition_col`` for a partitioned write, in tasks of bounded size."""
    profile = KeyProfile.of(df, [partition_col])
    if not profile.is_large:
        return df.hint("rebalance", partition_col)
    return (
        profile.salted(df).repartition(profile.n_tasks, partition_col, SALT).drop(SALT)
    )


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    probe_df: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a :data:`SALT` column to both sides of a join or cogroup, to be used as an additional key.

    Each hot key of ``skewed_df`` is split into salt buckets in proportion to its size, and the matching rows
    of ``other_df`` are replicated for every bucket. All other keys get salt 0 and cost nothing extra.
    Pass ``probe_df`` to detect hot keys from a table with the same keys that is cheaper to scan.
    """
    profile = KeyProfile.of(skewed_df if probe_df is None else probe_df, keys)
    return profile.salted(skewed_df), profile.repeated(other_df)


def expand_ranges(
    df: DataFrame,
    first: Column,
    last: Column,
    index_col: str,
    keys: Sequence[str],
    chunk: int = EXPANSION_CHUNK,
) -> DataFrame:
    """Explode each row into one row per ``index_col`` value in ``[first, last]``. Requires 0 <= first <= last.

    Long ranges are split into chunks and shuffled before they are exploded. The result is partitioned by
    ``keys`` and the added :data:`CHUNK` column, so grouping by any superset of those needs no shuffle.
    """
    chunk_ids = F.sequence(integer_divide(first, chunk), integer_divide(last, chunk))
    start = F.col(CHUNK) * chunk
    return (
        df.withColumn(CHUNK, F.explode(chunk_ids))
        .repartition(shuffle_partitions(df.sparkSession), *keys, CHUNK)
        .withColumn(
            index_col,
            F.explode(
                F.sequence(F.greatest(first, start), F.least(last, start + chunk - 1))
            ),
        )
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Invert a ``groupBy().count()``: repeat each row ``count_col`` times and drop that column."""
    columns = [name for name in df.columns if name != count_col]
    return expand_ranges(
        df.where(F.col(count_col) > 0), F.lit(1), F.col(count_col), "_copy", columns
    ).select(*columns)
