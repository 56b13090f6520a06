"""The skyline, or Pareto front: the rows that no other row dominates."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.logic import all_of
from linetally.functions.numbers import sum_columns
from linetally.operators.joins import lookup_join
from linetally.operators.tasks import as_matrix, iter_chunks, register_pickle_by_value
from linetally.session import shuffle_partitions
from linetally.sources.scratch import materialize

register_pickle_by_value(__name__)

BLOCK_ROWS = 50_000
_COMPARISON_BATCH_SIZE = 512
# Each axis is split at 2^6 - 1 quantiles for the Z-order.
_GRID_BITS = 6


def skyline(
    df: DataFrame, columns: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the rows for which no other is at least as high in all the non-null ``columns`` and higher in one.

    A row dominated within any block is dominated globally, so each task first prunes its own rows
    without a shuffle. The remaining points are partitioned into compact regions with equal point counts. A point
    is then replicated only to regions whose lower bounds it meets on every axis, as it can dominate nothing elsewhere.
    """

    def drop_dominated(block: pa.Table) -> pa.Table:
        return block.filter(_is_undominated(as_matrix(block, columns)))

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, block_rows):
            yield from drop_dominated(chunk).to_batches()

    def prune_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region_skyline = []
        for chunk in iter_chunks(batches, block_rows):
            undominated = drop_dominated(pa.concat_tables([*region_skyline, chunk]))
            region_skyline = [undominated.filter(undominated["_resident"])]
        for table in region_skyline:
            yield from table.to_batches()

    candidates = materialize(df.mapInArrow(prune_partition, df.schema))
    replicated_df = _replicate_to_regions(
        _assign_regions(candidates.select(*columns).distinct()), columns
    )
    partitioned_df = replicated_df.repartitionById(
        shuffle_partitions(df.sparkSession), "_region"
    )
    skyline_df = partitioned_df.sortWithinPartitions(F.desc("_resident")).mapInArrow(
        prune_region, replicated_df.schema
    )
    return lookup_join(
        candidates, materialize(skyline_df.select(*columns)), columns, "left_semi"
    ).select(*df.columns)


def _assign_regions(points: DataFrame) -> DataFrame:
    """Add ``_region`` by range-partitioning on the Z-order of a quantile grid, one region per shuffle partition."""
    columns = points.columns
    bits = min(_GRID_BITS, 62 // len(columns))
    probabilities = [i / 2**bits for i in range(1, 2**bits)]
    splits = points.agg(
        *[F.percentile_approx(name, probabilities) for name in columns]
    ).first()
    cells = {
        f"_cell{axis}": sum_columns(
            [
                F.lit(0),
                *[(F.col(name) > split).cast("int") for split in splits[axis] or []],
            ]
        )
        for axis, name in enumerate(columns)
    }
    z_order = sum_columns(
        F.bit_get(cell, F.lit(bit)).cast("bigint") * 2 ** (bit * len(columns) + axis)
        for axis, cell in enumerate(cells)
        for bit in range(bits)
    )
    ranged_df = (
        points.withColumns(cells)
        .select(z_order.alias("_z"), *columns)
        .repartitionByRange("_z", *columns)
    )
    return materialize(
        ranged_df.select(*columns, F.spark_partition_id().alias("_region"))
    )


def _replicate_to_regions(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replicate each point to every ``_region`` whose lower bounds it meets; ``_resident`` flags its own region."""
    lower_bounds = points.groupBy("_region").agg(
        *[F.min(name).alias(name) for name in columns]
    )
    target_regions = F.filter(
        "_corners",
        lambda bounds: all_of(F.col(name) >= bounds[name] for name in columns),
    )
    return (
        points.withColumn(
            "_corners", lower_bounds.agg(F.collect_list(F.struct("*"))).scalar()
        )
        .select(
            *columns,
            F.col("_region").alias("_home"),
            F.explode(target_regions["_region"]).alias("_region"),
        )
        .select(
            *columns, "_region", (F.col("_region") == F.col("_home")).alias("_resident")
        )
    )


def _is_undominated(points: np.ndarray) -> np.ndarray:
    """Return a mask of undominated points, comparing in batches by descending rank sum and pruning after each."""
    # A point dominates another if and only if it is at least as high on every axis and has a higher rank sum.
    ranks = [np.unique(coordinate, return_inverse=True)[1] for coordinate in points.T]
    rank_sum = sum(ranks)
    scores = np.column_stack([*ranks, rank_sum])
    thresholds = np.column_stack([*ranks, rank_sum + 1])
    undominated = np.ones(len(points), dtype=bool)
    pending = np.argsort(-rank_sum)
    while len(pending):
        batch = pending[:_COMPARISON_BATCH_SIZE]
        remaining = pending[_COMPARISON_BATCH_SIZE:]
        undominated[pending] = ~_is_weakly_dominated(thresholds[pending], scores[batch])
        pending = remaining[undominated[remaining]]
    return undominated


def _is_weakly_dominated(targets: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return, per target, whether any candidate is at least as high on every axis. Candidate sets are bitsets."""
    bitmasks = np.packbits(
        np.eye(len(candidates), _COMPARISON_BATCH_SIZE, dtype=bool), axis=1
    ).view(np.uint64)
    dominators = ~np.uint64(0)
    for target_values, candidate_values in zip(targets.T, candidates.T):
        order = np.argsort(-candidate_values)
        prefix_masks = np.pad(
            np.bitwise_or.accumulate(bitmasks[order]), ((1, 0), (0, 0))
        )
        dominators = (
            dominators
            & prefix_masks[
                np.searchsorted(-candidate_values[order], -target_values, side="right")
            ]
        )
    return dominators.any(axis=1)
