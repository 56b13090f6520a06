"""Skew-tolerant window functions for groups of any size.

``Window.partitionBy(group)`` sends a whole group to one task. This module instead range-partitions the
rows into evenly sized slices, regardless of group boundaries. Each slice evaluates the window locally,
and groups that span slices exchange one summary row per slice to carry the result across boundaries::

    range_partition_groups(usage, by=["band"], order=["fecha"]).with_columns(cumulative_mb=running_sum("mb")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linetally.operators.skew import row_salt
from linetally.session import shuffle_partitions
from linetally.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedFunction:
    """A window function evaluated in three phases.

    ``summary`` is the partial aggregate of a group's rows in one slice. ``carry`` computes each slice's
    carry-in value from the group's ordered partial aggregates. ``finish`` combines that value, which is
    null for a group contained in one slice, with the slice's local window result.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned into consecutive slices by :func:`range_partition_groups`."""

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[Column | str]

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows, preserving their order and slice assignment."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def with_columns(self, **functions: SlicedFunction) -> OrderedGroups:
        """Add one column for each named function."""
        slice_key = F.struct(*self.by, _SLICE).alias("_piece")
        cross_slice_window = Window.partitionBy(*self.by).orderBy(_SLICE)
        # Each slice boundary splits at most one group, so at most two rows per slice pass the filter.
        carry_df = (
            self.sliced.groupBy(*self.by, _SLICE)
            .agg(*[func.summary.alias(name) for name, func in functions.items()])
            .select(
                slice_key,
                F.count("*")
                .over(_unbounded_frame(cross_slice_window))
                .alias("_slices"),
                *[
                    func.carry(F.col(name), cross_slice_window).alias(f"_{name}")
                    for name, func in functions.items()
                ],
            )
            .where(F.col("_slices") > 1)
        )
        local_window = Window.partitionBy(*self.by, _SLICE).orderBy(*self.order)
        result_cols = [
            func.finish(F.col(f"_{name}"), local_window).alias(name)
            for name, func in functions.items()
        ]
        # Hash partitioning on the slice id would give some tasks several slices and others none.
        partitioned_df = self.sliced.repartitionById(
            shuffle_partitions(self.sliced.sparkSession), _SLICE
        )
        joined_df = partitioned_df.select("*", slice_key).join(
            F.broadcast(carry_df), "_piece", "left"
        )
        return replace(
            self, sliced=joined_df.select(*self.sliced.columns, *result_cols)
        )


def range_partition_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> OrderedGroups:
    """Range-partition rows by ``by`` and ``order``. An empty ``by`` orders globally; tie order is arbitrary.

    The slices are materialized because range partitioning picks different boundaries on each evaluation.
    """
    ranged_df = df.withColumn("_scatter", row_salt(df)).repartitionByRange(
        *by, *order, "_scatter"
    )
    return OrderedGroups(
        materialize(
            ranged_df.drop("_scatter").withColumn(_SLICE, F.spark_partition_id())
        ),
        by,
        order,
    )


def running_sum(value: Column | str) -> SlicedFunction:
    """Return the cumulative sum through the current row, treating nulls as 0."""
    return SlicedFunction(
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda carry, window: F.zeroifnull(carry)
        + F.zeroifnull(F.sum(value).over(_running_frame(window))),
    )


def group_row_number() -> SlicedFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> SlicedFunction:
    """Return the sum over the row's whole group, treating nulls as 0."""
    return SlicedFunction(
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda carry, window: F.coalesce(
            carry, F.sum(value).over(_unbounded_frame(window)), F.lit(0)
        ),
    )


def running_min(value: Column | str) -> SlicedFunction:
    """Return the cumulative minimum through the current row, ignoring nulls."""
    return SlicedFunction(
        F.min(value),
        lambda summary, window: F.min(summary).over(_preceding_frame(window)),
        lambda carry, window: F.least(carry, F.min(value).over(_running_frame(window))),
    )


def lag_value(value: Column | str) -> SlicedFunction:
    """Return the previous row's value. Values must be non-null and increasing in window order."""
    return SlicedFunction(
        F.max(value),
        lambda summary, window: F.lag(summary).over(window),
        lambda carry, window: F.coalesce(F.lag(value).over(window), carry),
    )


def lead_value(value: Column | str) -> SlicedFunction:
    """Return the next row's value. Values must be increasing in window order; only a group's first may be null."""
    return SlicedFunction(
        F.min(value),
        lambda summary, window: F.lead(summary).over(window),
        lambda carry, window: F.coalesce(F.lead(value).over(window), carry),
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
