"""Iterative sigma clipping of integers, using exact arithmetic."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from linetally.functions.logic import any_of
from linetally.sources.inline import from_rows
from linetally.sources.scratch import materialize

# Values with the same sign, bit length and first CELL_BITS bits share a cell (a histogram bin). A group
# thus has at most 2 * (65 - CELL_BITS) * 2 ** (CELL_BITS - 1) cells, and small values get one each.
CELL_BITS = 12

_RESULT_SCHEMA = "n_values bigint, n_kept bigint, n_steps int, mean double, stddev double, max bigint"


def sigma_clip(
    df: DataFrame,
    group_col: str,
    value_col: str,
    sigmas: int,
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """Remove values more than ``sigmas`` population standard deviations from the mean, until convergence.

    ``group_col`` must have low cardinality, such as the bands. Returns one row per group: ``n_values``,
    ``n_kept``, ``n_steps`` (iterations that removed values), and the ``mean``, ``stddev`` and ``max``
    of the remaining values.

    The input is scanned once to build a histogram. Spark aggregates it into a bounded number of cells,
    on which the driver can run many iterations. The histogram is re-aggregated, within the new bounds,
    only when a clipping bound falls inside a cell.
    """
    counts = (
        df.dropna(subset=value_col)
        .groupBy(group_col, F.col(value_col).alias("value"))
        .count()
    )
    histogram = materialize(counts)
    group_type = histogram.schema[group_col].dataType.simpleString()
    states: dict[object, _ClipState] = defaultdict(_ClipState)
    remaining = histogram
    while True:
        cells = defaultdict(list)
        for cell in _summarize_cells(remaining, group_col, cell_bits).collect():
            cells[cell[group_col]].append(cell)
        pending = [key for key in cells if not states[key].settle(cells[key], sigmas)]
        if not pending:
            break
        within_bounds = [
            F.col(group_col).eqNullSafe(key)
            & F.col("value").between(states[key].low, states[key].high)
            for key in pending
        ]
        remaining = histogram.where(any_of(within_bounds))
    schema = f"{group_col} {group_type}, {_RESULT_SCHEMA}"
    return from_rows(
        df.sparkSession,
        [(key, *state.outcome) for key, state in states.items()],
        schema,
    )


def _summarize_cells(histogram: DataFrame, group_col: str, cell_bits: int) -> DataFrame:
    """Compute each cell's min, max, count, and the sum and sum of squares of the offsets from its ``base``."""
    value, count = F.col("value"), F.col("count")
    shift_bits = F.greatest(
        F.length(F.bin(F.greatest(value, F.bitwise_not(value)))) - cell_bits, F.lit(0)
    )
    base = F.call_function(
        "shiftleft", F.call_function("shiftright", value, shift_bits), shift_bits
    )
    offset = (value - F.col("base")).cast("decimal(19,0)")
    return (
        histogram.withColumn("base", base)
        .groupBy(group_col, "base")
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum(count).alias("n"),
            F.sum(offset * count).alias("excess"),
            F.sum(offset * offset * count).alias("excess_squared"),
        )
    )


@dataclass
class _ClipState:
    """Sigma clipping state for one group."""

    low: int = -(2**63)
    high: int = 2**63 - 1
    n_values: int = 0
    n_steps: int = 0
    outcome: tuple = ()

    def settle(self, summaries: list[Row], sigmas: int) -> bool:
        """Clip the cells iteratively. Return True on convergence, or False if a bound splits a cell first."""
        cells = [_CellStats.of(summary) for summary in summaries]
        self.n_values = self.n_values or sum(cell.n for cell in cells)
        while all(self.low <= cell.low and cell.high <= self.high for cell in cells):
            n = sum(cell.n for cell in cells)
            total = sum(cell.total for cell in cells)
            # `scaled_variance` is the variance times n squared; `margin` is the allowed deviation times n.
            scaled_variance = n * sum(cell.squares for cell in cells) - total * total
            margin = math.isqrt(sigmas * sigmas * scaled_variance)
            min_value = min(cell.low for cell in cells)
            max_value = max(cell.high for cell in cells)
            self.low, self.high = max(min_value, -((margin - total) // n)), min(
                max_value, (total + margin) // n
            )
            if (self.low, self.high) == (min_value, max_value):
                self.outcome = (
                    self.n_values,
                    n,
                    self.n_steps,
                    total / n,
                    math.sqrt(scaled_variance) / n,
                    max_value,
                )
                return True
            self.n_steps += 1
            cells = [
                cell
                for cell in cells
                if cell.high >= self.low and cell.low <= self.high
            ]
        return False


class _CellStats(NamedTuple):
    low: int
    high: int
    n: int
    total: int
    squares: int

    @classmethod
    def of(cls, summary: Row) -> _CellStats:
        _, base, low, high, n, offset_sum, offset_sq_sum = summary
        return cls(
            low,
            high,
            n,
            n * base + int(offset_sum),
            n * base * base + 2 * base * int(offset_sum) + int(offset_sq_sum),
        )
