"""Weighted heavy hitters with a guaranteed error bound, without shuffling the input rows."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.tasks import iter_chunks, register_pickle_by_value
from linetally.sources.scratch import materialize

register_pickle_by_value(__name__)

CHUNK_ROWS = 1_000_000


def heavy_hitters(
    df: DataFrame,
    group_col: str,
    item_col: str,
    weight_col: str,
    min_share: float,
    error: float,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Find the items with at least ``min_share`` of their group's total weight.

    Returns ``(group_col, item_col, estimate, total)``. Groups and items must be non-null and weights
    positive. No item at or above ``min_share`` is missed, none below ``min_share - error`` is reported,
    and estimates undercount by at most ``error * total``.

    Each task aggregates one chunk of rows at a time and emits only the items with at least ``error`` of
    their group's weight in that chunk. An item's undercount across all chunks is thus below ``error * total``.
    """
    if not 0 < error < min_share:
        raise ValueError("the error must lie between 0 and the share")
    weighted = df.select(
        F.col(group_col).alias("group"),
        F.col(item_col).alias("item"),
        F.col(weight_col).alias("weight"),
    )
    summaries = weighted.mapInArrow(
        partial(_summarize_chunks, error=error, chunk_rows=chunk_rows), weighted.schema
    )
    merged = materialize(
        summaries.groupBy("group", "item").agg(F.sum("weight").alias("estimate"))
    )
    is_total = F.col("item").isNull()
    totals = merged.where(is_total).select("group", F.col("estimate").alias("total"))
    return (
        merged.where(~is_total)
        .join(totals, "group")
        .where(F.col("estimate") >= (min_share - error) * F.col("total"))
        .toDF(group_col, item_col, "estimate", "total")
    )


def _summarize_chunks(
    batches: Iterator[pa.RecordBatch], error: float, chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's candidate heavy hitters, plus each group's total as a row with a null item."""
    for chunk in iter_chunks(batches, chunk_rows):
        item_sums = chunk.group_by(["group", "item"], use_threads=False).aggregate(
            [("weight", "sum")]
        )
        item_sums = item_sums.rename_columns({"weight_sum": "weight"}).select(
            chunk.column_names
        )
        totals = item_sums.group_by("group", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        group_total = totals["weight_sum"].take(
            pc.index_in(item_sums["group"], totals["group"])
        )
        threshold = pc.multiply(group_total.cast(pa.float64(), safe=False), error)
        is_candidate = pc.greater_equal(
            item_sums["weight"].cast(pa.float64(), safe=False), threshold
        )
        yield from item_sums.filter(is_candidate).to_batches()
        null_items = pa.nulls(len(totals), chunk["item"].type)
        yield from pa.table(
            [totals["group"], null_items, totals["weight_sum"]], schema=item_sums.schema
        ).to_batches()
