"""Helpers for the few operators that run numpy or Arrow code inside Spark tasks."""

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")


def register_pickle_by_value(module_name: str) -> None:
    """Serialize the module's functions with the tasks that use them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_object(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object together with its class, and return a function that deserializes it in a task."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(pickled.value)


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    """Buffer a task's record batches into non-empty tables of about ``chunk_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def sum_in_chunks(
    df: DataFrame, keys: Sequence[str], value_col: str, chunk_rows: int = 50_000
) -> DataFrame:
    """Compute partial sums of the integer ``value_col`` per key and partition chunk. Supports streaming DataFrames.

    This reduces hot keys before a shuffle, like Spark's partial aggregation, but in bounded memory.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_rows):
            max_abs = max(
                abs(bound or 0)
                for bound in pc.min_max(chunk[value_col]).as_py().values()
            )
            # Arrow's sums wrap around silently, so chunks that could overflow are left for Spark to aggregate.
            if max_abs * len(chunk) < 2**63:
                sums = chunk.group_by(list(keys), use_threads=False).aggregate(
                    [(value_col, "sum")]
                )
                chunk = (
                    sums.select([*keys, f"{value_col}_sum"])
                    .rename_columns([*keys, value_col])
                    .cast(chunk.schema)
                )
            yield from chunk.to_batches()

    projected_df = df.select(*keys, F.col(value_col).cast("bigint"))
    return projected_df.mapInArrow(pre_aggregate, projected_df.schema)


def as_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert non-null numeric columns to a matrix with one row per table row."""
    return np.column_stack([table[name].to_numpy() for name in columns])


register_pickle_by_value(__name__)
