"""Idempotent writes for result tables, so an interrupted job can be safely rerun."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table with ``rows`` and read it back."""
    writer = rows.write.option("partitionOverwriteMode", "static").option(
        _SUCCESS_MARKER_CONF, "true"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return read_with_schema_of(rows, path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def overwrite_partitions_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Call :func:`overwrite_partitions` and return the entire table."""
    overwrite_partitions(rows, path, partition_by)
    return read_with_schema_of(rows, path)


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read a table using the schema of ``rows``. This works even if the table has no data files."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent writes concurrently, so straggler tasks in one do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(write))
            for write in writes
        ]
        return [future.result() for future in futures]
