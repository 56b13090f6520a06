"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from linetally.sources.paths import make_temp_folder, temporary_folder

log = logging.getLogger(__name__)

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_folder()


def output_folder(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return a job's output path: ``output_dir`` if given, otherwise a unique path in the shared folder."""
    folder = (
        output_dir or f"{shared_folder(spark)}/linetally-{label}-{uuid.uuid4().hex}"
    )
    log.info("%s is written to %s", label, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows once to a temporary table in the shared folder and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    return _store(rows, _scoped_folder.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data materialized in this context when it exits, rather than when the application exits.

    Yields a function that materializes into the enclosing scope, for results that must outlive this one.
    """
    outer_folder = _scoped_folder.get()
    with temporary_folder(spark, shared_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield lambda rows: _store(rows, outer_folder)
        finally:
            _scoped_folder.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _store(rows: DataFrame, folder: str | None) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder or _application_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    parent = shared_folder(spark)
    if parent not in _application_folders:
        _application_folders[parent] = make_temp_folder(spark, parent)
    return _application_folders[parent]


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="linetally-")
