"""File operations using the Hadoop FileSystem API, so they work with any URI that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.createNewFile(hadoop_path)


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that contain a file named ``marker``."""
    return sorted(
        path.split("/")[-2] for path in glob_paths(spark, f"{parent}/*/{marker}")
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def change_extensions(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the files in ``folder`` that end in ``old_suffix`` to end in ``new_suffix``."""
    filesystem, hadoop_path = _resolve(spark, folder)
    statuses = filesystem.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        source_path = statuses.next().getPath()
        if source_path.getName().endswith(old_suffix):
            target_path = source_path.toString().removesuffix(old_suffix) + new_suffix
            if not filesystem.rename(source_path, _resolve(spark, target_path)[1]):
                raise OSError(
                    f"{source_path.toString()} could not be renamed to {target_path}"
                )


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique subfolder of ``parent``. Only the subfolder is deleted when the application exits."""
    filesystem, temp_folder = _make_unique_folder(spark, parent)
    filesystem.deleteOnExit(temp_folder)
    return temp_folder.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique subfolder of ``parent``. Only the subfolder is deleted when the context exits."""
    filesystem, temp_folder = _make_unique_folder(spark, parent)
    try:
        yield temp_folder.toString()
    finally:
        filesystem.delete(temp_folder, True)


def _make_unique_folder(
    spark: SparkSession, parent: str
) -> tuple[JavaObject, JavaObject]:
    filesystem, folder = _resolve(
        spark, f"{parent}/linetally-temporary-{uuid.uuid4().hex}"
    )
    filesystem.mkdirs(folder)
    return filesystem, folder


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
