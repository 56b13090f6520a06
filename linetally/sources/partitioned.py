"""Time-partitioned history for streaming jobs, so each batch reads only the partitions it affects."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linetally.operators.skew import repartition_for_write
from linetally.sources.inline import from_rows
from linetally.sources.paths import glob_paths
from linetally.sources.sinks import overwrite_partitions

COMPACTION_THRESHOLD = 16


class _Folder(NamedTuple):
    version: int
    is_new: bool
    partition: str
    path: str


@dataclass(frozen=True)
class PartitionedLog:
    """A versioned Parquet log stored as ``<column>=<value>/version=N/new=true``.

    The partition ``column`` must be a non-null calendar unit. Once a partition has ``fold_every`` active
    folders, the next version that appends to it also compacts them into a ``new=false`` folder, applying
    ``fold`` if given. The superseded folders are no longer read. Rewriting the latest version overwrites it.
    """

    spark: SparkSession
    path: str
    schema: str
    column: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    fold_every: int = COMPACTION_THRESHOLD

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` as the given version. It is evaluated twice, first to size the write."""
        self._write(df, version, is_new=True)
        to_compact = [
            value
            for value in self.touched_by(version)
            if len(self._live(value, version)) >= self.fold_every
        ]
        if to_compact:
            history_df = self.read(to_compact, before=version)
            self._write(
                self.fold(history_df) if self.fold else history_df,
                version,
                is_new=False,
            )

    def touched_by(self, version: int) -> list[str]:
        """Return the partitions that the given version appended to."""
        return [folder.partition for folder in self._find("*", version, "true")]

    def written_in(self, version: int) -> DataFrame:
        """Return the rows appended in the given version."""
        return self._load(self._find("*", version, "true")).drop("version")

    def read(
        self, partitions: Iterable[object] | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the given partitions (all by default), including each row's effective ``version``."""
        if partitions is None:
            partitions = [
                path.rpartition("=")[2]
                for path in glob_paths(self.spark, f"{self.path}/{self.column}=*")
            ]
        return self._load(
            [folder for value in partitions for folder in self._live(value, before)]
        )

    def _live(self, partition: object, before: float) -> list[_Folder]:
        folders = sorted(
            folder
            for folder in self._find(partition, "*", "*")
            if folder.version < before
        )
        return folders[
            max(
                (i for i, folder in enumerate(folders) if not folder.is_new), default=0
            ) :
        ]

    def _find(self, partition: object, version: object, is_new: str) -> list[_Folder]:
        folders = []
        for path in glob_paths(
            self.spark,
            f"{self.path}/{self.column}={partition}/version={version}/new={is_new}",
        ):
            value, version_str, new_flag = (
                segment.partition("=")[2] for segment in path.split("/")[-3:]
            )
            folders.append(_Folder(int(version_str), new_flag == "true", value, path))
        return folders

    def _load(self, folders: Sequence[_Folder]) -> DataFrame:
        schema = f"{self.schema}, version bigint, new string"
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = (
            reader.parquet(*[folder.path for folder in folders])
            if folders
            else from_rows(self.spark, [], schema)
        )
        return df.withColumn(
            "version", F.col("version") - (F.col("new") == "false").cast("int")
        ).drop("new")

    def _write(self, df: DataFrame, version: int, is_new: bool) -> None:
        repartitioned_df = repartition_for_write(
            df.to(StructType.fromDDL(self.schema)), self.column
        )
        versioned_df = repartitioned_df.withColumns(
            {"version": F.lit(version), "new": F.lit(is_new)}
        )
        overwrite_partitions(versioned_df, self.path, [self.column, "version", "new"])
