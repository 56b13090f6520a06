"""Access to the input tables, from a folder of Parquet files or from the catalog."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linetally.sources import schemas
from linetally.sources.catalog import qualified_name

BATCH_BYTES = 512 * 2**30


@dataclass(frozen=True)
class Tables:
    """The telecom operator's input tables, loaded lazily by calling ``read`` with the table name."""

    read: Callable[[str], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Tables:
        """Read tables from ``<folder>/<name>.parquet``, which may be a file or a folder of files."""
        return cls(
            lambda name: spark.read.schema(schemas.schema_of(name)).parquet(
                f"{folder}/{name}.parquet"
            )
        )

    @classmethod
    def in_catalog(
        cls, spark: SparkSession, database: str | None = None, prefix: str = ""
    ) -> Tables:
        """Read raw or typed tables named ``<prefix><name>`` from ``database`` (the current one by default)."""
        return cls(
            lambda name: spark.read.table(
                qualified_name(database, prefix + name)
            ).select(*schemas.COLUMNS[name])
        )

    @property
    def clients(self) -> DataFrame:
        return self.read(schemas.CLIENTS)

    @property
    def offers(self) -> DataFrame:
        return self.read(schemas.OFFERS)

    @property
    def previous(self) -> DataFrame:
        """The previous month's invoices."""
        return self.read(schemas.PREVIOUS_INVOICES)

    @property
    def current(self) -> DataFrame:
        """The current month's invoices."""
        return self.read(schemas.CURRENT_INVOICES)

    @property
    def usage(self) -> DataFrame:
        return self.read(schemas.USAGE)

    @property
    def corrections(self) -> DataFrame:
        return self.read(schemas.CORRECTIONS)

    @property
    def movements(self) -> DataFrame:
        return self.read(schemas.MOVEMENTS)

    @property
    def usage_lines(self) -> DataFrame:
        return self.read(schemas.USAGE_LINES)

    @property
    def invoice_messages(self) -> DataFrame:
        return self.read(schemas.INVOICE_MESSAGES)


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream that picks up new files as they land.

    A backlog is processed in micro-batches of about ``batch_bytes`` of input files.
    """
    reader = spark.readStream.schema(schemas.schema_of(name)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a single-file path but accepts a glob, which matches either a file or a folder.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")
