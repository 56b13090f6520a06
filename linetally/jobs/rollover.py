"""Month-end close: archive invoices and roll over the billing month."""

import re
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linetally.functions.dates import month_label, strict_date
from linetally.functions.money import cents, sum_amounts
from linetally.sources import paths
from linetally.sources.schemas import COLUMNS, CURRENT_INVOICES, schema_of
from linetally.sources.scratch import output_folder
from linetally.sources.sinks import SUCCESS_MARKER, write_concurrently, replace_table
from linetally.sources.tables import Tables

TABLES = ("history", "previous", "current")

_INVOICE_SCHEMA = schema_of(CURRENT_INVOICES)
_OPENED = "_OPENED"
_CLOSED = "_CLOSED"


class InvoiceStore:
    """Manage the ``previous``, ``current`` and ``history`` invoice tables, which all store raw values."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = output_dir

    def start_from(self, previous: DataFrame, current: DataFrame) -> None:
        """Initialize the store with copies of both months, unless it is already initialized."""
        marker_path = f"{self._folder}/{_OPENED}"
        if not paths.exists(self._spark, marker_path):
            months = {"previous": previous, "current": current}
            write_concurrently(
                self._spark,
                [partial(self._replace, table, df) for table, df in months.items()],
            )
            paths.touch(self._spark, marker_path)

    def open_month(self, invoices: DataFrame) -> None:
        """Overwrite ``current`` with a new month's invoices, identified by their most common billing month."""
        month = _infer_billing_month(invoices)
        if month is None:
            raise ValueError("a month without invoices cannot be opened")
        history_path = f"{self._folder}/history"
        if paths.exists(self._spark, history_path):
            reader = self._spark.read.schema(
                "was_current boolean, close string, billing_month string"
            )
            archived = (
                reader.parquet(history_path)
                .groupBy("close", "was_current")
                .agg(_most_common_month(F.col("billing_month")))
            )
            if not archived.where(F.col("month") == month).isEmpty():
                raise ValueError(f"the invoices of {month} are archived already")
        self._replace("current", invoices)

    def close_month(self, close_id: str, arrived: DataFrame | None = None) -> None:
        """Archive the invoices, move the current month to ``previous``, and truncate ``current``.

        Both tables are rebuilt from this close's committed archive, so an interrupted close can be resumed
        with the same ``close_id``. Rerunning a completed close is a no-op, and its ID cannot be reused for
        another month. After the first close, the previous month is already archived, and each close starts by
        loading ``arrived``, if given, as the current month. Invoices must not be added during a close.
        """
        if not re.fullmatch(r"[\w-]+", close_id):
            raise ValueError(
                f"a close is named with letters, digits, '-' and '_', not {close_id!r}"
            )
        archive_path = f"{self._folder}/history/close={close_id}"
        completed = paths.list_folders_with_marker(
            self._spark, f"{self._folder}/history", _CLOSED
        )
        if f"close={close_id}" in completed:
            month = None if arrived is None else _infer_billing_month(arrived)
            if month and month != _infer_billing_month(self._closed_by(archive_path)):
                raise ValueError(
                    f"{close_id!r} closed another month; the invoices of {month} need a new close id"
                )
            return
        pending = set(
            paths.list_folders_with_marker(
                self._spark, f"{self._folder}/history", SUCCESS_MARKER
            )
        ) - set(completed)
        if pending - {f"close={close_id}"}:
            raise RuntimeError(
                f"resume {', '.join(pending)} before starting another close"
            )
        if not pending:
            if completed and arrived is not None:
                self.open_month(arrived)
            invoices = self.read("current").withColumn("was_current", F.lit(True))
            if not completed:
                invoices = invoices.unionByName(
                    self.read("previous").withColumn("was_current", F.lit(False))
                )
            replace_table(
                invoices.withColumn("billing_month", _billing_month()),
                archive_path,
                ["billing_month"],
            )
        closed_invoices = self._closed_by(archive_path)
        self._replace("previous", closed_invoices)
        self._replace("current", closed_invoices.limit(0))
        paths.touch(self._spark, f"{archive_path}/{_CLOSED}")

    def read(self, table: str) -> DataFrame:
        """Read the ``previous``, ``current`` or ``history`` invoice table."""
        reader = self._spark.read.schema(_INVOICE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{self._folder}/{table}")

    def summary(self) -> DataFrame:
        """Return the row count, distinct client count and total amount per table and billing month."""
        labelled_dfs = [
            self.read(name).withColumn("table_name", F.lit(name)) for name in TABLES
        ]
        return (
            reduce(DataFrame.unionByName, labelled_dfs)
            .groupBy("table_name", _billing_month().alias("billing_month"))
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("id_cliente").alias("n_clients"),
                sum_amounts(cents(F.col("importe"))).alias("total_importe"),
            )
        )

    def _closed_by(self, archive_path: str) -> DataFrame:
        archived = self._spark.read.schema(
            f"{_INVOICE_SCHEMA}, was_current boolean"
        ).parquet(archive_path)
        return archived.where("was_current").select(*COLUMNS[CURRENT_INVOICES])

    def _replace(self, table: str, invoices: DataFrame) -> None:
        replace_table(
            invoices.to(StructType.fromDDL(_INVOICE_SCHEMA)), f"{self._folder}/{table}"
        )


def _billing_month() -> Column:
    return F.coalesce(month_label(strict_date(F.col("fecha"))), F.lit("unknown"))


def _most_common_month(month: Column) -> Column:
    return F.mode(month, deterministic=True).alias("month")


def _infer_billing_month(invoices: DataFrame) -> str | None:
    return invoices.agg(_most_common_month(_billing_month())).first()[0]


def run_invoice_month_rollover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    close_id: str = "first",
) -> DataFrame:
    """Close the month on stored copies of both invoice tables and summarize the resulting tables."""
    tables = Tables.in_folder(spark, data_dir)
    store = InvoiceStore(spark, output_folder(spark, output_dir, "invoice-book"))
    store.start_from(tables.previous, tables.current)
    store.close_month(close_id, arrived=tables.current)
    return store.summary()
