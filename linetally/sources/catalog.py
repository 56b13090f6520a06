"""Databases and tables in Spark's catalog."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linetally.sources import schemas
from linetally.sources.paths import absolute_path
from linetally.sources.scratch import shared_folder


class MissingInputError(LookupError):
    """Raised when a required table or column is missing from the catalog."""


def qualified_name(database: str | None, table: str) -> str:
    """Return ``database.table``, or the unqualified table name if no database is given."""
    return f"{database}.{table}" if database else table


def ensure_database(spark: SparkSession, database: str | None = None) -> str:
    """Create the database if it does not exist and return its name. Generate a unique name if none is given."""
    if not database:
        return _working_database(spark, uuid.uuid4())
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    return database


def save_table(
    rows: DataFrame, database: str, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a catalog table and read it back by its qualified name.

    The path is set explicitly to make the table external. Spark refuses to create a managed table over
    files left by an interrupted load, whereas an external table overwrites them.
    """
    spark = rows.sparkSession
    table_path = f"{spark.catalog.getDatabase(database).locationUri}/{table}"
    writer = rows.write.options(path=table_path, partitionOverwriteMode="static")
    writer.saveAsTable(
        qualified_name(database, table), "parquet", "overwrite", list(partition_by)
    )
    return spark.read.table(qualified_name(database, table))


def table_location(spark: SparkSession, name: str) -> str | None:
    """Return the table's storage location, or None for a view or a table without one."""
    metadata_rows = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    return {row.col_name: row.data_type for row in metadata_rows}.get("Location")


def register_external_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> str:
    """Register input files as external tables without copying them, and return the database name.

    Each ``data_dir`` gets its own database.
    """
    data_dir = absolute_path(spark, data_dir)
    database = _working_database(spark, uuid.uuid5(uuid.NAMESPACE_URL, data_dir))
    for table in tables:
        name = qualified_name(database, table)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schemas.schema_of(table)}) USING parquet LOCATION :path",
            {"name": name, "path": f"{data_dir}/{table}.parquet"},
        )
        spark.catalog.refreshTable(name)
    return database


def require_tables(
    spark: SparkSession, database: str | None, tables: Iterable[str], prefix: str = ""
) -> None:
    """Check that the tables and their columns exist, raising one :class:`MissingInputError` listing any missing."""
    missing = []
    for table in tables:
        name = qualified_name(database, prefix + table)
        if not spark.catalog.tableExists(name):
            missing.append(f"table {name}")
            continue
        existing_cols = {column.lower() for column in spark.read.table(name).columns}
        missing += [
            f"column {name}.{column}"
            for column in schemas.COLUMNS[table]
            if column not in existing_cols
        ]
    if missing:
        raise MissingInputError("missing " + ", ".join(missing))


def _working_database(spark: SparkSession, database_id: uuid.UUID) -> str:
    """Create an internal database under the shared directory if it does not exist, and return its name."""
    name = f"linetally_{database_id.hex}"
    location = absolute_path(spark, f"{shared_folder(spark)}/{name}.db")
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        {"name": name, "path": location},
    )
    return name
