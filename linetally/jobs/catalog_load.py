"""Load the five core inputs into typed catalog tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.dates import with_dates
from linetally.functions.logic import any_of
from linetally.functions.money import round_to_cents
from linetally.sources.catalog import ensure_database, save_table
from linetally.sources.schemas import CORE_TABLES, DATA, USAGE
from linetally.sources.sinks import write_concurrently
from linetally.sources.tables import Tables

# Maps each control total to its aggregate function and input column.
_CONTROL_AGGREGATES = {
    "n_clients": (F.count_distinct, "id_cliente"),
    "total_importe": (F.sum, "importe"),
    "total_mb": (F.sum, DATA),
    "first_date": (F.min, "fecha"),
    "last_date": (F.max, "fecha"),
}


def cast_column_types(df: DataFrame) -> DataFrame:
    """Cast ``fecha`` to date and ``importe`` to decimal, if present. Invalid values become null."""
    if "fecha" in df.columns:
        df = with_dates(df)
    return round_to_cents(df) if "importe" in df.columns else df


def load_catalog_tables(
    spark: SparkSession, tables: Tables, database: str | None, prefix: str = ""
) -> DataFrame:
    """Overwrite the core tables in ``database``, creating it if needed. No input rows are dropped.

    The tables are named ``<prefix><input>``. Usage is partitioned by date to allow partition pruning.
    Returns control totals computed from each saved table; a total is null if the table lacks its input column.
    """
    database = ensure_database(spark, database)

    def load_table(name: str) -> DataFrame:
        df = cast_column_types(tables.read(name))
        partition_by = []
        if name == USAGE:
            df = df.hint("rebalance", "fecha")
            partition_by = ["fecha"]
        return _compute_control_totals(
            name, save_table(df, database, prefix + name, partition_by)
        )

    control_totals = write_concurrently(
        spark, [partial(load_table, name) for name in CORE_TABLES]
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), control_totals
    )
    return combined.select("table_name", "n_rows", "n_incomplete", *_CONTROL_AGGREGATES)


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    columns = df.columns
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.count_if(any_of(map(F.isnull, columns))).alias("n_incomplete"),
        *[
            agg_fn(column).alias(metric)
            for metric, (agg_fn, column) in _CONTROL_AGGREGATES.items()
            if column in columns
        ],
    )


def run_load_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    table_prefix: str = "",
) -> DataFrame:
    """Load clients, offers, both invoice months and usage into typed catalog tables."""
    return load_catalog_tables(
        spark, Tables.in_folder(spark, data_dir), database, table_prefix
    )
