"""Contract analyses derived from invoices. Each invoice row represents one contract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.money import TOTAL_TYPE, round_to_cents
from linetally.operators.ordered import range_partition_groups, running_sum
from linetally.operators.ranking import top_overall
from linetally.operators.skew import CHUNK, expand_ranges
from linetally.plans.billing.pricing import CONTRACT
from linetally.plans.rollups import (
    union_invoice_months,
    month_counts,
    drop_null_client_ids,
)
from linetally.sources.catalog import register_external_tables, qualified_name
from linetally.sources.schemas import CURRENT_INVOICES
from linetally.sources.tables import Tables


def multi_contract_clients(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Return registered clients with more than one contract, and their contract counts."""
    return (
        _multi_contract_clients(invoices)
        .join(clients, "id_cliente")
        .select("id_cliente", "nombre", "num_contratos")
    )


def multi_contract_client_count(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one row counting the client ids with more than one contract, and how many of them are registered."""
    registered_clients = clients.select("id_cliente", F.lit(True).alias("registered"))
    return (
        _multi_contract_clients(invoices)
        .join(registered_clients, "id_cliente", "left")
        .agg(
            F.count("*").alias("n_clients"), F.count("registered").alias("n_registered")
        )
    )


def repeated_contract_keys(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return contracts billed more than once at the same price within a month, which may indicate double billing.

    ``excess_amount`` is the total of the current month's duplicate rows, excluding the first occurrence.
    """
    excess_amount = F.col("importe") * F.greatest(F.col("n_current") - 1, F.lit(0))
    return (
        _contract_counts(previous, current)
        .where(F.greatest("n_previous", "n_current") > 1)
        .withColumn("excess_amount", excess_amount.cast(TOTAL_TYPE))
    )


def repriced_contracts(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return continuing contracts whose price changed.

    Per client and offer, equal amounts are matched one-to-one across months and excluded. The remaining amounts
    are paired in descending order; an unpaired amount is a new or ended contract and is dropped.
    """
    group_keys = ["id_cliente", "id_oferta"]
    count_delta = F.col("n_current") - F.col("n_previous")
    unmatched_df = (
        _contract_counts(previous, current)
        .where(count_delta != 0)
        .select(
            *CONTRACT,
            (count_delta > 0).alias("is_current"),
            F.abs(count_delta).alias("copies")
        )
    )
    groups = range_partition_groups(
        unmatched_df, [*group_keys, "is_current"], [F.desc("importe")]
    )
    last = F.col("last_no")
    numbered_df = expand_ranges(
        groups.with_columns(last_no=running_sum("copies")).rows,
        last - F.col("copies") + 1,
        last,
        "pair_no",
        group_keys,
    )
    is_current = F.col("is_current")
    amount = F.col("importe")
    return (
        numbered_df.groupBy(*group_keys, CHUNK, "pair_no")
        .agg(
            F.max(F.when(~is_current, amount)).alias("amount_previous"),
            F.max(F.when(is_current, amount)).alias("amount_current"),
        )
        .withColumn("amount_change", F.col("amount_current") - F.col("amount_previous"))
        .where(F.col("amount_change").isNotNull())
        .drop(CHUNK)
    )


def invoice_preview(spark: SparkSession, table_name: str, n: int = 40) -> DataFrame:
    """Return the first ``n`` invoices of a catalog table. ``table_name`` may be database-qualified.

    Every column is part of the sort key, so the preview is deterministic.
    """
    invoices = round_to_cents(spark.read.table(table_name).select(*CONTRACT, "fecha"))
    order = [
        F.asc_nulls_last("id_cliente"),
        F.desc_nulls_last("importe"),
        F.asc_nulls_last("id_oferta"),
        F.asc_nulls_last("fecha"),
    ]
    return top_overall(invoices, order, n, "row_no")


def _multi_contract_clients(invoices: DataFrame) -> DataFrame:
    counts = (
        drop_null_client_ids(invoices)
        .groupBy("id_cliente")
        .agg(F.count("*").alias("num_contratos"))
    )
    return counts.where(F.col("num_contratos") > 1)


def _contract_counts(previous: DataFrame, current: DataFrame) -> DataFrame:
    return (
        union_invoice_months(previous, current)
        .dropna(subset=CONTRACT)
        .groupBy(*CONTRACT)
        .agg(*month_counts())
    )


def run_multi_contract_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clients who held several contracts in the previous month."""
    tables = Tables.in_folder(spark, data_dir)
    return multi_contract_clients(tables.previous, tables.clients)


def run_multi_contract_client_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients who held several contracts in the previous month."""
    tables = Tables.in_folder(spark, data_dir)
    return multi_contract_client_count(tables.previous, tables.clients)


def run_repeated_contract_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts that may have been billed twice in one month."""
    tables = Tables.in_folder(spark, data_dir)
    return repeated_contract_keys(tables.previous, tables.current)


def run_repriced_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the old and new price of every contract whose price changed."""
    tables = Tables.in_folder(spark, data_dir)
    return repriced_contracts(tables.previous, tables.current)


def run_invoice_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first 40 current invoices in report order, read through the catalog."""
    database = register_external_tables(spark, data_dir, [CURRENT_INVOICES])
    return invoice_preview(spark, qualified_name(database, CURRENT_INVOICES))
