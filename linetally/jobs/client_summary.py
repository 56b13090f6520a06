"""Build a wide table with one row per registered client for downstream reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.bands import with_age_band
from linetally.functions.dates import with_dates
from linetally.operators.daysets import day_block, day_mask
from linetally.plans.rollups import (
    TOTALS,
    client_months,
    measure_totals,
    drop_null_client_ids,
)
from linetally.sources.scratch import output_folder
from linetally.sources.sinks import replace_table
from linetally.sources.tables import Tables


def client_month_summary(
    clients: DataFrame, previous: DataFrame, current: DataFrame, usage: DataFrame
) -> DataFrame:
    """Return each client's age band, usage totals, and contract counts and billed amounts for both months.

    Missing values default to 0. Usage totals cover all records, and ``usage_days`` counts their distinct valid dates.
    """
    usage_totals = (
        drop_null_client_ids(with_dates(usage))
        .groupBy("id_cliente", day_block("fecha"))
        .agg(*measure_totals(), F.bit_count(day_mask("fecha")).alias("usage_days"))
        .groupBy("id_cliente")
        .agg(*[F.sum(name).alias(name) for name in (*TOTALS.values(), "usage_days")])
    )
    billing_totals = client_months(previous, current).select(
        "id_cliente", "n_previous", "amount_previous", "n_current", "amount_current"
    )
    return (
        with_age_band(clients)
        .select("id_cliente", "grupo_edad")
        .join(billing_totals, "id_cliente", "left")
        .join(usage_totals, "id_cliente", "left")
        .fillna(0)
    )


def run_client_month_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per client with their contracts, bills and usage."""
    tables = Tables.in_folder(spark, data_dir)
    summary = client_month_summary(
        tables.clients, tables.previous, tables.current, tables.usage
    )
    return replace_table(
        summary, f"{output_folder(spark, output_dir, 'client-summary')}/client_summary"
    )
