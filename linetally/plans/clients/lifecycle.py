"""Lifecycle analyses of new, continuing and lost clients, classified by the months they were billed in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.bands import with_age_band
from linetally.functions.money import sum_amounts
from linetally.operators.daysets import subtract_day_mask
from linetally.plans.rollups import (
    all_records,
    client_bills,
    client_months,
    is_continuing,
    is_lost,
    is_new,
    sms_day_masks,
    drop_null_client_ids,
    zero_sms_records,
)
from linetally.sources.tables import Tables


def client_status_between_months(
    clients: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    """Classify each registered or billed client as ``new``, ``continuing``, ``lost`` or ``unbilled``."""
    status = (
        F.when(is_continuing(), "continuing")
        .when(is_new(), "new")
        .when(is_lost(), "lost")
        .otherwise("unbilled")
    )
    return (
        drop_null_client_ids(client_months(previous, current))
        .join(
            clients.select("id_cliente", F.lit(True).alias("registered")),
            "id_cliente",
            "full",
        )
        .select(
            "id_cliente",
            status.alias("status"),
            "registered",
            "n_previous",
            "n_current",
        )
        .fillna({"registered": False, "n_previous": 0, "n_current": 0})
    )


def churn_by_segment(
    clients: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    """Compute churn rate and lost revenue per segment for registered clients billed in the previous month.

    Clients are segmented by country, age band and whether they held multiple contracts.
    """
    return (
        client_months(previous, current)
        .where(F.col("n_previous") > 0)
        .join(with_age_band(clients), "id_cliente")
        .groupBy(
            "pais", "grupo_edad", (F.col("n_previous") > 1).alias("multi_contract")
        )
        .agg(
            F.count("*").alias("n_clients"),
            F.count_if(is_lost()).alias("n_lost"),
            (F.count_if(is_lost()) / F.count("*")).alias("churn_rate"),
            sum_amounts(F.when(is_lost(), F.col("amount_previous"))).alias(
                "lost_amount"
            ),
        )
    )


def new_client_minutes(
    totals: DataFrame,
    clients: DataFrame,
    previous: DataFrame,
    current: DataFrame,
    keep_no_usage: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Return new registered clients with their billed amount and call minutes, sorted by minutes if ``ordered``.

    ``totals`` is the result of the ``all_records`` rollup. Total minutes are null if either call type has
    only null values. Clients without usage records are excluded unless ``keep_no_usage`` is set.
    """
    new_clients = (
        client_bills(current)
        .join(previous.select("id_cliente").distinct(), "id_cliente", "left_anti")
        .join(totals, "id_cliente", "left" if keep_no_usage else "inner")
        .join(clients, "id_cliente")
        .select(
            "id_cliente",
            F.col("nombre").alias("nombre_cliente_nuevo"),
            F.col("total_importe").alias("importe_total_mes_actual"),
            "edad",
            (F.col("mobile_minutes") + F.col("landline_minutes")).alias(
                "total_minutos"
            ),
        )
    )
    return (
        new_clients.orderBy("total_minutos", "id_cliente") if ordered else new_clients
    )


def continuing_client_zero_sms(
    zero_sms: DataFrame,
    clients: DataFrame,
    previous: DataFrame,
    current: DataFrame,
    ordered: bool = True,
) -> DataFrame:
    """Return the number of zero-SMS usage records for each continuing client.

    ``zero_sms`` is the result of the ``zero_sms_records`` rollup. This counts records rather than distinct
    dates, and excludes clients with no such records.
    """
    zero_sms_counts = (
        _continuing_clients(clients, previous, current)
        .join(zero_sms, "id_cliente")
        .select(
            "id_cliente", "nombre", "edad", F.col("n_records").alias("dias_sin_sms")
        )
    )
    return zero_sms_counts.orderBy("id_cliente") if ordered else zero_sms_counts


def continuing_client_days_without_sms(
    usage: DataFrame, clients: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    """For each continuing client, count the dates with a zero-SMS record and no record with a positive SMS count."""
    n_days_without_sms = F.sum(
        F.bit_count(subtract_day_mask(F.col("without_sms"), F.col("with_sms")))
    )
    return (
        _continuing_clients(clients, previous, current)
        .join(
            sms_day_masks(usage)
            .groupBy("id_cliente")
            .agg(n_days_without_sms.alias("n_days")),
            "id_cliente",
            "left",
        )
        .select(
            "id_cliente", "nombre", "edad", F.zeroifnull("n_days").alias("dias_sin_sms")
        )
        .orderBy("id_cliente")
    )


def _continuing_clients(
    clients: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    return (
        client_months(previous, current)
        .where(is_continuing())
        .join(clients, "id_cliente")
    )


def run_client_status_between_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every known client as new, continuing, lost or unbilled."""
    tables = Tables.in_folder(spark, data_dir)
    return client_status_between_months(tables.clients, tables.previous, tables.current)


def run_churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure churn and lost revenue by country, age band and multi-contract status."""
    tables = Tables.in_folder(spark, data_dir)
    return churn_by_segment(tables.clients, tables.previous, tables.current)


def run_new_client_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List this month's new clients with their billed amount and call minutes."""
    tables = Tables.in_folder(spark, data_dir)
    return new_client_minutes(
        all_records().of(tables.usage), tables.clients, tables.previous, tables.current
    )


def run_continuing_client_zero_sms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-SMS usage records per continuing client."""
    tables = Tables.in_folder(spark, data_dir)
    zero_sms = zero_sms_records().of(tables.usage)
    return continuing_client_zero_sms(
        zero_sms, tables.clients, tables.previous, tables.current
    )


def run_continuing_client_days_without_sms(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count calendar days without SMS per continuing client, including clients with a count of 0."""
    tables = Tables.in_folder(spark, data_dir)
    return continuing_client_days_without_sms(
        tables.usage, tables.clients, tables.previous, tables.current
    )
