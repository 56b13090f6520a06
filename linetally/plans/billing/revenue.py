"""Revenue breakdowns, month-over-month changes and billing reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.dates import filter_valid_dates
from linetally.functions.money import TOTAL_TYPE, sum_amounts, round_to_cents
from linetally.functions.numbers import total
from linetally.operators.ranking import top_overall
from linetally.operators.timelines import latest_change_day
from linetally.plans.clients.movements import daily_states
from linetally.plans.rollups import (
    union_invoice_months,
    client_bills,
    client_months,
    has_activity,
    is_lost,
    is_new,
    drop_null_client_ids,
)
from linetally.sources.schemas import DATA
from linetally.sources.tables import Tables


def top_billed_clients(
    previous: DataFrame, current: DataFrame, clients: DataFrame, n: int = 100
) -> DataFrame:
    """Return the top ``n`` clients by amount billed over both months.

    Ties are broken by the lower id. Unregistered clients are included.
    """
    client_totals = (
        client_bills(union_invoice_months(previous, current))
        .join(clients, "id_cliente", "left")
        .select(
            "id_cliente",
            "nombre",
            "n_invoices",
            F.zeroifnull("total_importe").alias("total_importe"),
        )
    )
    return top_overall(client_totals, [F.desc("total_importe"), "id_cliente"], n)


def revenue_bridge(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Break down the revenue change by client category: new, lost, increased, decreased or unchanged.

    Invoices with a null client id are reported as ``unassigned``, so the rows sum to the total change.
    """
    amount_change = F.col("amount_current") - F.col("amount_previous")
    movement = (
        F.when(F.col("id_cliente").isNull(), "unassigned")
        .when(is_new(), "new")
        .when(is_lost(), "lost")
        .when(amount_change > 0, "increased")
        .when(amount_change < 0, "decreased")
        .otherwise("unchanged")
    )
    return (
        client_months(previous, current)
        .groupBy(movement.alias("movement"))
        .agg(
            F.count("id_cliente").alias("n_clients"),
            sum_amounts("amount_previous").alias("amount_previous"),
            sum_amounts("amount_current").alias("amount_current"),
        )
        .withColumn("amount_change", amount_change.cast(TOTAL_TYPE))
    )


def geo_revenue_rollup(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Roll up revenue from registered clients by province and country, with a grand total.

    ``geo_level`` distinguishes subtotal rows from groups with a null location.
    """
    geo_level = (
        F.when(F.grouping("pais") == 1, "total")
        .when(F.grouping("provincia") == 1, "country")
        .otherwise("province")
    )
    revenue_per_client = F.try_divide(
        "revenue", F.col("n_clients").cast("decimal(19,0)")
    ).cast(TOTAL_TYPE)
    return (
        client_bills(invoices)
        .join(clients, "id_cliente")
        .select("pais", "provincia", "n_invoices", "total_importe")
        .rollup("pais", "provincia")
        .agg(
            geo_level.alias("geo_level"),
            F.count("*").alias("n_clients"),
            F.sum("n_invoices").alias("n_contracts"),
            sum_amounts("total_importe").alias("revenue"),
        )
        .where(F.col("n_clients") > 0)
        .select("geo_level", "pais", "provincia", "n_clients", "n_contracts", "revenue")
        .withColumn("revenue_per_client", revenue_per_client)
    )


def billing_usage_reconciliation(invoices: DataFrame, usage: DataFrame) -> DataFrame:
    """Return clients with unbilled usage, and billed clients with no usage records or no activity."""
    usage_summary = (
        drop_null_client_ids(usage)
        .groupBy("id_cliente")
        .agg(
            F.count("*").alias("n_records"),
            total(DATA).alias("total_mb"),
            (F.count_if(has_activity()) > 0).alias("active"),
        )
    )
    is_billed = F.col("n_invoices").isNotNull()
    is_active = F.col("active")
    finding = (
        F.when(~is_billed & is_active, "unbilled_usage")
        .when(is_billed & is_active.isNull(), "billed_no_records")
        .when(is_billed & ~is_active, "billed_idle")
    )
    metrics = [
        F.zeroifnull(name).alias(name)
        for name in ("n_invoices", "total_importe", "n_records", "total_mb")
    ]
    return (
        client_bills(invoices)
        .join(usage_summary, "id_cliente", "full")
        .select("id_cliente", finding.alias("finding"), *metrics)
        .where(F.col("finding").isNotNull())
    )


def billed_after_cancellation(invoices: DataFrame, movements: DataFrame) -> DataFrame:
    """Aggregate the charges dated after each cancellation date and before the client's next movement.

    Any total above 0 is a refund candidate. Invoices on the cancellation date are treated as the final
    bill and excluded, as are credit notes.
    """
    states = daily_states(movements)
    cancellations = states.where(
        F.col("moved.client_state") == "cancelled"
    ).withColumnRenamed("fecha", "cancelled_on")
    charges = drop_null_client_ids(filter_valid_dates(round_to_cents(invoices))).where(
        F.col("importe") > 0
    )
    post_cancellation_charges = (
        latest_change_day(charges, states, ["id_cliente"], "fecha", "cancelled_on")
        .where(F.col("fecha") > F.col("cancelled_on"))
        .groupBy("id_cliente", "cancelled_on")
        .agg(
            F.count("*").alias("n_invoices"),
            sum_amounts("importe").alias("total_importe"),
            F.max("fecha").alias("last_billed_on"),
        )
    )
    return (
        cancellations.drop("moved")
        .join(post_cancellation_charges, ["id_cliente", "cancelled_on"], "left")
        .fillna(0)
    )


def run_top_billed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 clients by amount billed over both months."""
    tables = Tables.in_folder(spark, data_dir)
    return top_billed_clients(tables.previous, tables.current, tables.clients)


def run_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in revenue."""
    tables = Tables.in_folder(spark, data_dir)
    return revenue_bridge(tables.previous, tables.current)


def run_geo_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current revenue by province and country, with a grand total."""
    tables = Tables.in_folder(spark, data_dir)
    return geo_revenue_rollup(tables.current, tables.clients)


def run_billing_usage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage without an invoice and invoices without usage."""
    tables = Tables.in_folder(spark, data_dir)
    return billing_usage_reconciliation(tables.current, tables.usage)


def run_billed_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current month's charges dated after each cancellation."""
    tables = Tables.in_folder(spark, data_dir)
    return billed_after_cancellation(tables.current, tables.movements)
