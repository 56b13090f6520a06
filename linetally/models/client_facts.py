"""Fact table of billed clients and shared features for the churn models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.bands import is_adult_age
from linetally.functions.dates import filter_valid_dates, in_first_half
from linetally.plans.clients.movements import is_cancellation
from linetally.plans.rollups import (
    union_invoice_months,
    month_counts,
    drop_null_client_ids,
)
from linetally.sources.schemas import MEASURES
from linetally.sources.tables import Tables

TYPICAL_AGE = 45


def build_client_facts(tables: Tables) -> DataFrame:
    """Build one row per registered client with a current invoice.

    Each client record is enriched with contract counts and invoice amounts for both months, and flags
    for whether a retained offer (``kept``) went up (``price_rose``) or down (``price_fell``) in price.
    Usage columns hold each measure's mean per record in the ``early`` and ``late`` halves of the month.
    ``cancelled`` is the label, and the only column derived from the movements table.
    """
    cancellations = (
        tables.movements.where(is_cancellation()).select("id_cliente").distinct()
    )
    return (
        _aggregate_billing(tables.previous, tables.current)
        .where(F.col("n_current") > 0)
        .join(tables.clients, "id_cliente")
        .join(_half_month_means(tables.usage), "id_cliente", "left")
        .join(cancellations.withColumn("cancelled", F.lit(True)), "id_cliente", "left")
        .fillna({"cancelled": False})
    )


def age_features() -> dict[str, Column]:
    """Return age in decades relative to ``TYPICAL_AGE`` (null if implausible), and a validity flag."""
    is_valid_age = is_adult_age(F.col("edad"))
    return {
        "age": F.when(is_valid_age, (F.col("edad") - TYPICAL_AGE) / 10),
        "age_known": is_valid_age,
    }


def clipped_log1p(value: Column | str) -> Column:
    """Return ln(1 + value), treating nulls and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def _aggregate_billing(
    previous_invoices: DataFrame, current_invoices: DataFrame
) -> DataFrame:
    is_current = F.col("is_current")
    amount = F.col("importe")
    amounts = {
        "previous": F.when(~is_current, amount),
        "current": F.when(is_current, amount),
    }
    client_offers = (
        drop_null_client_ids(union_invoice_months(previous_invoices, current_invoices))
        .groupBy("id_cliente", "id_oferta")
        .agg(
            *month_counts(),
            *[
                F.sum(billed).alias(f"amount_{month}")
                for month, billed in amounts.items()
            ],
            *[
                F.max(F.when(amount > 0, billed)).alias(f"price_{month}")
                for month, billed in amounts.items()
            ],
        )
    )
    price_change = F.when(
        F.isnotnull("id_oferta"), F.col("price_current") - F.col("price_previous")
    )
    return client_offers.groupBy("id_cliente").agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_previous", "n_current", "amount_previous", "amount_current")
        ],
        (F.count(price_change) > 0).alias("kept"),
        (F.count_if(price_change > 0) > 0).alias("price_rose"),
        (F.count_if(price_change < 0) > 0).alias("price_fell"),
    )


def _half_month_means(usage: DataFrame) -> DataFrame:
    is_first_half = F.col("early")
    means = [
        F.avg(F.when(in_half & (F.col(measure) >= 0), F.col(measure))).alias(
            f"{half}_{measure}"
        )
        for half, in_half in (("early", is_first_half), ("late", ~is_first_half))
        for measure in MEASURES
    ]
    return (
        drop_null_client_ids(filter_valid_dates(usage))
        .withColumn("early", in_first_half("fecha"))
        .groupBy("id_cliente")
        .agg(*means)
    )
