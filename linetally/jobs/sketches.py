"""Approximate distinct client counts from compact stored sketches that merge without rescanning the source data."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.dates import filter_valid_dates, month_label
from linetally.functions.numbers import total
from linetally.plans.rollups import has_activity, drop_null_client_ids
from linetally.sources.scratch import output_folder
from linetally.sources.sinks import (
    write_concurrently,
    overwrite_partitions_and_read,
    replace_table,
)
from linetally.sources.tables import Tables

# 2^16 HyperLogLog registers: at most 64 KB per day, with a standard error of 0.4%.
HLL_BITS = 16
# 2^14 theta sketch entries: about 128 KB per offer and month, with a standard error of 0.8% of the union.
THETA_BITS = 14


def store_daily_sketches(usage: DataFrame, output_dir: str) -> DataFrame:
    """Write an HLL sketch of active clients for each day in ``usage``, and return all stored daily sketches.

    A client is active on a day if any of their records for that day has a measure greater than 0.
    """
    sketches = (
        drop_null_client_ids(filter_valid_dates(usage.where(has_activity())))
        .groupBy("fecha")
        .agg(
            F.count("*").alias("n_records"),
            F.hll_sketch_agg("id_cliente", HLL_BITS).alias("clients"),
        )
    )
    return overwrite_partitions_and_read(
        sketches, f"{output_dir}/daily_clients", ["fecha"]
    )


def estimate_active_clients_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the active record count and estimated distinct clients for an inclusive date range."""
    return daily_sketches.where(F.col("fecha").between(start_date, end_date)).agg(
        *_daily_sketch_aggregates()
    )


def approx_active_clients(daily_sketches: DataFrame) -> DataFrame:
    """Count active records and estimate distinct clients per day, per week (Monday to Sunday) and overall."""
    day = F.col("fecha")
    starts = {
        "day": day,
        "week": F.date_sub(day, F.weekday(day)),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in starts.items()
    ]
    exploded = daily_sketches.select("*", F.inline(F.array(*periods)))
    return exploded.groupBy("period", "period_start").agg(*_daily_sketch_aggregates())


def store_offer_sketches(invoices: DataFrame, month: str, output_dir: str) -> None:
    """Overwrite the month's partition with one theta sketch of clients per offer, even if the result is empty."""
    sketches = (
        invoices.dropna(subset=["id_cliente", "id_oferta"])
        .groupBy("id_oferta")
        .agg(F.theta_sketch_agg("id_cliente", THETA_BITS).alias("clients"))
    )
    replace_table(sketches, f"{output_dir}/offer_clients/month={_add_months(month, 0)}")


def read_offer_sketches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the offer sketches for all stored months."""
    return spark.read.schema("id_oferta bigint, clients binary, month string").parquet(
        f"{output_dir}/offer_clients"
    )


def approx_returning_clients(
    offer_sketches: DataFrame, previous_month: str, current_month: str
) -> DataFrame:
    """Estimate each offer's distinct clients in each of two stored months and in their intersection."""
    month = F.col("month")

    def estimate(sketch: Column | str) -> Column:
        return F.zeroifnull(F.theta_sketch_estimate(sketch))

    return (
        offer_sketches.where(month.isin(previous_month, current_month))
        .groupBy("id_oferta")
        .agg(
            F.max(F.when(month == previous_month, F.col("clients"))).alias("earlier"),
            F.max(F.when(month == current_month, F.col("clients"))).alias("later"),
        )
        .select(
            "id_oferta",
            estimate("earlier").alias("est_previous"),
            estimate("later").alias("est_current"),
            estimate(F.theta_intersection("earlier", "later")).alias("est_both"),
        )
        .withColumn("est_both", F.least("est_both", "est_previous", "est_current"))
    )


def _daily_sketch_aggregates() -> list[Column]:
    est_clients = F.hll_sketch_estimate(F.hll_union_agg("clients"))
    return [total("n_records").alias("n_records"), est_clients.alias("est_clients")]


def _infer_current_month(tables: Tables) -> str:
    """Return the most common month in the current invoices.

    Fall back to the month after that of the previous invoices, then to the current calendar month.
    """
    for invoices, offset in ((tables.current, 0), (tables.previous, 1)):
        (month,) = (
            filter_valid_dates(invoices)
            .agg(F.mode(month_label(F.col("fecha")), deterministic=True))
            .first()
        )
        if month:
            return _add_months(month, offset)
    return f"{date.today():%Y-%m}"


def _add_months(month: str, offset: int) -> str:
    """Add ``offset`` months to a month in ``yyyy-MM`` format."""
    month_start = date.fromisoformat(f"{month}-01")
    year, month_index = divmod(
        month_start.year * 12 + month_start.month - 1 + offset, 12
    )
    return f"{year:04}-{month_index + 1:02}"


def run_approx_active_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the active clients per day, per week and overall from stored daily sketches."""
    usage = Tables.in_folder(spark, data_dir).usage
    return approx_active_clients(
        store_daily_sketches(usage, output_folder(spark, output_dir, "sketches"))
    )


def run_approx_returning_clients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Estimate each offer's previous, current and returning clients from stored sketches."""
    tables = Tables.in_folder(spark, data_dir)
    output_path = output_folder(spark, output_dir, "sketches")
    current_month = month or _infer_current_month(tables)
    months = {
        _add_months(current_month, -1): tables.previous,
        current_month: tables.current,
    }
    write_concurrently(
        spark,
        [
            partial(store_offer_sketches, invoices, label, output_path)
            for label, invoices in months.items()
        ],
    )
    return approx_returning_clients(read_offer_sketches(spark, output_path), *months)
