"""Daily data usage time series. Only records with a client ID and a valid date are included."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.bands import with_age_band
from linetally.functions.dates import filter_valid_dates, iso_weekday
from linetally.functions.units import MB_PER_GB, TWENTY_GB
from linetally.operators.daysets import day_block, day_gaps, day_mask, run_length
from linetally.operators.joins import lookup_join
from linetally.operators.ordered import (
    group_sum,
    range_partition_groups,
    group_row_number,
    running_sum,
)
from linetally.operators.timelines import sum_to_date
from linetally.plans.rollups import daily_data, drop_null_client_ids
from linetally.sources.schemas import DATA
from linetally.sources.tables import Tables


def client_running_data_total(usage: DataFrame) -> DataFrame:
    """Return each client's data usage per recorded day, with running and overall totals."""
    full_history_window = (
        Window.partitionBy("id_cliente")
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return daily_data(usage).select(
        "id_cliente",
        "fecha",
        "day_mb",
        sum_to_date("day_mb", ["id_cliente"], "fecha").alias("running_mb"),
        F.sum("day_mb").over(full_history_window).alias("total_mb"),
    )


def band_running_data_total(usage: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute row numbers and running data totals per age band, ordered by date, then by usage descending."""
    records = (
        filter_valid_dates(usage)
        .where(F.col(DATA).isNotNull())
        .select("id_cliente", "fecha", DATA)
    )
    banded = lookup_join(
        records,
        with_age_band(clients).select("id_cliente", "grupo_edad"),
        ["id_cliente"],
    )
    cumulative = range_partition_groups(
        banded, ["grupo_edad"], ["fecha", F.desc(DATA), "id_cliente"]
    ).with_columns(
        seq_no=group_row_number(),
        running_mb=running_sum(DATA),
        band_total_mb=group_sum(DATA),
    )
    return cumulative.rows.select(
        "grupo_edad", "seq_no", *records.columns, "running_mb", "band_total_mb"
    )


def client_20gb_date(usage: DataFrame, threshold_mb: int = TWENTY_GB) -> DataFrame:
    """Return the first date each client's end-of-day running total reaches the threshold, if any, and that total."""
    date_if_reached = F.when(F.col("running_mb") >= threshold_mb, F.col("fecha"))
    return (
        daily_data(usage)
        .withColumn("running_mb", sum_to_date("day_mb", ["id_cliente"], "fecha"))
        .groupBy("id_cliente")
        .agg(
            F.min(date_if_reached).alias("fecha_20_gb"),
            F.min_by("running_mb", date_if_reached).alias("mb_at_date"),
            F.sum("day_mb").alias("total_mb"),
        )
    )


def client_peak_data_day(usage: DataFrame) -> DataFrame:
    """Return each client's peak usage date (earliest on ties), its weekday and their number of recorded days."""
    peak_sort_key = F.struct("day_mb", -F.unix_date("fecha"))
    return (
        daily_data(usage)
        .groupBy("id_cliente")
        .agg(
            F.max_by("fecha", peak_sort_key).alias("peak_date"),
            F.max("day_mb").alias("peak_mb"),
            F.count("*").alias("n_days"),
        )
        .select(
            "id_cliente",
            "peak_date",
            "peak_mb",
            iso_weekday("peak_date").alias("iso_weekday"),
            "n_days",
        )
    )


def usage_missing_days(usage: DataFrame) -> DataFrame:
    """Return the date ranges with no records between each client's first and last recorded days."""
    day_masks = (
        drop_null_client_ids(filter_valid_dates(usage))
        .groupBy("id_cliente", day_block("fecha"))
        .agg(day_mask("fecha").alias("days"))
    )
    return day_gaps(day_masks, ["id_cliente"], F.col("days")).select(
        "id_cliente",
        F.col("first_day").alias("gap_start"),
        F.col("last_day").alias("gap_end"),
        run_length().alias("days_missing"),
    )


def usage_spike_days(
    usage: DataFrame,
    factor: int = 3,
    min_mb: int = MB_PER_GB,
    min_baseline_days: int = 3,
) -> DataFrame:
    """Return days with at least ``min_mb`` and more than ``factor`` times the client's mean over the prior 7 days.

    The mean covers only days that have records, and requires at least ``min_baseline_days`` of them.
    """
    prior_week_window = (
        Window.partitionBy("id_cliente").orderBy("day_no").rangeBetween(-7, -1)
    )
    day_mb = F.col("day_mb")
    baseline_days = F.col("baseline_days")
    week_mb = F.col("week_mb")
    day_mb_decimal = day_mb.cast("decimal(19,0)")
    return (
        daily_data(usage)
        .withColumn("day_no", F.unix_date("fecha"))
        .withColumns(
            {
                "baseline_days": F.count("*").over(prior_week_window),
                "week_mb": F.sum(day_mb_decimal).over(prior_week_window),
            }
        )
        .where(
            (baseline_days >= min_baseline_days)
            & (day_mb >= min_mb)
            & (day_mb_decimal * baseline_days > week_mb * factor)
        )
        .select(
            "id_cliente",
            "fecha",
            day_mb,
            baseline_days.cast("int"),
            (week_mb.cast("double") / baseline_days).alias("baseline_mb"),
        )
    )


def run_client_running_data_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's daily running total of data usage."""
    return client_running_data_total(Tables.in_folder(spark, data_dir).usage)


def run_band_running_data_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age band's record-level running total of data usage."""
    tables = Tables.in_folder(spark, data_dir)
    return band_running_data_total(tables.usage, tables.clients)


def run_client_20gb_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each client's cumulative data usage reaches 20 GB."""
    return client_20gb_date(Tables.in_folder(spark, data_dir).usage)


def run_client_peak_data_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's peak data usage day."""
    return client_peak_data_day(Tables.in_folder(spark, data_dir).usage)


def run_usage_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each client's usage records."""
    return usage_missing_days(Tables.in_folder(spark, data_dir).usage)


def run_usage_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a client's data usage spikes relative to the previous week."""
    return usage_spike_days(Tables.in_folder(spark, data_dir).usage)
