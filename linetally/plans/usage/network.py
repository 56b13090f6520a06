"""Network load by time and location, and data caps to reduce it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.dates import (
    WEEKEND_DAYS,
    filter_valid_dates,
    iso_weekday,
    with_dates,
)
from linetally.functions.numbers import total, integer_divide
from linetally.operators.heavy_hitters import heavy_hitters
from linetally.operators.joins import lookup_join
from linetally.operators.ordered import group_sum, range_partition_groups, running_sum
from linetally.operators.ranking import top_per_group
from linetally.operators.timelines import latest_change_day
from linetally.plans.billing.pricing import unlimited_clients
from linetally.plans.clients.movements import daily_states
from linetally.plans.rollups import (
    TOTALS,
    call_minutes,
    client_months,
    daily_data,
    is_new,
    measure_totals,
    drop_null_client_ids,
)
from linetally.sources.schemas import DATA, LOCATION_COLUMNS
from linetally.sources.scratch import materialize
from linetally.sources.tables import Tables


def weekday_usage_profile(usage: DataFrame) -> DataFrame:
    """Aggregate usage with a valid date by day of the week, including records without a client ID."""
    sum_cols = ["n_records", *TOTALS.values()]
    # Group by the raw date string first so that only its few distinct values need parsing.
    daily_totals = usage.groupBy("fecha").agg(
        F.count("*").alias("n_records"), F.count(DATA).alias("n_mb"), *measure_totals()
    )
    weekday = iso_weekday("fecha")
    return (
        with_dates(daily_totals)
        .groupBy(
            weekday.alias("iso_weekday"), weekday.isin(*WEEKEND_DAYS).alias("weekend")
        )
        .agg(
            F.count("fecha").alias("n_dates"),
            *[F.sum(name).alias(name) for name in sum_cols],
            F.try_divide(F.sum("total_mb"), F.sum("n_mb")).alias("mb_per_record"),
        )
        .where(F.col("n_dates") > 0)
    )


def province_peak_call_day(
    usage: DataFrame, clients: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    """Return each province's peak day by call minutes (earliest on ties) and new clients' share of those minutes."""
    clients_with_billing = clients.join(
        client_months(previous, current), "id_cliente", "left"
    )
    client_lookup = materialize(
        clients_with_billing.select(
            "id_cliente", *LOCATION_COLUMNS, is_new().alias("is_new")
        )
    )
    calls = filter_valid_dates(usage).select(
        "id_cliente", F.col("fecha").alias("peak_date"), call_minutes().alias("minutes")
    )
    daily_totals = (
        lookup_join(calls, client_lookup, ["id_cliente"])
        .groupBy(*LOCATION_COLUMNS, "peak_date")
        .agg(
            F.sum("minutes").alias("peak_minutes"),
            total(F.when(F.col("is_new"), F.col("minutes"))).alias("new_minutes"),
        )
    )
    peaks = top_per_group(
        daily_totals, LOCATION_COLUMNS, [F.desc("peak_minutes"), "peak_date"], 1
    ).drop("place")
    return peaks.withColumn("new_share", F.try_divide("new_minutes", "peak_minutes"))


def unlimited_vs_limited_usage(
    usage: DataFrame, invoices: DataFrame, offers: DataFrame
) -> DataFrame:
    """Aggregate daily data usage by whether the client has an unlimited offer, only limited offers, or no invoice."""
    is_unlimited = F.col("unlimited")
    plan_type = (
        F.when(is_unlimited, "unlimited")
        .when(~is_unlimited, "limited")
        .otherwise("unbilled")
    )
    return (
        daily_data(usage)
        .join(unlimited_clients(invoices, offers), "id_cliente", "left")
        .groupBy("fecha", plan_type.alias("plan_type"))
        .agg(F.count("*").alias("n_clients"), F.sum("day_mb").alias("total_mb"))
        .withColumn(
            "day_share",
            F.try_divide(
                "total_mb", F.sum("total_mb").over(Window.partitionBy("fecha"))
            ),
        )
    )


def usage_by_province_as_of(
    usage: DataFrame, clients: DataFrame, movements: DataFrame
) -> DataFrame:
    """Aggregate usage by the client's location as of the usage date, or under ``cancelled`` or ``unknown``.

    A day's last movement applies to the whole day. Before the first movement, the ``clients`` row is used.
    """
    state_changes = daily_states(movements)
    records = drop_null_client_ids(filter_valid_dates(usage)).select(
        "id_cliente", "fecha", DATA
    )
    usage_by_period = (
        latest_change_day(records, state_changes, ["id_cliente"], "fecha", "since")
        .groupBy("id_cliente", F.col("since").alias("fecha"))
        .agg(F.count("*").alias("n_records"), total(DATA).alias("total_mb"))
    )
    initial_states = clients.select(
        "id_cliente", F.lit("active").alias("client_state"), *LOCATION_COLUMNS
    )
    return (
        usage_by_period.join(state_changes, ["id_cliente", "fecha"], "left")
        .join(initial_states, "id_cliente", "left")
        .withColumn(
            "state", F.coalesce("moved", F.struct("client_state", *LOCATION_COLUMNS))
        )
        .select("id_cliente", "n_records", "total_mb", "state.*")
        .fillna({"client_state": "unknown"})
        .groupBy("client_state", *LOCATION_COLUMNS)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count_distinct("id_cliente").alias("n_clients"),
            F.sum("total_mb").alias("total_mb"),
        )
    )


def approx_heavy_accounts(
    usage: DataFrame, min_share: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Find accounts with at least ``min_share`` of a day's data usage, to within ``error`` times the day's total."""
    traffic = _data_traffic(drop_null_client_ids(filter_valid_dates(usage)))
    heavy_accounts = heavy_hitters(
        traffic, "fecha", "id_cliente", DATA, min_share, error
    )
    return heavy_accounts.withColumnsRenamed(
        {"estimate": "est_mb", "total": "day_total_mb"}
    )


def fair_daily_data_cap(usage: DataFrame, served_percent: int = 85) -> DataFrame:
    """Compute each day's highest per-client cap that serves at most ``served_percent`` of demand.

    Served traffic is linear in the cap between consecutive demand levels. The cap therefore lies in the
    interval below the lowest level that would exceed the budget. Clients at or above that level split the
    remaining budget equally (max-min fairness).
    """
    demand_histogram = (
        daily_data(_data_traffic(usage)).groupBy("fecha", "day_mb").count()
    )
    demand_level = F.col("day_mb")
    n_at_level = F.col("count")
    volume = demand_level * n_at_level
    cumulative = range_partition_groups(
        demand_histogram, ["fecha"], ["day_mb"]
    ).with_columns(
        mb_so_far=running_sum(volume),
        demand_mb=group_sum(volume),
        n_so_far=running_sum(n_at_level),
        n_clients=group_sum(n_at_level),
    )
    budget = integer_divide(
        F.col("demand_mb").cast("decimal(19,0)") * served_percent, 100
    )
    below_mb = F.col("below_mb")
    n_capped = F.col("n_capped")
    cap = integer_divide(budget - below_mb, n_capped)
    return (
        cumulative.rows.withColumn("below_mb", F.col("mb_so_far") - volume)
        .withColumn("n_capped", F.col("n_clients") - F.col("n_so_far") + n_at_level)
        .where(below_mb + demand_level * n_capped > budget)
        .groupBy("fecha", "demand_mb")
        .agg(F.min(below_mb).alias("below_mb"), F.max(n_capped).alias("n_capped"))
        .select(
            "fecha",
            "demand_mb",
            cap.alias("cap_mb"),
            (below_mb + cap * n_capped).alias("served_mb"),
            n_capped,
        )
    )


def _data_traffic(usage: DataFrame) -> DataFrame:
    return usage.where(F.col(DATA) > 0)


def run_weekday_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by day of the week."""
    return weekday_usage_profile(Tables.in_folder(spark, data_dir).usage)


def run_province_peak_call_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each province's peak calling day and new clients' share of its minutes."""
    tables = Tables.in_folder(spark, data_dir)
    return province_peak_call_day(
        tables.usage, tables.clients, tables.previous, tables.current
    )


def run_unlimited_vs_limited_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of daily data usage from clients on unlimited offers."""
    tables = Tables.in_folder(spark, data_dir)
    return unlimited_vs_limited_usage(tables.usage, tables.current, tables.offers)


def run_usage_by_province_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute usage to the client's province as of the usage date, and report usage after cancellation."""
    tables = Tables.in_folder(spark, data_dir)
    return usage_by_province_as_of(tables.usage, tables.clients, tables.movements)


def run_approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts with an estimated 0.1% or more of a day's data usage."""
    return approx_heavy_accounts(Tables.in_folder(spark, data_dir).usage)


def run_fair_daily_data_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's highest per-client cap that cuts data traffic by 15%."""
    return fair_daily_data_cap(Tables.in_folder(spark, data_dir).usage)
