"""Usage of registered clients by age band and sex."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.bands import AGE_BAND_BOUNDARIES, with_age_band
from linetally.functions.dates import filter_valid_dates, is_weekend
from linetally.functions.numbers import divide_and_round, total
from linetally.plans.rollups import (
    COUNTS,
    TOTALS,
    all_records,
    call_minutes,
    weekend_records,
)
from linetally.sources.schemas import DATA, LANDLINE, MOBILE, SMS
from linetally.sources.tables import Tables

_PER_RECORD_ALIASES = {
    DATA: "media_datos_mb",
    SMS: "media_sms",
    MOBILE: "media_minutos_movil",
    LANDLINE: "media_minutos_fijo",
}
_PER_CLIENT_ALIASES = {
    DATA: "mb_per_client",
    SMS: "sms_per_client",
    MOBILE: "mobile_per_client",
    LANDLINE: "landline_per_client",
}


def age_band_usage_means(
    totals: DataFrame,
    clients: DataFrame,
    age_cuts: Sequence[int] = AGE_BAND_BOUNDARIES,
    ordered: bool = True,
) -> DataFrame:
    """Compute each measure's mean per usage record by age band.

    ``totals`` is the ``all_records`` rollup.
    """
    mean_exprs = [
        divide_and_round(F.sum(TOTALS[measure]), F.sum(COUNTS[measure])).alias(name)
        for measure, name in _PER_RECORD_ALIASES.items()
    ]
    banded = totals.join(with_age_band(clients, age_cuts), "id_cliente")
    band_means = banded.groupBy("grupo_edad").agg(*mean_exprs)
    return band_means.orderBy("grupo_edad") if ordered else band_means


def billed_client_age_bands(
    totals: DataFrame, clients: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    """Count the clients billed in either month by age band and compute their mean usage per client.

    ``totals`` is the ``all_records`` rollup. Clients without records are included with zero usage.
    """
    billed_ids = (
        previous.select("id_cliente").union(current.select("id_cliente")).distinct()
    )
    mean_exprs = [
        divide_and_round(total(TOTALS[measure]), F.count("*")).alias(name)
        for measure, name in _PER_CLIENT_ALIASES.items()
    ]
    return (
        billed_ids.join(with_age_band(clients), "id_cliente")
        .join(totals, "id_cliente", "left")
        .groupBy("grupo_edad")
        .agg(
            F.count("*").alias("n_clients"),
            F.count("n_records").alias("n_with_usage"),
            *mean_exprs,
        )
    )


def weekend_usage_by_sex(weekend: DataFrame, clients: DataFrame) -> DataFrame:
    """Sum weekend data usage and mobile minutes by the raw ``sexo`` value.

    ``weekend`` is the ``weekend_records`` rollup.
    """
    return (
        weekend.join(clients, "id_cliente")
        .groupBy("sexo")
        .agg(
            F.sum("total_mb").alias("total_datos_moviles_finde"),
            F.sum("mobile_minutes").alias("total_mins_movil_finde"),
        )
    )


def usage_segment_cube(usage: DataFrame, clients: DataFrame) -> DataFrame:
    """Build a cube of usage and exact client counts by age band, sex and weekend, over records with a valid date.

    ``rolled_up`` is a bitmask of the omitted dimensions: 4 for age band, 2 for sex and 1 for weekend. Each client
    has one band and one sex, so pre-aggregating to one row per client and day type avoids a distinct count.
    """
    metrics = {
        "n_records": F.lit(1),
        "total_mb": F.col(DATA),
        "call_minutes": call_minutes(),
    }
    weekend = F.col("weekend")
    day_type_aggs = [
        F.struct(
            F.lit(weekend_flag).cast("boolean").alias("weekend"),
            *[
                total(F.when(condition, value)).alias(name)
                for name, value in metrics.items()
            ],
        )
        for weekend_flag, condition in (
            (True, weekend),
            (False, ~weekend),
            (None, F.lit(True)),
        )
    ]
    metric_cols = ["n_records", "n_clients", "total_mb", "call_minutes"]
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    segment_totals = (
        filter_valid_dates(usage)
        .withColumn("weekend", is_weekend("fecha"))
        .groupBy("id_cliente")
        .agg(F.array(*day_type_aggs).alias("sides"))
        .join(with_age_band(clients), "id_cliente")
        .select("grupo_edad", "sexo", F.lit(1).alias("n_clients"), F.inline("sides"))
        .where(F.col("n_records") > 0)
        .groupBy("grupo_edad", "sexo", "weekend")
        .agg(*sum_exprs)
    )
    grouping_sets = [
        ["grupo_edad", "sexo", "weekend"],
        ["grupo_edad", "weekend"],
        ["sexo", "weekend"],
        ["weekend"],
    ]
    return (
        segment_totals.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.grouping_id().alias("omitted"), *sum_exprs)
        .select(
            (F.col("omitted") + weekend.isNull().cast("int"))
            .cast("int")
            .alias("rolled_up"),
            *grouping_sets[0],
            *metric_cols,
        )
    )


def run_age_band_usage_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily data usage, messages and call minutes for each age band."""
    tables = Tables.in_folder(spark, data_dir)
    return age_band_usage_means(all_records().of(tables.usage), tables.clients)


def run_billed_client_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the billed clients in each age band and compute their mean usage per client."""
    tables = Tables.in_folder(spark, data_dir)
    return billed_client_age_bands(
        all_records().of(tables.usage), tables.clients, tables.previous, tables.current
    )


def run_weekend_usage_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weekend (Friday to Sunday) data usage and mobile minutes by sex."""
    tables = Tables.in_folder(spark, data_dir)
    return weekend_usage_by_sex(weekend_records().of(tables.usage), tables.clients)


def run_usage_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a usage cube by age band, sex and weekend, with all subtotals."""
    tables = Tables.in_folder(spark, data_dir)
    return usage_segment_cube(tables.usage, tables.clients)
