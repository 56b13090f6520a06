"""Top data users and how their usage compares with other clients'."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.bands import AGE_BAND_BOUNDARIES, with_age_band
from linetally.functions.dates import with_dates
from linetally.functions.numbers import integer_divide
from linetally.functions.units import TWENTY_GB
from linetally.operators.joins import lookup_join
from linetally.operators.ordered import group_sum, range_partition_groups, running_sum
from linetally.operators.ranking import top_per_group, top_with_ties
from linetally.operators.timelines import threshold_date
from linetally.plans.rollups import all_records, dated_data_records, first_half_records
from linetally.sources.schemas import DATA
from linetally.sources.scratch import materialize
from linetally.sources.tables import Tables


def first_half_top_data_client(
    first_half: DataFrame,
    clients: DataFrame,
    age_cuts: Sequence[int] = AGE_BAND_BOUNDARIES,
    ordered: bool = True,
) -> DataFrame:
    """Return the top data user in each age band, including ties.

    ``first_half`` is the ``first_half_records`` rollup.
    """
    banded = first_half.join(with_age_band(clients, age_cuts), "id_cliente")
    top_clients = top_with_ties(banded, ["grupo_edad"], "total_mb").select(
        "id_cliente",
        "nombre",
        "edad",
        "grupo_edad",
        F.col("total_mb").alias("datos_moviles_total_15"),
        F.col("max_sms").alias("max_sms_enviados_15"),
    )
    return top_clients.orderBy("grupo_edad", "id_cliente") if ordered else top_clients


def top_data_clients_per_band(
    data_totals: DataFrame, clients: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` data users in each age band and their share of the band's total.

    ``data_totals`` is the ``dated_data_records`` rollup.
    """
    banded = data_totals.join(with_age_band(clients), "id_cliente")
    band_totals = banded.groupBy("grupo_edad").agg(F.sum("total_mb").alias("band_mb"))
    return (
        _top_data_users(banded, ["grupo_edad"], n)
        .join(F.broadcast(band_totals), "grupo_edad")
        .withColumn("band_share", F.try_divide("total_mb", "band_mb"))
        .select("grupo_edad", "place", "id_cliente", "nombre", "total_mb", "band_share")
    )


def band_top_three_20gb_date(
    data_totals: DataFrame,
    usage: DataFrame,
    clients: DataFrame,
    n: int = 3,
    threshold_mb: int = TWENTY_GB,
    age_cuts: Sequence[int] = AGE_BAND_BOUNDARIES,
) -> DataFrame:
    """Return the combined usage of each age band's top ``n`` users and the date it reaches the threshold, if any.

    ``data_totals`` is the ``dated_data_records`` rollup of ``usage``. The top ``n`` clients per band are
    broadcast, so the second scan of ``usage`` shuffles only their records.
    """
    top_clients = _top_data_users(
        data_totals.join(with_age_band(clients, age_cuts), "id_cliente"),
        ["grupo_edad"],
        n,
    )
    records = usage.join(
        F.broadcast(top_clients.select("id_cliente", "grupo_edad")), "id_cliente"
    )
    threshold_dates = _pooled_threshold_date(records, ["grupo_edad"], threshold_mb)
    return threshold_dates.withColumnsRenamed(
        {"total_mb": "datos_moviles_total_grupo_3_clientes"}
    )


def province_top_three_20gb_date(
    data_totals: DataFrame,
    usage: DataFrame,
    clients: DataFrame,
    n: int = 3,
    threshold_mb: int = TWENTY_GB,
) -> DataFrame:
    """Like :func:`band_top_three_20gb_date`, but per country, province and band, with the number of clients included."""
    group_cols = ["pais", "provincia", "grupo_edad"]
    top_clients = _top_data_users(
        data_totals.join(with_age_band(clients), "id_cliente"), group_cols, n
    )
    n_clients = F.max("place").over(Window.partitionBy(*group_cols)).alias("n_clients")
    top_clients = materialize(top_clients.select("id_cliente", *group_cols, n_clients))
    records = lookup_join(
        usage.select("id_cliente", "fecha", DATA), top_clients, ["id_cliente"]
    )
    return _pooled_threshold_date(records, [*group_cols, "n_clients"], threshold_mb)


def client_data_ratio_to_max(totals: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each registered client's data usage as a ratio of the age band and overall maximums.

    ``totals`` is the ``all_records`` rollup.
    """
    banded = totals.join(with_age_band(clients), "id_cliente").select(
        "id_cliente", "grupo_edad", F.zeroifnull("total_mb").alias("total_mb")
    )
    band_maximums = (
        banded.groupBy("grupo_edad")
        .agg(F.max("total_mb").alias("band_max_mb"))
        .withColumn("overall_max_mb", F.max("band_max_mb").over(Window.partitionBy()))
    )
    return banded.join(F.broadcast(band_maximums), "grupo_edad").select(
        *banded.columns,
        "band_max_mb",
        "overall_max_mb",
        F.try_divide("total_mb", "band_max_mb").alias("band_ratio"),
        F.try_divide("total_mb", "overall_max_mb").alias("overall_ratio"),
    )


def data_concentration_deciles(totals: DataFrame) -> DataFrame:
    """Return each client decile's share of total data usage, with the highest usage in decile 1.

    ``totals`` is the ``all_records`` rollup. Clients with equal totals are interchangeable, so only the
    distinct totals are ranked. Each covers a range of ranks, which is split across the deciles it overlaps.
    """
    mb = F.col("mb")
    n_all = F.col("n_all")
    decile = F.col("decile")
    histogram = totals.groupBy(F.zeroifnull("total_mb").alias("mb")).count()
    ranked = range_partition_groups(histogram, [], [mb.desc()]).with_columns(
        through=running_sum("count"), n_all=group_sum("count")
    )
    rank_offset = F.col("through") - F.col("count")
    last_rank = F.col("through")

    def get_decile_end_rank(decile_no: Column) -> Column:
        """Return the cumulative client count through a decile: ``ceil(decile_no * n_all / 10)``."""
        return integer_divide(decile_no * n_all + 9, 10)

    overlapping_deciles = F.sequence(
        integer_divide(10 * rank_offset, n_all) + 1,
        integer_divide(10 * (last_rank - 1), n_all) + 1,
    )
    overlap = F.least(last_rank, get_decile_end_rank(decile)) - F.greatest(
        rank_offset, get_decile_end_rank(decile - 1)
    )
    decile_totals = (
        ranked.rows.withColumn(
            "decile", F.explode(overlapping_deciles.cast("array<int>"))
        )
        .where(overlap > 0)
        .groupBy("decile")
        .agg(
            F.sum(overlap).alias("n_clients"),
            F.min(mb).alias("min_mb"),
            F.max(mb).alias("max_mb"),
            F.sum(mb * overlap).alias("total_mb"),
        )
    )
    grand_total_mb = F.sum("total_mb").over(Window.partitionBy())
    cumulative_mb = F.sum("total_mb").over(Window.orderBy("decile"))
    return decile_totals.withColumns(
        {
            "share": F.try_divide("total_mb", grand_total_mb),
            "cumulative_share": F.try_divide(cumulative_mb, grand_total_mb),
        }
    )


def _top_data_users(totals: DataFrame, group_cols: Sequence[str], n: int) -> DataFrame:
    return top_per_group(totals, group_cols, [F.desc("total_mb"), "id_cliente"], n)


def _pooled_threshold_date(
    records: DataFrame, group_cols: Sequence[str], threshold_mb: int
) -> DataFrame:
    # A date filter would be pushed below the join and parse every record instead of only the top clients'.
    masked_records = with_dates(records).withColumn(
        DATA, F.when(F.isnotnull("fecha"), F.col(DATA))
    )
    threshold_dates = threshold_date(
        masked_records, group_cols, "fecha", DATA, threshold_mb
    )
    return threshold_dates.withColumnsRenamed(
        {"reached_on": "fecha_20_gb", "total": "total_mb"}
    )


def run_first_half_top_data_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each age band's top data user on days 1 to 15."""
    tables = Tables.in_folder(spark, data_dir)
    return first_half_top_data_client(
        first_half_records().of(tables.usage), tables.clients
    )


def run_top_data_clients_per_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each age band's top three data users."""
    tables = Tables.in_folder(spark, data_dir)
    return top_data_clients_per_band(
        dated_data_records().of(tables.usage), tables.clients
    )


def run_band_top_three_20gb_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each age band's top three users reach a combined 20 GB."""
    tables = Tables.in_folder(spark, data_dir)
    usage = tables.usage
    return band_top_three_20gb_date(
        dated_data_records().of(usage), usage, tables.clients
    )


def run_province_top_three_20gb_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when the top three users in each province and age band reach a combined 20 GB."""
    tables = Tables.in_folder(spark, data_dir)
    usage = tables.usage
    return province_top_three_20gb_date(
        dated_data_records().of(usage), usage, tables.clients
    )


def run_client_data_ratio_to_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's data usage with the maximum in their age band and overall."""
    tables = Tables.in_folder(spark, data_dir)
    return client_data_ratio_to_max(all_records().of(tables.usage), tables.clients)


def run_data_concentration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client decile's share of total data usage."""
    return data_concentration_deciles(
        all_records().of(Tables.in_folder(spark, data_dir).usage)
    )
