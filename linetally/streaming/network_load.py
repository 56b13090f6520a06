"""Running totals of registered clients' usage, by age band and by province."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.bands import with_age_band
from linetally.functions.dates import filter_valid_dates, strict_date
from linetally.functions.numbers import total
from linetally.operators.joins import lookup_join, prune_to_batch_keys
from linetally.operators.skew import repeat_rows
from linetally.plans.rollups import TOTALS, call_minutes, measure_totals
from linetally.sources.schemas import COLUMNS, DATA, LOCATION_COLUMNS, USAGE, schema_of
from linetally.sources.scratch import output_folder
from linetally.sources.sinks import cached
from linetally.sources.tables import Tables, stream_table
from linetally.sources.versioned import AppendTable, KeyedTable
from linetally.streaming.job import StreamJob

WINDOW_DAYS = 7

_LOAD_COLUMNS = ("n_records", "total_mb", "call_minutes")


class BandDailyUsage(StreamJob):
    """Maintains usage per day and age band in ``band_days``. Late records update the totals for their event date.

    Records without a registered client or a valid date are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, output_dir: str, clients: DataFrame):
        super().__init__(spark, output_dir)
        self._bands = with_age_band(clients).select("id_cliente", "grupo_edad")
        totals_ddl = ", ".join(
            f"{name} bigint" for name in ("n_records", *TOTALS.values(), "n_mb")
        )
        self.days = KeyedTable(
            spark,
            f"{output_dir}/band_days",
            f"fecha date, grupo_edad int, {totals_ddl}",
            ["fecha", "grupo_edad"],
        )
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", f"{schema_of(USAGE)}, fault string"
        )

    def transform(self, usage: DataFrame) -> DataFrame:
        return usage.withColumn("day", strict_date(F.col("fecha")))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rejection_reason = (
            F.when(F.isnull("id_cliente"), "no_client")
            .when(F.isnull("grupo_edad"), "unknown_client")
            .when(F.isnull("day"), "bad_date")
        )
        rejected_record = F.when(
            F.isnotnull("fault"), F.struct(*COLUMNS[USAGE], "fault")
        )
        # Each distinct rejected record forms its own group, so one pass over the batch feeds both tables.
        aggregated_df = (
            lookup_join(
                batch_df,
                prune_to_batch_keys(self._bands, batch_df, ["id_cliente"]),
                ["id_cliente"],
                "left",
            )
            .withColumn("fault", rejection_reason)
            .groupBy(
                F.col("day").alias("fecha"),
                "grupo_edad",
                rejected_record.alias("rejected"),
            )
            .agg(
                F.count("*").alias("n_records"),
                *measure_totals(),
                F.count(DATA).alias("n_mb"),
            )
        )
        with cached(aggregated_df):
            self.days.add(
                aggregated_df.where(F.isnull("rejected")).drop("rejected"), batch_id
            )
            rejected_df = aggregated_df.where(F.isnotnull("rejected")).select(
                "rejected.*", "n_records"
            )
            self.quarantine.append(repeat_rows(rejected_df, "n_records"), batch_id)

    def result(self) -> DataFrame:
        return (
            self.days.read()
            .withColumn("mean_mb", F.try_divide("total_mb", "n_mb"))
            .drop("n_mb")
        )


class SlidingWeekLoad(StreamJob):
    """Maintains each province's load in ``windows``, over seven-day sliding windows keyed by ``window_start``."""

    def __init__(self, spark: SparkSession, output_dir: str, clients: DataFrame):
        super().__init__(spark, output_dir)
        self._places = clients.select("id_cliente", *LOCATION_COLUMNS)
        schema = "pais string, provincia string, window_start date, " + ", ".join(
            f"{name} bigint" for name in _LOAD_COLUMNS
        )
        self.windows = KeyedTable(
            spark, f"{output_dir}/windows", schema, [*LOCATION_COLUMNS, "window_start"]
        )

    def transform(self, usage: DataFrame) -> DataFrame:
        return filter_valid_dates(usage).select(
            "id_cliente", "fecha", DATA, call_minutes().alias("minutes")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Pre-aggregate by day, so daily totals rather than raw records are exploded into seven windows."""
        daily_totals_df = (
            lookup_join(
                batch_df,
                prune_to_batch_keys(self._places, batch_df, ["id_cliente"]),
                ["id_cliente"],
            )
            .groupBy(*LOCATION_COLUMNS, "fecha")
            .agg(
                F.count("*").alias("n_records"),
                total(DATA).alias("total_mb"),
                F.sum("minutes").alias("call_minutes"),
            )
        )
        window_starts = F.array(
            *[F.date_sub("fecha", days_back) for days_back in range(WINDOW_DAYS)]
        )
        window_totals_df = (
            daily_totals_df.withColumn("window_start", F.explode(window_starts))
            .groupBy(*LOCATION_COLUMNS, "window_start")
            .agg(*[F.sum(name).alias(name) for name in _LOAD_COLUMNS])
        )
        self.windows.add(window_totals_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


def run_stream_band_daily_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily usage per age band from the available usage records."""
    clients = Tables.in_folder(spark, data_dir).clients
    job = BandDailyUsage(spark, output_folder(spark, output_dir, "band-days"), clients)
    return job.catch_up(stream_table(spark, data_dir, USAGE))


def run_stream_sliding_week_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each province's sliding seven-day load from the available usage records."""
    clients = Tables.in_folder(spark, data_dir).clients
    job = SlidingWeekLoad(spark, output_folder(spark, output_dir, "week-load"), clients)
    return job.catch_up(stream_table(spark, data_dir, USAGE))
