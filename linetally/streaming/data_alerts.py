"""Alerts for clients whose monthly data usage approaches or reaches the allowance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.dates import filter_valid_dates, month_label
from linetally.functions.units import TWENTY_GB
from linetally.operators.tasks import sum_in_chunks
from linetally.plans.rollups import drop_null_client_ids
from linetally.sources.schemas import DATA, USAGE
from linetally.sources.scratch import output_folder
from linetally.sources.tables import stream_table
from linetally.sources.versioned import KeyedTable
from linetally.streaming.job import StreamJob

THRESHOLDS_MB = (TWENTY_GB * 80 // 100, TWENTY_GB)

_ALERT_SCHEMA = (
    "id_cliente bigint, usage_month string, threshold_mb int, alert_date date"
)


class DataAlerts(StreamJob):
    """Maintains one row per client, month and reached threshold in ``alerts``.

    The state for a client and month is the month-to-date total for each of the 31 days. This is a plain
    streaming aggregation with fixed-size state, and it lets a late record move an alert to an earlier date.
    Records are repartitioned before aggregating, so each task holds totals only for its own clients.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        thresholds_mb: Sequence[int] = THRESHOLDS_MB,
    ):
        super().__init__(spark, output_dir)
        self._thresholds = list(thresholds_mb)
        self.alerts = KeyedTable(
            spark,
            f"{output_dir}/alerts",
            _ALERT_SCHEMA,
            ["id_cliente", "usage_month", "threshold_mb"],
        )

    def transform(self, usage: DataFrame) -> DataFrame:
        day, mb = F.col("day"), F.col(DATA)
        running_totals = [
            F.sum(F.when(day <= end_day, mb).otherwise(0)) for end_day in range(1, 32)
        ]
        return (
            sum_in_chunks(
                drop_null_client_ids(filter_valid_dates(usage.where(mb > 0))),
                ["id_cliente", "fecha"],
                DATA,
            )
            .select(
                "id_cliente",
                F.trunc("fecha", "month").alias("month"),
                F.dayofmonth("fecha").alias("day"),
                mb,
            )
            .repartition("id_cliente", "month")
            .groupBy("id_cliente", "month")
            .agg(F.array(*running_totals).alias("mb_to_date"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        threshold = F.col("threshold_mb")
        days_below_threshold = F.size(F.filter("mb_to_date", lambda mb: mb < threshold))
        alerts_df = (
            batch_df.withColumn("threshold_mb", F.explode(F.lit(self._thresholds)))
            .where(F.array_max("mb_to_date") >= threshold)
            .select(
                "id_cliente",
                month_label(F.col("month")).alias("usage_month"),
                threshold,
                F.date_add("month", days_below_threshold).alias("alert_date"),
            )
        )
        self.alerts.upsert(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def run_stream_20gb_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert alerts at 80% and 100% of 20 GB from the available usage records."""
    job = DataAlerts(spark, output_folder(spark, output_dir, "data-alerts"))
    return job.catch_up(stream_table(spark, data_dir, USAGE))
