"""Detection of sign-ups that are cancelled shortly afterwards."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.joins import join_many_to_many, prune_to_batch_keys
from linetally.plans.clients.movements import (
    is_cancellation,
    is_sign_up,
    is_usable_movement,
)
from linetally.sources.partitioned import PartitionedLog
from linetally.sources.schemas import MOVEMENTS
from linetally.sources.scratch import materialize, output_folder
from linetally.sources.tables import stream_table
from linetally.sources.versioned import AppendTable
from linetally.streaming.job import StreamJob, deduplicate_stream

_MOVEMENT_SCHEMA = "id_movimiento bigint, id_cliente bigint, operacion string, momento timestamp_ntz, period bigint"
_PAIR_SCHEMA = "signup_id bigint, cancellation_id bigint, id_cliente bigint, signed_up timestamp_ntz, cancelled timestamp_ntz"


class EarlyCancellations(StreamJob):
    """Matches each sign-up to the client's cancellations in the following ``days`` days and appends to ``pairs``.

    A pair is written in the batch that completes it, regardless of which movement arrives first. Movements
    are partitioned into periods of ``days`` days, and a batch reads only its own and the adjacent periods.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str, days: int = 14):
        super().__init__(spark, output_dir)
        self._days = days
        self.movements = PartitionedLog(
            spark, f"{output_dir}/movements", _MOVEMENT_SCHEMA, "period"
        )
        self.pairs = AppendTable(spark, f"{output_dir}/pairs", _PAIR_SCHEMA)

    def transform(self, movements: DataFrame) -> DataFrame:
        filtered_df = movements.where(
            is_usable_movement() & (is_sign_up() | is_cancellation())
        )
        return deduplicate_stream(
            filtered_df.select("id_movimiento", "id_cliente", "operacion", "momento")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        period = F.floor(F.unix_date(F.col("momento").cast("date")) / self._days)
        self.movements.append(
            materialize(batch_df).withColumn("period", period), batch_id
        )
        periods_to_read = {
            int(value) + offset
            for value in self.movements.touched_by(batch_id)
            for offset in (-1, 0, 1)
        }
        new_df = self.movements.written_in(batch_id)
        history_df = self.movements.read(periods_to_read, before=batch_id)
        existing_df = prune_to_batch_keys(
            history_df.drop("version"), new_df, ["id_cliente"]
        )
        pairs_df = self._pair(new_df, existing_df.unionByName(new_df)).unionByName(
            self._pair(existing_df, new_df)
        )
        self.pairs.append(pairs_df, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _pair(
        self, sign_up_source_df: DataFrame, cancellation_source_df: DataFrame
    ) -> DataFrame:
        """Join sign-ups to cancellations on client and period. A match falls in the sign-up's period or the next."""
        period = F.col("period")
        sign_ups_df = sign_up_source_df.where(is_sign_up()).select(
            F.col("id_movimiento").alias("signup_id"),
            "id_cliente",
            F.col("momento").alias("signed_up"),
            F.explode(F.array(period, period + 1)).alias("period"),
        )
        cancellations_df = cancellation_source_df.where(is_cancellation()).select(
            F.col("id_movimiento").alias("cancellation_id"),
            "id_cliente",
            F.col("momento").alias("cancelled"),
            period,
        )
        signed_up = F.col("signed_up")
        is_within_window = F.col("cancelled").between(
            signed_up, signed_up + F.lit(timedelta(days=self._days))
        )
        return join_many_to_many(
            sign_ups_df, cancellations_df, ["id_cliente", "period"]
        ).where(is_within_window)


def run_stream_early_cancellations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find sign-ups cancelled within 14 days in the available movements."""
    job = EarlyCancellations(
        spark, output_folder(spark, output_dir, "early-cancellations")
    )
    return job.catch_up(stream_table(spark, data_dir, MOVEMENTS))
