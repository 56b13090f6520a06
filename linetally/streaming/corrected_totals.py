"""Network-wide daily data totals, computed from separate usage and correction streams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.dates import filter_valid_dates
from linetally.functions.numbers import total
from linetally.operators.joins import lookup_join
from linetally.operators.skew import reduce_by
from linetally.plans.rollups import drop_null_client_ids
from linetally.sources.partitioned import PartitionedLog
from linetally.sources.schemas import CORRECTIONS, DATA, USAGE
from linetally.sources.scratch import output_folder
from linetally.sources.tables import stream_table
from linetally.sources.versioned import KeyedTable
from linetally.streaming.job import StreamJob

_CLIENT_DAY_KEYS = ["id_cliente", "fecha"]
# Column order matters: corrections are compared as structs, and the maximum (the latest) takes precedence.
_CORRECTION_COLUMNS = ["emitido", "id_correccion", "anulado", "corrected_mb"]
_LEDGER_SCHEMA = (
    "id_cliente bigint, fecha date, recorded_mb bigint, "
    "emitido timestamp_ntz, id_correccion bigint, anulado boolean, corrected_mb bigint"
)
_TOTALS_SCHEMA = "fecha date, n_clients bigint, n_corrected bigint, total_mb bigint"


class CorrectedDayTotals(StreamJob):
    """Maintains daily client counts and data usage totals in ``day_totals``.

    A client-day contributes the sum of its records, unless its latest correction overrides or voids it.
    ``ledger`` stores each batch partitioned by date and is periodically compacted to one row per
    client-day. For each client-day in a batch, the previous contribution is subtracted from the totals
    and the new one is added. Only the affected date partitions are read.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.ledger = PartitionedLog(
            spark,
            f"{output_dir}/ledger",
            _LEDGER_SCHEMA,
            "fecha",
            _merge_client_day_entries,
        )
        self.totals = KeyedTable(
            spark, f"{output_dir}/day_totals", _TOTALS_SCHEMA, ["fecha"]
        )

    def transform(self, usage: DataFrame, corrections: DataFrame) -> DataFrame:
        mb = F.zeroifnull(DATA)
        recorded_df = usage.select(*_CLIENT_DAY_KEYS, mb.alias("recorded_mb"))
        corrected_df = corrections.withColumn("corrected_mb", mb).select(
            *_CLIENT_DAY_KEYS, *_CORRECTION_COLUMNS
        )
        return drop_null_client_ids(
            filter_valid_dates(recorded_df).unionByName(
                filter_valid_dates(corrected_df), allowMissingColumns=True
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.append(batch_df, batch_id)
        history_df = self._history_of_touched_days(batch_id)
        is_old = F.col("is_old")
        mb = F.col("recorded_mb")
        correction = F.struct(*_CORRECTION_COLUMNS)
        amounts_df = history_df.withColumns(
            {"old_mb": F.when(is_old, mb), "new_mb": mb}
        )
        recorded_df = reduce_by(
            amounts_df, _CLIENT_DAY_KEYS, {"old_mb": F.sum, "new_mb": F.sum}
        )
        latest_corrections_df = (
            history_df.where(F.isnotnull("id_correccion"))
            .groupBy(*_CLIENT_DAY_KEYS)
            .agg(
                F.max(F.when(is_old, correction)).alias("old_fix"),
                F.max(correction).alias("new_fix"),
            )
        )
        old_metrics = _contribution(F.col("old_mb"), F.col("old_fix"))
        new_metrics = _contribution(F.col("new_mb"), F.col("new_fix"))
        deltas = [
            (total(new_metrics[name]) - total(old_metrics[name])).alias(name)
            for name in new_metrics
        ]
        client_days_df = recorded_df.join(
            latest_corrections_df.hint("shuffle_hash"), _CLIENT_DAY_KEYS, "left"
        )
        self.totals.add(client_days_df.groupBy("fecha").agg(*deltas), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().where(F.col("n_clients") > 0)

    def _history_of_touched_days(self, batch_id: int) -> DataFrame:
        new_df = self.ledger.written_in(batch_id).withColumn("is_old", F.lit(False))
        if batch_id == 0:
            return new_df
        history_df = self.ledger.read(
            self.ledger.touched_by(batch_id), before=batch_id
        ).drop("version")
        existing_df = lookup_join(
            history_df,
            new_df.select(*_CLIENT_DAY_KEYS).distinct(),
            _CLIENT_DAY_KEYS,
            "left_semi",
        )
        return new_df.unionByName(existing_df.withColumn("is_old", F.lit(True)))


def _merge_client_day_entries(entries: DataFrame) -> DataFrame:
    candidates_df = entries.withColumn("deciding", F.struct(*_CORRECTION_COLUMNS))
    merged_df = reduce_by(
        candidates_df, _CLIENT_DAY_KEYS, {"recorded_mb": F.sum, "deciding": F.max}
    )
    return merged_df.select(*_CLIENT_DAY_KEYS, "recorded_mb", "deciding.*")


def _contribution(recorded_mb: Column, correction: Column) -> dict[str, Column]:
    """Return a client-day's contribution to each daily metric, or null where it does not contribute."""
    corrected_mb = F.when(
        ~correction["anulado"].eqNullSafe(True), correction["corrected_mb"]
    )
    mb = F.when(correction.isNull(), recorded_mb).otherwise(corrected_mb)
    return {
        "n_clients": F.when(mb.isNotNull(), 1),
        "n_corrected": F.when(corrected_mb.isNotNull(), 1),
        "total_mb": mb,
    }


def run_stream_corrected_day_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily data totals from the available usage records and corrections."""
    job = CorrectedDayTotals(spark, output_folder(spark, output_dir, "day-totals"))
    return job.catch_up(
        stream_table(spark, data_dir, USAGE), stream_table(spark, data_dir, CORRECTIONS)
    )
