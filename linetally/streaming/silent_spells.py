"""Streaming job that tracks each client's streaks of consecutive days with no SMS."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.daysets import (
    day_block,
    subtract_day_mask,
    merge_adjacent_runs,
    run_length,
    runs_within_blocks,
)
from linetally.plans.rollups import sms_day_masks
from linetally.sources.partitioned import PartitionedLog
from linetally.sources.schemas import USAGE
from linetally.sources.scratch import materialize, output_folder
from linetally.sources.tables import stream_table
from linetally.sources.versioned import newest_rows
from linetally.streaming.job import StreamJob

_CLIENT_BLOCK_KEYS = ["id_cliente", "block"]
_STREAK_SCHEMA = "id_cliente bigint, block int, first_day date, last_day date"


class ZeroSmsStreaks(StreamJob):
    """Maintains streaks of at least ``min_days`` zero-SMS days in the ``spells`` log.

    A zero-SMS day has a record with no SMS and no record with any; a day without records ends a streak.
    The state is two bitmasks per client and 64-day block. Late data can merge or split streaks, so each
    micro-batch replaces all streaks of the masks it updates, without reading the existing ones. Streaks
    are stored split at block boundaries and merged on read.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str, min_days: int = 3):
        super().__init__(spark, output_dir)
        self._min_days = min_days
        self.spells = PartitionedLog(
            spark, f"{output_dir}/spells", _STREAK_SCHEMA, "block", _current_streaks
        )

    def transform(self, usage: DataFrame) -> DataFrame:
        return sms_day_masks(usage)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        masks = materialize(batch)
        runs = runs_within_blocks(
            masks,
            _CLIENT_BLOCK_KEYS,
            subtract_day_mask(F.col("without_sms"), F.col("with_sms")),
        )
        at_block_boundary = day_block(F.date_sub("first_day", 1)) != day_block(
            F.date_add("last_day", 1)
        )
        streaks = runs.where(at_block_boundary | (run_length() >= self._min_days))
        # Write a tombstone row per mask so its old streaks are superseded even if it has none left.
        self.spells.append(
            streaks.unionByName(
                masks.select(_CLIENT_BLOCK_KEYS), allowMissingColumns=True
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return (
            merge_adjacent_runs(_current_streaks(self.spells.read()), ["id_cliente"])
            .withColumn("n_days", run_length())
            .where(F.col("n_days") >= self._min_days)
            .withColumnsRenamed({"first_day": "spell_start", "last_day": "spell_end"})
        )


def _current_streaks(logged: DataFrame) -> DataFrame:
    return newest_rows(logged, _CLIENT_BLOCK_KEYS).dropna(subset="first_day")


def run_stream_zero_sms_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new usage records and return each client's streaks of three or more zero-SMS days."""
    job = ZeroSmsStreaks(spark, output_folder(spark, output_dir, "silent-spells"))
    return job.catch_up(stream_table(spark, data_dir, USAGE))
