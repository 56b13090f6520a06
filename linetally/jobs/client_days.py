"""Incremental loads and late-arriving corrections for the usage table with one row per client and day."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linetally.functions.dates import filter_valid_dates, strict_date
from linetally.jobs.merging import append_new, get_newer_changes
from linetally.operators.joins import fits_broadcast
from linetally.operators.skew import KeyProfile, in_sample, repeat_rows
from linetally.plans.rollups import client_days, drop_null_client_ids
from linetally.sources import paths
from linetally.sources.schemas import MEASURES
from linetally.sources.scratch import materialize, output_folder, scratch_scope
from linetally.sources.sinks import (
    write_concurrently,
    overwrite_partitions,
    replace_table,
)
from linetally.sources.tables import Tables
from linetally.sources.versioned import KeyedTable

_MEASURE_FIELDS = ", ".join(f"{name} bigint" for name in MEASURES)


def load_client_days(usage: DataFrame, output_dir: str) -> DataFrame:
    """Refresh the partitions of ``output_dir/client_days`` that ``usage`` covers and return the full table.

    Each date partition has a marker file with a checksum of its source records, so unchanged partitions are skipped.
    Records with a null client ID or an invalid date are appended to ``quarantine`` unless already present.
    """
    spark = usage.sparkSession
    with scratch_scope(spark):
        checksums, sample, invalid_records = _profile_usage(usage)
        write_days = partial(_write_changed_days, usage, checksums, sample, output_dir)
        write_concurrently(
            spark,
            [write_days, partial(_quarantine_records, invalid_records, output_dir)],
        )
    return read_client_days(spark, output_dir)


def reload_client_day(usage: DataFrame, output_dir: str, day: date) -> DataFrame:
    """Overwrite one date partition from ``usage``, even if that leaves it empty, and return the full table.

    Records with an invalid date belong to no partition, so they are quarantined whichever day is loaded.
    """
    is_target_day = F.col("fecha") == day.isoformat()
    _quarantine_records(
        usage.where(is_target_day | strict_date(F.col("fecha")).isNull()), output_dir
    )
    replace_table(
        client_days(usage.where(is_target_day)).drop("fecha"),
        f"{output_dir}/client_days/fecha={day.isoformat()}",
    )
    return read_client_days(usage.sparkSession, output_dir)


def read_client_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ``client_days`` table without applying corrections."""
    schema = StructType.fromDDL(
        f"id_cliente bigint, fecha date, n_records bigint, {_MEASURE_FIELDS}"
    )
    return (
        spark.read.schema(schema)
        .parquet(f"{output_dir}/client_days")
        .select(*schema.names)
    )


class CorrectedUsage:
    """Merge-on-read view of the ``client_days`` and ``winning_corrections`` tables in ``output_dir``.

    Deletes are stored as tombstones, so an older correction never overrides a newer one or restores a deleted
    row. Partitions can be reloaded before or after their corrections arrive, and a merge never rewrites them.
    """

    _KEYS = ["id_cliente", "fecha"]

    def __init__(self, spark: SparkSession, output_dir: str):
        ordering_fields = "emitido timestamp_ntz, id_correccion bigint"
        schema = f"id_cliente bigint, fecha date, {_MEASURE_FIELDS}, {ordering_fields}, anulado boolean"
        self._winners = KeyedTable(
            spark, f"{output_dir}/winning_corrections", schema, self._KEYS
        )
        self._folder = output_dir

    def apply(self, corrections: DataFrame) -> None:
        """Upsert corrections, including deletes, and quarantine those with a null client ID or an invalid date."""
        append_new(
            _get_invalid_records(corrections).distinct(),
            f"{self._folder}/correction_quarantine",
            ["id_correccion"],
        )
        updates = get_newer_changes(
            self._winners,
            drop_null_client_ids(filter_valid_dates(corrections)),
            ["emitido", "id_correccion"],
        )
        self._winners.upsert(updates.drop("stored"), self._winners.next_version())

    def read(self) -> DataFrame:
        """Return the corrected client-days with their ``origin``: ``original``, ``replaced`` or ``inserted``."""
        daily_usage = read_client_days(self._winners.spark, self._folder)
        corrections = self._winners.read()
        # Unlike a full outer join, both strategies allow partition pruning on date filters.
        merge_fn = (
            self._overlay_few
            if fits_broadcast(corrections.select(self._KEYS))
            else self._overlay_many
        )
        return merge_fn(daily_usage, corrections)

    def _overlay_few(self, daily_usage: DataFrame, corrections: DataFrame) -> DataFrame:
        """Merge using broadcast joins on the correction keys, to avoid shuffling the usage table."""
        unchanged = daily_usage.join(corrections, self._KEYS, "left_anti").withColumn(
            "origin", F.lit("original")
        )
        matched_keys = daily_usage.join(corrections, self._KEYS, "left_semi").select(
            *self._KEYS, F.lit("replaced").alias("origin")
        )
        upserts = corrections.where(~F.col("anulado").eqNullSafe(True)).join(
            matched_keys, self._KEYS, "left"
        )
        columns = [*self._KEYS, *MEASURES, "origin"]
        return unchanged.select(columns).union(
            upserts.fillna({"origin": "inserted"}).select(columns)
        )

    def _overlay_many(
        self, daily_usage: DataFrame, corrections: DataFrame
    ) -> DataFrame:
        """Merge using a union and a window, with one scan and one shuffle. Keys must be unique in each input."""
        columns = [*self._KEYS, *MEASURES]
        changes = corrections.select(
            *columns, F.col("anulado").eqNullSafe(True).alias("withdrawn")
        )
        is_original = F.isnull("withdrawn")
        is_unmatched = F.col("n_rows") == 1
        origin = (
            F.when(is_original, "original")
            .when(is_unmatched, "inserted")
            .otherwise("replaced")
        )
        return (
            daily_usage.select(columns)
            .unionByName(changes, allowMissingColumns=True)
            .withColumn("n_rows", F.count("*").over(Window.partitionBy(*self._KEYS)))
            .where(F.when(is_original, is_unmatched).otherwise(~F.col("withdrawn")))
            .select(*columns, origin.alias("origin"))
        )


def _profile_usage(usage: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return daily checksums, sampled row counts (``copies``) per client-day and invalid records, in one scan."""
    is_invalid = F.col("faulty")
    is_sampled = F.col("sampled")
    checksum = F.xxhash64("id_cliente", *MEASURES, *map(F.isnull, MEASURES)).cast(
        "decimal(19,0)"
    )
    flagged = usage.withColumns(
        {
            "faulty": _rejection_reason().isNotNull(),
            "checksum": checksum,
            "sampled": in_sample(),
        }
    )
    # Emit sampled records twice so that the checksums never depend on which records were sampled.
    sample_flags = F.when(is_sampled & ~is_invalid, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    # Invalid records keep all columns. Valid records keep only their date and, if sampled, their client ID.
    masked_cols = {
        name: F.when(is_invalid, F.col(name))
        for name in usage.columns
        if name != "fecha"
    }
    masked_cols["id_cliente"] = F.when(is_invalid | is_sampled, F.col("id_cliente"))
    aggregated = materialize(
        flagged.withColumn("sampled", F.explode(sample_flags))
        .withColumns(masked_cols)
        .groupBy(*usage.columns, "faulty", "sampled")
        .agg(F.count("*").alias("copies"), F.sum("checksum").alias("checksum"))
    )
    return (
        aggregated.where(~is_invalid & ~is_sampled).select(
            F.col("fecha").cast("string"), "checksum"
        ),
        aggregated.where(is_sampled).select("id_cliente", "fecha", "copies"),
        repeat_rows(
            aggregated.where(is_invalid).select(*usage.columns, "copies"), "copies"
        ),
    )


def _write_changed_days(
    usage: DataFrame, checksums: DataFrame, sample: DataFrame, output_dir: str
) -> None:
    spark = usage.sparkSession
    table_path = f"{output_dir}/client_days"
    marker_paths = {
        day: f"{table_path}/fecha={day}/_RECORDS_{checksum}"
        for day, checksum in checksums.collect()
    }
    changed_days = [
        day
        for day, marker_path in marker_paths.items()
        if not paths.exists(spark, marker_path)
    ]
    is_changed = F.col("fecha").isin(changed_days)
    profile = KeyProfile.of(
        sample.where(is_changed), ["id_cliente"], sample_count="copies"
    )
    # Rebalance to get well-sized files per partition and to split days that are too large for one task.
    daily_usage = client_days(usage.where(is_changed), profile).hint(
        "rebalance", "fecha"
    )
    overwrite_partitions(daily_usage, table_path, ["fecha"])
    for day in changed_days:
        paths.touch(spark, marker_paths[day])


def _rejection_reason() -> Column:
    return F.when(F.col("id_cliente").isNull(), "no_client").when(
        strict_date(F.col("fecha")).isNull(), "bad_date"
    )


def _get_invalid_records(records: DataFrame) -> DataFrame:
    return records.withColumn("fault", _rejection_reason()).dropna(subset="fault")


def _quarantine_records(usage: DataFrame, output_dir: str) -> None:
    invalid_records = _get_invalid_records(usage).withColumn(
        "fingerprint", F.md5(F.to_json(F.struct(*usage.columns)))
    )
    append_new(invalid_records, f"{output_dir}/quarantine", ["fingerprint"])


def run_client_day_table_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write usage as one row per client and day, for all days or only the given day."""
    usage = Tables.in_folder(spark, data_dir).usage
    output_path = output_folder(spark, output_dir, "client-days")
    return (
        reload_client_day(usage, output_path, day)
        if day
        else load_client_days(usage, output_path)
    )


def run_usage_corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving corrections into the stored client-days, keeping the latest correction per key."""
    tables = Tables.in_folder(spark, data_dir)
    output_path = output_folder(spark, output_dir, "client-days")
    load_client_days(tables.usage, output_path)
    corrected = CorrectedUsage(spark, output_path)
    corrected.apply(tables.corrections)
    return corrected.read()
