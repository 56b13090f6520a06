"""Restate the published monthly report with late-arriving corrections and sign-ups."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.dates import filter_valid_dates
from linetally.functions.money import sum_amounts
from linetally.jobs.monthly_report import (
    PRICE_SECTIONS,
    SECTIONS,
    DEFAULT_RULES,
    MonthlyReport,
    ReportRules,
    Section,
    usage_rollups,
)
from linetally.operators.bloom import split_by_bloom_filter, bloom_anti_join
from linetally.operators.skew import repeat_rows
from linetally.plans.clients.movements import latest_movements
from linetally.plans.rollups import compute_rollups, drop_null_client_ids
from linetally.sources.catalog import register_external_tables, save_table
from linetally.sources.schemas import CLIENTS, CORE_TABLES, MEASURES, USAGE
from linetally.sources.scratch import materialize, output_folder, scratch_scope
from linetally.sources.sinks import write_concurrently, replace_table
from linetally.sources.tables import Tables

_CLIENT_DAY_KEYS = ["id_cliente", "fecha"]


def with_late_sign_ups(clients: DataFrame, movements: DataFrame) -> DataFrame:
    """Add new clients from ``movements`` to the register without updating or deleting existing rows."""
    active_clients = (
        latest_movements(movements).where(~F.col("cancelled")).drop("cancelled")
    )
    return clients.unionByName(active_clients.join(clients, "id_cliente", "left_anti"))


def apply_usage_corrections(usage: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace each corrected client-day's records with its latest correction, or drop them if it voids them."""
    latest = F.max_by(
        F.struct(*MEASURES, "anulado"), F.struct("emitido", "id_correccion")
    ).alias("latest")
    day = F.col("fecha").cast(usage.schema["fecha"].dataType)
    by_client_day = drop_null_client_ids(filter_valid_dates(corrections)).groupBy(
        *_CLIENT_DAY_KEYS
    )
    latest_corrections = materialize(
        by_client_day.agg(latest).select("id_cliente", day, "latest.*")
    )
    replacements = latest_corrections.where(~F.col("anulado").eqNullSafe(True)).drop(
        "anulado"
    )
    return bloom_anti_join(usage, latest_corrections, _CLIENT_DAY_KEYS).unionByName(
        replacements
    )


def diff_rows(original: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the symmetric difference, matching duplicates one-to-one. ``change`` is ``withdrawn`` or ``added``."""
    signed_rows = original.withColumn("surplus", F.lit(-1)).unionByName(
        restated.withColumn("surplus", F.lit(1))
    )
    net_count = F.sum("surplus")
    change = F.when(net_count < 0, "withdrawn").otherwise("added").alias("change")
    return repeat_rows(
        signed_rows.groupBy(*original.columns).agg(
            change, F.abs(net_count).alias("copies")
        ),
        "copies",
    )


def report_restatement(
    corrections: DataFrame,
    movements: DataFrame,
    database: str,
    output_dir: str,
    table_prefix: str = "",
    restated_prefix: str = "restated_",
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Restate the report; return both control totals and the unchanged, withdrawn and added row counts per analysis.

    The restated clients and usage are saved to ``database`` under ``restated_prefix``; the other inputs are shared.
    The ``original`` and ``restated`` reports and each analysis's ``changes`` are written to ``output_dir``.
    An up-to-date original report is reused, and results common to both versions are computed only once.
    """
    if restated_prefix.lower() == table_prefix.lower():
        raise ValueError("the restated tables need a prefix of their own")
    spark = corrections.sparkSession
    tables = Tables.in_catalog(corrections.sparkSession, database, table_prefix)
    original = MonthlyReport(
        spark, database, f"{output_dir}/original", table_prefix, rules
    )
    with scratch_scope(spark):
        affected, unaffected = _split_by_corrections(tables.usage, corrections)
        corrected = materialize(apply_usage_corrections(affected, corrections))
        inputs = {
            CLIENTS: with_late_sign_ups(tables.clients, movements),
            USAGE: corrected.unionByName(unaffected),
        }
        save_tasks = [
            partial(save_table, df, database, restated_prefix + name)
            for name, df in inputs.items()
        ]
        write_concurrently(spark, save_tasks)
        prefixes = dict.fromkeys(inputs, restated_prefix)
        restated = MonthlyReport(
            spark, database, f"{output_dir}/restated", table_prefix, rules, prefixes
        )
        if original.has_usage_sections():
            original.store()
            restated.store(priced=original)
        else:
            shared_rollups = compute_rollups(unaffected, *usage_rollups(rules))
            original.store(shared_rollups.including(affected))
            restated.store(shared_rollups.including(corrected), priced=original)

    def compare(section: Section) -> DataFrame:
        before = original.result(section.name)
        after = restated.result(section.name)
        changes = diff_rows(before, after)
        if section in PRICE_SECTIONS:
            # Skip the diff: restated price sections are copies of the originals.
            changes = changes.where(F.lit(False))
        return _summarize_section_changes(
            section,
            before,
            after,
            replace_table(changes, f"{output_dir}/changes/{section.name}"),
        )

    return reduce(
        DataFrame.unionByName,
        write_concurrently(spark, [partial(compare, section) for section in SECTIONS]),
    )


def _split_by_corrections(
    usage: DataFrame, corrections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split usage into records that a correction may replace (materialized) and unaffected records."""
    day = F.col("fecha").cast(usage.schema["fecha"].dataType)
    correction_keys = drop_null_client_ids(filter_valid_dates(corrections)).select(
        "id_cliente", day
    )
    affected, unaffected = split_by_bloom_filter(
        usage, correction_keys, _CLIENT_DAY_KEYS
    )
    return materialize(affected), unaffected


def _summarize_section_changes(
    section: Section, original: DataFrame, restated: DataFrame, changes: DataFrame
) -> DataFrame:
    kind = F.col("kind")
    control_col = F.col(section.control)
    n_withdrawn = F.count_if(kind == "withdrawn")
    return (
        original.select(F.lit("original").alias("kind"), control_col)
        .union(restated.select(F.lit("restated"), control_col))
        .union(changes.select("change", control_col))
        .agg(
            *section.labels,
            sum_amounts(F.when(kind == "original", control_col)).alias(
                "total_original"
            ),
            sum_amounts(F.when(kind == "restated", control_col)).alias(
                "total_restated"
            ),
            (F.count_if(kind == "original") - n_withdrawn).alias("n_unchanged"),
            n_withdrawn.alias("n_withdrawn"),
            F.count_if(kind == "added").alias("n_added"),
        )
    )


def run_report_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    table_prefix: str = "",
    restated_prefix: str = "restated_",
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Restate the monthly report with late corrections and sign-ups, and count the changed rows."""
    feeds = Tables.in_folder(spark, data_dir)
    output_path = output_folder(spark, output_dir, "restatement")
    database = database or register_external_tables(spark, data_dir, CORE_TABLES)
    return report_restatement(
        feeds.corrections,
        feeds.movements,
        database,
        output_path,
        table_prefix,
        restated_prefix,
        rules,
    )
