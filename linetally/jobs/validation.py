"""Validate invoices and usage, splitting rows into accepted and quarantined. A rerun overwrites both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.dates import strict_date
from linetally.functions.logic import any_of
from linetally.functions.money import cents, round_to_cents
from linetally.functions.numbers import total
from linetally.jobs.catalog_load import cast_column_types
from linetally.operators.joins import flag_matches
from linetally.operators.skew import repeat_rows
from linetally.sources.schemas import DATA, MEASURES
from linetally.sources.scratch import materialize, output_folder
from linetally.sources.sinks import cached, write_concurrently, replace_table
from linetally.sources.tables import Tables


def invoice_validation(
    previous: DataFrame,
    current: DataFrame,
    clients: DataFrame,
    offers: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Validate both months of invoices against the client and offer tables, and return the invalid ones.

    ``faults`` lists every check an invoice failed. The quarantine table keeps the raw values, while the
    returned amounts are rounded. Duplicates are not treated as errors.
    """
    invoices = previous.select(
        F.lit("previous").alias("source_month"), "*"
    ).unionByName(current.select(F.lit("current").alias("source_month"), "*"))
    client_id = F.col("id_cliente")
    offer_id = F.col("id_oferta")
    amount = cents(F.col("importe"))
    error_conditions = {
        "no_client": client_id.isNull(),
        "unknown_client": client_id.isNotNull() & ~F.col("registered"),
        "no_offer": offer_id.isNull(),
        "unknown_offer": offer_id.isNotNull() & ~F.col("listed"),
        "bad_amount": amount.isNull(),
        "negative_amount": amount < 0,
        "bad_date": strict_date(F.col("fecha")).isNull(),
    }
    error_codes = F.concat_ws(
        ",", *[F.when(condition, code) for code, condition in error_conditions.items()]
    )
    flagged = flag_matches(invoices, offers, ["id_oferta"], "listed")
    flagged = flag_matches(
        flagged, clients, ["id_cliente"], "registered", probe=invoices
    )
    with cached(
        flagged.select(*invoices.columns, error_codes.alias("faults"))
    ) as validated:
        is_valid = F.col("faults") == ""
        _, quarantine = _write_validation_results(
            cast_column_types(validated.where(is_valid).drop("faults")),
            validated.where(~is_valid),
            output_dir,
        )
    return round_to_cents(quarantine)


def usage_validation(
    usage: DataFrame, clients: DataFrame, output_dir: str
) -> DataFrame:
    """Validate and deduplicate usage; return the record count, client count and data volume per outcome.

    A record is quarantined under its first failed check, or as a ``repeat`` if it duplicates an accepted one.
    All records are written to ``checked_usage``, partitioned by ``outcome``, with ``fecha`` parsed as a date;
    an invalid date is kept in ``bad_fecha``. Only valid records are shuffled, once, for deduplication.
    """
    value_error_code = (
        F.when(F.isnull("fecha"), "bad_date")
        .when(any_of(map(F.isnull, MEASURES)), "missing_measure")
        .when(F.least(*MEASURES) < 0, "negative_measure")
    )
    error_code = (
        F.when(F.isnull("id_cliente"), "no_client")
        .when(F.col("stranger"), "unknown_client")
        .otherwise(value_error_code)
    )
    parsed_date = strict_date(F.col("fecha"))
    records = usage.withColumns(
        {
            "fecha": parsed_date,
            "bad_fecha": F.when(parsed_date.isNull(), F.col("fecha").cast("string")),
        }
    )
    # There are far fewer unknown client ids than known ones, so they can usually be broadcast.
    unknown_clients = materialize(
        usage.select("id_cliente").distinct().join(clients, "id_cliente", "left_anti")
    )
    flagged = flag_matches(records, unknown_clients, ["id_cliente"], "stranger")
    classified = flagged.select(*records.columns, error_code.alias("outcome"))

    record_counts = (
        classified.where(F.isnull("outcome")).groupBy(*usage.columns).count()
    )
    duplicates = repeat_rows(
        record_counts.withColumn("count", F.col("count") - 1), "count"
    )
    # This filter is always true. It keeps the count in the plan so that both branches reuse one shuffle.
    deduplicated = record_counts.where(F.col("count") > 0).drop("count")
    valid_records = deduplicated.withColumn("outcome", F.lit("ok")).union(
        duplicates.withColumn("outcome", F.lit("repeat"))
    )
    validated = classified.where(F.isnotnull("outcome")).unionByName(
        valid_records, allowMissingColumns=True
    )
    return (
        replace_table(validated, f"{output_dir}/checked_usage", ["outcome"])
        .groupBy("outcome")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("id_cliente").alias("n_clients"),
            total(DATA).alias("total_mb"),
        )
    )


def _write_validation_results(
    accepted: DataFrame, quarantine: DataFrame, output_dir: str
) -> list[DataFrame]:
    return write_concurrently(
        accepted.sparkSession,
        [
            lambda: replace_table(accepted, f"{output_dir}/accepted"),
            lambda: replace_table(quarantine, f"{output_dir}/quarantine"),
        ],
    )


def run_invoice_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invoices with a missing or unknown client or offer, or an invalid amount or date."""
    tables = Tables.in_folder(spark, data_dir)
    output_path = output_folder(spark, output_dir, "invoice-validation")
    return invoice_validation(
        tables.previous, tables.current, tables.clients, tables.offers, output_path
    )


def run_usage_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split usage into accepted and quarantined records, and summarize all records by outcome."""
    tables = Tables.in_folder(spark, data_dir)
    return usage_validation(
        tables.usage,
        tables.clients,
        output_folder(spark, output_dir, "usage-validation"),
    )
