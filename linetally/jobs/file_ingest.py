"""Parse and ingest delimited usage files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.dates import strict_date
from linetally.functions.logic import any_of
from linetally.jobs.merging import append_new
from linetally.sources.schemas import COLUMNS, MEASURES, USAGE
from linetally.sources.scratch import output_folder
from linetally.sources.sinks import cached, write_concurrently
from linetally.sources.tables import Tables

FIELDS = tuple(COLUMNS[USAGE])

_LINE_KEYS = ("fichero", "id_linea")
# Any number of up to 18 digits fits in a bigint.
_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"


def parse_usage_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and six typed fields, which are null unless the status is ``ok``.

    Fields are comma-separated, with no quote handling or trimming. Measures may be empty.
    """
    line, parts = F.col("linea"), F.col("parts")
    raw_fields = {name: F.get(parts, index) for index, name in enumerate(FIELDS)}

    def is_bad_measure(name: str) -> Column:
        return (raw_fields[name] != "") & ~raw_fields[name].rlike(_NUMBER_PATTERN)

    status = (
        F.when(line.isNull() | (line == ""), "blank")
        .when(line == ",".join(FIELDS), "header")
        .when(F.size(parts) != len(FIELDS), "field_count")
        .when(~raw_fields["id_cliente"].rlike(_NUMBER_PATTERN), "bad_id")
        .when(any_of(map(is_bad_measure, MEASURES)), "bad_measure")
        .when(strict_date(raw_fields["fecha"]).isNull(), "bad_date")
        .otherwise("ok")
    )
    types = COLUMNS[USAGE] | {"fecha": "date"}
    typed_fields = {
        name: F.when(_is_ok() & (text != ""), text.try_cast(types[name]))
        for name, text in raw_fields.items()
    }
    return (
        lines.withColumn("parts", F.split(line, ",", len(FIELDS) + 1))
        .withColumn("status", status)
        .withColumns(typed_fields)
        .drop("parts")
    )


def usage_file_ingest(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append valid lines to ``usage``, and invalid lines to ``quarantine`` with their raw text and rejection reason.

    Lines that are already stored are skipped, so reloading a file is idempotent. Returns all stored lines.
    """
    with cached(parse_usage_lines(lines)) as parsed:
        valid_lines = parsed.where(_is_ok()).select(*_LINE_KEYS, *FIELDS)
        invalid_lines = parsed.where(~_is_ok()).select(*_LINE_KEYS, "linea", "status")
        usage, quarantine = write_concurrently(
            lines.sparkSession,
            [
                lambda: append_new(valid_lines, f"{output_dir}/usage", _LINE_KEYS),
                lambda: append_new(
                    invalid_lines, f"{output_dir}/quarantine", _LINE_KEYS
                ),
            ],
        )
    stored_lines = usage.withColumn("status", F.lit("ok")).unionByName(
        quarantine, allowMissingColumns=True
    )
    return stored_lines.select("id_linea", "fichero", "status", *FIELDS)


def _is_ok() -> Column:
    return F.col("status") == "ok"


def run_usage_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load usage files into a typed table, quarantining invalid lines with a rejection reason."""
    lines = Tables.in_folder(spark, data_dir).usage_lines
    return usage_file_ingest(lines, output_folder(spark, output_dir, "usage-files"))
