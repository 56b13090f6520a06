"""Exactly-once ingestion of JSON invoice messages into typed invoices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.dates import with_dates
from linetally.functions.logic import all_of
from linetally.functions.money import AMOUNT_TYPE
from linetally.sources.schemas import INVOICE_MESSAGES
from linetally.sources.scratch import output_folder
from linetally.sources.sinks import cached
from linetally.sources.tables import stream_table
from linetally.sources.versioned import AppendTable
from linetally.streaming.job import StreamJob, deduplicate_stream

_FIELDS = ("id_cliente", "id_oferta", "importe", "fecha")
_ENVELOPE_SCHEMA = "id_mensaje bigint, emitido timestamp_ntz"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_invoice_messages(messages: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag and the four typed invoice fields, which are null for rejected messages.

    A body is accepted if it is exactly one standard JSON object with integer ids, a numeric amount that
    fits ``AMOUNT_TYPE``, and a valid date. Extra fields are ignored, and duplicate keys use the last value.
    """
    # Spark's parser stops after the first value and ignores trailing text. To detect it, wrap the body in
    # an array followed by a sentinel that the body cannot forge, and require the sentinel to come second.
    sentinel = F.hex(F.xxhash64("cuerpo"))
    wrapped_json = F.concat(
        F.lit("["), "cuerpo", F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    fields_ddl = ", ".join(f"{name}: variant" for name in _FIELDS)
    parsed_json = F.from_json(
        wrapped_json,
        f"array<struct<{fields_ddl}, _seal: string>>",
        _STRICT_JSON_OPTIONS,
    )
    elements = F.col("elements")
    is_single_object = (F.size(elements) == 2) & (
        F.get(elements, 1)["_seal"] == sentinel
    )

    def extract_field(name: str, json_types: list[str], target_type: str) -> Column:
        value = F.get(elements, 0)[name]
        json_type = F.substring_index(F.schema_of_variant(value), "(", 1)
        return F.when(
            json_type.isin(json_types), F.try_variant_get(value, "$", target_type)
        )

    typed_columns = {
        "id_cliente": extract_field("id_cliente", ["BIGINT"], "bigint"),
        "id_oferta": extract_field("id_oferta", ["BIGINT"], "bigint"),
        "importe": extract_field(
            "importe", ["BIGINT", "DECIMAL", "DOUBLE"], AMOUNT_TYPE
        ),
        "fecha": extract_field("fecha", ["STRING"], "string"),
    }
    is_complete = all_of(map(F.isnotnull, _FIELDS))
    invoice_columns = [
        F.when(F.col("accepted"), F.col(name)).alias(name) for name in _FIELDS
    ]
    return (
        messages.withColumn("elements", parsed_json)
        .withColumns(typed_columns)
        .transform(with_dates)
        .withColumn("accepted", (is_single_object & is_complete).eqNullSafe(True))
        .select(*messages.columns, "accepted", *invoice_columns)
    )


def clear_accepted_bodies(parsed_df: DataFrame) -> DataFrame:
    """Set the body of each accepted message to null, since the typed fields replace it."""
    return parsed_df.withColumn("cuerpo", F.when(~F.col("accepted"), F.col("cuerpo")))


class InvoiceIngest(StreamJob):
    """Appends accepted messages to ``invoices`` and rejected ones, with their raw body, to ``quarantine``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        invoice_schema = f"{_ENVELOPE_SCHEMA}, id_cliente bigint, id_oferta bigint, importe {AMOUNT_TYPE}, fecha date"
        self.invoices = AppendTable(spark, f"{output_dir}/invoices", invoice_schema)
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", f"{_ENVELOPE_SCHEMA}, cuerpo string"
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        """Parse before deduplicating, so only rejected bodies are shuffled and kept in the state store."""
        return deduplicate_stream(
            clear_accepted_bodies(parse_invoice_messages(messages))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.invoices.append(batch_df.where(F.col("accepted")), batch_id)
            self.quarantine.append(batch_df.where(~F.col("accepted")), batch_id)

    def result(self) -> DataFrame:
        """Return one row per message, with null invoice fields for rejected messages."""
        messages_df = self.invoices.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return messages_df.select(
            "id_mensaje",
            "emitido",
            F.isnotnull("id_cliente").alias("accepted"),
            *_FIELDS,
        )


def run_stream_invoice_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the available invoice messages, dropping duplicates and quarantining invalid ones."""
    job = InvoiceIngest(spark, output_folder(spark, output_dir, "invoice-ingest"))
    return job.catch_up(stream_table(spark, data_dir, INVOICE_MESSAGES))
