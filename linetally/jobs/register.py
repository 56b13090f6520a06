"""Client register maintenance: data cleaning, upserts and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import (
    WHITESPACE_CHARS,
    NO_BREAK_SPACE,
    neutral_upper,
    squeeze,
)
from linetally.jobs.merging import append_new, get_newer_changes
from linetally.plans.clients.movements import (
    client_versions,
    is_cancellation,
    is_usable_movement,
    movement_rejection_reason,
)
from linetally.sources.schemas import CLIENT_ATTRIBUTES, CLIENTS, schema_of
from linetally.sources.scratch import output_folder
from linetally.sources.sinks import replace_table
from linetally.sources.tables import Tables
from linetally.sources.versioned import KeyedTable

VALID_AGE_RANGE = (1, 120)


def tidy_clients(clients: DataFrame) -> DataFrame:
    """Normalize whitespace, uppercase province and country, and set invalid age and sex values to null.

    ``changed`` flags rows whose name, sex or age differs from the input. Rows are not deduplicated.
    """
    nombre, sexo, provincia, pais = (
        squeeze(F.col(name), WHITESPACE_CHARS + NO_BREAK_SPACE)
        for name in ("nombre", "sexo", "provincia", "pais")
    )
    personal_fields = F.struct("nombre", "edad", "sexo")
    return clients.select(
        "id_cliente",
        nombre.alias("nombre"),
        F.when(F.col("edad").between(*VALID_AGE_RANGE), F.col("edad")).alias("edad"),
        F.when(sexo.isin("m", "M"), "M").when(sexo.isin("f", "F"), "F").alias("sexo"),
        neutral_upper(provincia).alias("provincia"),
        neutral_upper(pais).alias("pais"),
        personal_fields.alias("entered"),
    ).select(
        "id_cliente",
        *CLIENT_ATTRIBUTES,
        (personal_fields != F.col("entered")).alias("changed"),
    )


class ClientRegister:
    """Client table stored in ``output_dir/register`` and updated from movements (change events).

    Each row records the movement that last updated it, and cancelled clients are soft-deleted. The result
    is therefore the same regardless of duplicate movements, late arrivals or batch boundaries.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = f"{schema_of(CLIENTS)}, momento timestamp_ntz, id_movimiento bigint, cancelled boolean"
        self._table = KeyedTable(
            spark, f"{output_dir}/register", schema, ["id_cliente"]
        )
        self._quarantine = f"{output_dir}/quarantine"

    def start_from(self, clients: DataFrame) -> None:
        """Initialize the register. An existing register is the source of truth, so ``clients`` is then ignored."""
        if self._table.next_version() == 0:
            defaults = {
                "momento": F.lit(None),
                "id_movimiento": F.lit(None),
                "cancelled": F.lit(False),
            }
            self._table.upsert(clients.withColumns(defaults), version=0)

    def apply(self, movements: DataFrame) -> None:
        """Upsert sign-ups, updates and cancellations, and append invalid movements to ``quarantine``."""
        rejected = (
            movements.where(~is_usable_movement())
            .distinct()
            .withColumn("fault", movement_rejection_reason())
        )
        append_new(rejected, self._quarantine, ["id_movimiento"])
        changes = (
            movements.where(is_usable_movement())
            .withColumn("cancelled", is_cancellation())
            .drop("operacion")
        )
        newer_changes = get_newer_changes(
            self._table, changes, ["momento", "id_movimiento"]
        )
        self._table.upsert(newer_changes.drop("stored"), self._table.next_version())

    def read(self) -> DataFrame:
        """Return non-cancelled clients, with the ID of the ``last_movement`` applied to each, if any."""
        active_clients = self._table.read().where(~F.col("cancelled"))
        return active_clients.select(
            "id_cliente",
            *CLIENT_ATTRIBUTES,
            F.col("id_movimiento").alias("last_movement"),
        )


def run_client_register_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cleaned copy of the register so that whitespace and invalid values do not split report groups."""
    cleaned = tidy_clients(Tables.in_folder(spark, data_dir).clients)
    return replace_table(
        cleaned, f"{output_folder(spark, output_dir, 'tidy-register')}/tidy_clients"
    )


def run_client_register_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert sign-ups, updates and cancellations into the stored client register."""
    tables = Tables.in_folder(spark, data_dir)
    register = ClientRegister(spark, output_folder(spark, output_dir, "register"))
    register.start_from(tables.clients)
    register.apply(tables.movements)
    return register.read()


def run_client_history_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each client record with its validity interval (SCD Type 2)."""
    tables = Tables.in_folder(spark, data_dir)
    versions = client_versions(tables.clients, tables.movements)
    return replace_table(
        versions, f"{output_folder(spark, output_dir, 'client-history')}/client_history"
    )
