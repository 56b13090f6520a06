"""Erase cancelled clients from the stored tables and raw feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.joins import flag_matches, lookup_join
from linetally.plans.clients.movements import latest_movements
from linetally.sources import paths, schemas
from linetally.sources.scratch import materialize, output_folder, scratch_scope
from linetally.sources.sinks import SUCCESS_MARKER, write_concurrently, replace_table
from linetally.sources.tables import Tables
from linetally.sources.versioned import SnapshotTable

# Tables from which an erased client's rows are deleted.
DELETE_TABLES = (schemas.CLIENTS, schemas.USAGE, schemas.CORRECTIONS, schemas.MOVEMENTS)
# Tables whose rows are retained, mapped to the column that is set to null.
REDACT_COLUMNS = {
    schemas.PREVIOUS_INVOICES: "id_cliente",
    schemas.CURRENT_INVOICES: "id_cliente",
    schemas.USAGE_LINES: "linea",
    schemas.INVOICE_MESSAGES: "cuerpo",
}
TABLES = (*DELETE_TABLES, *REDACT_COLUMNS)


class IncompleteErasureError(RuntimeError):
    """Raised when a rewritten table still references an erased client."""


class ClientErasure:
    """Run successive erasures on copies of :data:`TABLES` in ``output_dir/tables``.

    Erasure n rewrites version n of every table as version n + 1 and is recorded in ``audit/erasure=n``.
    Its client list is persisted before any table changes, so an interrupted erasure resumes with the same
    clients even if their movements have been deleted. Each table is rewritten, verified and audited before
    its old version is cleared. The client list is cleared last.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._audit = f"{output_dir}/audit"
        self._tables = {
            name: SnapshotTable(
                spark, f"{output_dir}/tables/{name}", schemas.schema_of(name)
            )
            for name in TABLES
        }
        self._clients = SnapshotTable(
            spark, f"{output_dir}/pending_clients", "id_cliente bigint"
        )

    def start_from(self, tables: Tables) -> None:
        """Write an initial snapshot of each table that has none. The snapshots then become the source of truth."""
        missing = {
            name: table
            for name, table in self._tables.items()
            if table.next_version() == 0
        }
        write_concurrently(
            self._spark,
            [
                partial(table.publish, tables.read(name), 0)
                for name, table in missing.items()
            ],
        )

    def erase(self, movements: DataFrame) -> DataFrame:
        """Erase clients whose latest movement, across stored and supplied movements, is a cancellation.

        Any interrupted erasure is completed first. Another starts only if the tables still reference a cancelled
        client. Returns the latest erasure's audit record, which contains no client IDs.
        """
        # The client list has no committed version while it is being cleared, so fall back to the table version.
        n_started = max(
            self._clients.next_version(),
            self._tables[schemas.CLIENTS].next_version() - 1,
        )
        with scratch_scope(self._spark):
            if n_started:
                self._carry_out(n_started - 1)
            all_movements = self.read(schemas.MOVEMENTS).unionByName(
                movements, allowMissingColumns=True
            )
            cancelled = materialize(
                latest_movements(all_movements).where("cancelled").select("id_cliente")
            )
            reference_checks = [
                partial(self._names_any, name, cancelled) for name in TABLES
            ]
            if not n_started or any(write_concurrently(self._spark, reference_checks)):
                self._clients.publish(cancelled, n_started)
                self._carry_out(n_started)
                n_started += 1
        audit = self._spark.read.parquet(f"{self._audit}/erasure={n_started - 1}")
        return audit.select(
            "table_name",
            "n_before",
            "n_deleted",
            "n_blanked",
            "n_after",
            "n_clients_after",
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a stored table."""
        return self._tables[name].read()

    def _carry_out(self, version: int) -> None:
        write_concurrently(
            self._spark, [partial(self._erase_from, name, version) for name in TABLES]
        )
        self._clients.clear(version)

    def _erase_from(self, name: str, version: int) -> None:
        table = self._tables[name]
        audit_path = f"{self._audit}/erasure={version}/table_name={name}"
        if not paths.exists(self._spark, f"{audit_path}/{SUCCESS_MARKER}"):
            clients = self._clients.written_in(version)
            table.publish(
                _erase_clients(name, table.written_in(version), clients), version + 1
            )
            if self._names_any(name, clients):
                raise IncompleteErasureError(f"{name} still names an erased client")
            replace_table(
                _build_audit_row(name, table.written_in(version), table.read()),
                audit_path,
            )
        table.clear(version)

    def _names_any(self, name: str, clients: DataFrame) -> bool:
        return (
            not _flag_affected_rows(name, self.read(name), clients)
            .where("affected")
            .isEmpty()
        )


def _erase_clients(name: str, df: DataFrame, clients: DataFrame) -> DataFrame:
    """Delete or redact the rows that reference any of the given clients."""
    flagged = _flag_affected_rows(name, df, clients)
    is_unaffected = ~F.col("affected")
    if name in DELETE_TABLES:
        return flagged.where(is_unaffected)
    return flagged.withColumn(
        REDACT_COLUMNS[name], F.when(is_unaffected, F.col(REDACT_COLUMNS[name]))
    )


def _flag_affected_rows(name: str, df: DataFrame, clients: DataFrame) -> DataFrame:
    """Add an ``affected`` flag. Raw text is affected if any full digit sequence in it parses to a given client ID."""
    if "id_cliente" in df.columns:
        return flag_matches(df, clients, ["id_cliente"], "affected")
    id_col = df.columns[0]
    digit_runs = F.regexp_extract_all(REDACT_COLUMNS[name], F.lit("[0-9]+"), 0)
    candidate_ids = df.select(
        id_col,
        F.explode(F.array_distinct(digit_runs.try_cast("array<bigint>"))).alias(
            "id_cliente"
        ),
    )
    matched_row_ids = materialize(
        lookup_join(candidate_ids, clients, ["id_cliente"], "left_semi").select(id_col)
    )
    return flag_matches(df, matched_row_ids, [id_col], "affected")


def _build_audit_row(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Build a table's audit row from its stored versions before and after the erasure."""
    n_non_null = (
        F.count(REDACT_COLUMNS[name])
        if name in REDACT_COLUMNS
        else F.lit(0).cast("bigint")
    )
    n_before, n_non_null_before = before.agg(F.count("*"), n_non_null).first()
    n_clients = (
        F.count_distinct("id_cliente")
        if "id_cliente" in after.columns
        else F.lit(None).cast("bigint")
    )
    return after.agg(
        F.lit(n_before).cast("bigint").alias("n_before"),
        (n_before - F.count("*")).alias("n_deleted"),
        (n_non_null_before - n_non_null).alias("n_blanked"),
        F.count("*").alias("n_after"),
        n_clients.alias("n_clients_after"),
    )


def run_cancelled_client_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase cancelled clients from stored copies of the tables and feeds, and return audit row counts."""
    tables = Tables.in_folder(spark, data_dir)
    erasure = ClientErasure(spark, output_folder(spark, output_dir, "erasure"))
    erasure.start_from(tables)
    return erasure.erase(tables.movements)
