"""Monthly report job that runs ten analyses over the catalog tables in one Spark application."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.bands import AGE_BAND_BOUNDARIES
from linetally.functions.dates import WEEKEND_DAYS
from linetally.functions.money import sum_amounts
from linetally.functions.units import TWENTY_GB
from linetally.plans import rollups
from linetally.plans.billing import contracts, pricing
from linetally.plans.clients import lifecycle, value
from linetally.plans.usage import heavy_users, segments
from linetally.sources import paths
from linetally.sources.catalog import (
    register_external_tables,
    qualified_name,
    require_tables,
    table_location,
)
from linetally.sources.schemas import CORE_TABLES
from linetally.sources.scratch import output_folder, scratch_scope
from linetally.sources.sinks import write_concurrently, replace_table
from linetally.sources.tables import Tables


@dataclass(frozen=True)
class ReportRules:
    """Business rules for the analyses. ``weekend`` holds ISO weekdays, and ``weights`` is keyed by measure."""

    policy: pricing.PricePolicy = pricing.STANDARD_POLICY
    age_cuts: tuple[int, ...] = AGE_BAND_BOUNDARIES
    weekend: tuple[int, ...] = WEEKEND_DAYS
    weights: Mapping[str, float] = field(default_factory=value.WEIGHTS.copy)
    threshold_mb: int = TWENTY_GB


DEFAULT_RULES = ReportRules()


@dataclass(frozen=True)
class Section:
    """A report section: its analysis, the column summed for its control total, and its preview settings."""

    analysis: Callable[..., DataFrame]
    control: str
    order: Sequence[str]
    descending: Sequence[str] = ()
    preview_rows: int = 20

    @property
    def name(self) -> str:
        return self.analysis.__name__

    @property
    def number(self) -> int:
        return SECTIONS.index(self) + 1

    @property
    def labels(self) -> list[Column]:
        return [
            F.lit(self.number).alias("analysis_no"),
            F.lit(self.name).alias("analysis"),
        ]


_INVOICE_ORDER = ("id_cliente", "importe", "id_oferta", "fecha")

# These sections do not depend on the clients or usage tables.
PRICE_SECTIONS = (
    Section(
        pricing.returning_contract_discount,
        "importe_dto",
        _INVOICE_ORDER,
        ["importe"],
        preview_rows=40,
    ),
    Section(
        pricing.unlimited_data_surcharge,
        "importe_dto",
        _INVOICE_ORDER,
        ["importe"],
        preview_rows=40,
    ),
)
_INVOICE_SECTIONS = (
    Section(contracts.multi_contract_clients, "num_contratos", ["id_cliente"]),
    *PRICE_SECTIONS,
)
_USAGE_SECTIONS = (
    Section(segments.age_band_usage_means, "media_datos_mb", ["grupo_edad"]),
    Section(segments.weekend_usage_by_sex, "total_datos_moviles_finde", ["sexo"]),
    Section(
        heavy_users.first_half_top_data_client,
        "datos_moviles_total_15",
        ["grupo_edad", "id_cliente"],
    ),
    Section(
        lifecycle.new_client_minutes, "total_minutos", ["total_minutos", "id_cliente"]
    ),
    Section(
        lifecycle.continuing_client_zero_sms,
        "dias_sin_sms",
        ["id_cliente"],
        preview_rows=30,
    ),
    Section(
        value.client_value_coefficient,
        "coeficiente_cliente",
        ["coeficiente_cliente", "id_cliente"],
        descending=["coeficiente_cliente"],
    ),
    Section(
        heavy_users.band_top_three_20gb_date,
        "datos_moviles_total_grupo_3_clientes",
        ["grupo_edad"],
    ),
)
SECTIONS = _INVOICE_SECTIONS + _USAGE_SECTIONS


def usage_rollups(rules: ReportRules) -> list[rollups.UsageRollup]:
    """Return the per-client rollups required by the usage analyses."""
    return [
        rollups.all_records(),
        rollups.weekend_records(rules.weekend),
        rollups.first_half_records(),
        rollups.zero_sms_records(),
        rollups.dated_data_records(),
    ]


class MonthlyReport:
    """Write the full result of each analysis to ``output_dir/<name>``.

    Each completed result gets a marker file named with a fingerprint of the input files and rules. A rerun
    computes only results without the current marker, so changing the inputs or rules recomputes everything.
    ``other_prefixes`` overrides ``table_prefix`` for individual input tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str | None,
        output_dir: str,
        table_prefix: str = "",
        rules: ReportRules = DEFAULT_RULES,
        other_prefixes: Mapping[str, str] | None = None,
    ):
        require_tables(spark, database, CORE_TABLES, table_prefix)
        prefixes = dict.fromkeys(CORE_TABLES, table_prefix) | dict(other_prefixes or {})
        self._spark = spark
        self._output_dir = output_dir
        self._rules = rules
        self._tables = Tables(
            lambda name: Tables.in_catalog(spark, database, prefixes[name]).read(name)
        )
        table_names = [
            qualified_name(database, prefix + name) for name, prefix in prefixes.items()
        ]
        self._stamp = f"_INPUTS_{self._fingerprint(table_names)}"

    def run(self) -> DataFrame:
        """Compute missing or stale results, print previews, and return each analysis's row count and control total."""
        self.store()
        results = write_concurrently(
            self._spark, [partial(self._read_back, section) for section in SECTIONS]
        )
        for section, (preview, _) in zip(SECTIONS, results):
            print(f"{section.number}. {section.name}")
            preview.show(section.preview_rows, truncate=40)
        return reduce(DataFrame.unionByName, [summary for _, summary in results])

    def store(
        self,
        client_rollups: rollups.RollupResults | None = None,
        priced: MonthlyReport | None = None,
    ) -> None:
        """Compute and write the results that are missing or stale.

        Precomputed results can be reused: ``client_rollups`` holds the :func:`usage_rollups` of this report's
        usage, and ``priced`` is a report already written for the same invoices, offers and price policy.
        """
        tasks = [
            partial(self._store_invoice_sections, priced),
            partial(self._store_usage_sections, client_rollups),
        ]
        with scratch_scope(self._spark):
            write_concurrently(self._spark, tasks)

    def has_usage_sections(self) -> bool:
        """Return whether all usage analyses are stored and up to date."""
        return all(
            paths.exists(self._spark, self._stamp_of(section.name))
            for section in _USAGE_SECTIONS
        )

    def result(self, name: str) -> DataFrame:
        """Read the full stored result of an analysis. Row order is not guaranteed."""
        return self._spark.read.parquet(f"{self._output_dir}/{name}")

    def _read_back(self, section: Section) -> tuple[DataFrame, DataFrame]:
        """Return a stored result's preview (one row more than is displayed) and its summary row."""
        result = self.result(section.name)
        ascending = [name not in section.descending for name in section.order]
        preview = (
            result.orderBy(*section.order, ascending=ascending)
            .limit(section.preview_rows + 1)
            .toArrow()
        )
        aggregates = [
            F.count("*").alias("n_rows"),
            sum_amounts(section.control).alias("control_total"),
        ]
        return self._spark.createDataFrame(preview), result.agg(
            *section.labels, *aggregates
        )

    def _store_invoice_sections(self, priced: MonthlyReport | None) -> None:
        tables = self._tables
        discount = pricing.returning_contract_discount
        options = {"policy": self._rules.policy, "ordered": False}
        self._store(contracts.multi_contract_clients, tables.previous, tables.clients)
        if priced:
            for section in PRICE_SECTIONS:
                self._store_as(section.name, partial(priced.result, section.name))
            return
        self._store(discount, tables.current, tables.previous, **options)
        self._store(
            pricing.unlimited_data_surcharge,
            self.result(discount.__name__),
            tables.offers,
            **options,
        )

    def _store_usage_sections(
        self, client_rollups: rollups.RollupResults | None
    ) -> None:
        """Write the seven usage analyses. They share one shuffle of the usage data; only the last rescans it."""
        if self.has_usage_sections():
            return
        tables, rules = self._tables, self._rules
        usage = tables.usage
        clients = tables.clients
        previous = tables.previous
        current = tables.current
        client_rollups = client_rollups or rollups.compute_rollups(
            usage, *usage_rollups(rules)
        )
        totals, weekend, first_half, zero_sms, data_totals = client_rollups
        store_by_age = partial(self._store, age_cuts=rules.age_cuts)
        store_threshold = partial(
            store_by_age,
            heavy_users.band_top_three_20gb_date,
            threshold_mb=rules.threshold_mb,
        )
        # Skip sorting: it would run each analysis's final stage twice, and previews are sorted separately.
        store_unsorted = partial(self._store, ordered=False)
        tasks = [
            partial(
                store_by_age,
                segments.age_band_usage_means,
                totals,
                clients,
                ordered=False,
            ),
            partial(self._store, segments.weekend_usage_by_sex, weekend, clients),
            partial(
                store_by_age,
                heavy_users.first_half_top_data_client,
                first_half,
                clients,
                ordered=False,
            ),
            partial(
                store_unsorted,
                lifecycle.new_client_minutes,
                totals,
                clients,
                previous,
                current,
            ),
            partial(
                store_unsorted,
                lifecycle.continuing_client_zero_sms,
                zero_sms,
                clients,
                previous,
                current,
            ),
            partial(
                store_unsorted,
                value.client_value_coefficient,
                totals,
                clients,
                current,
                weights=rules.weights,
            ),
            partial(store_threshold, data_totals, usage, clients),
        ]
        write_concurrently(self._spark, tasks)

    def _store(
        self, analysis: Callable[..., DataFrame], *inputs: DataFrame, **options: object
    ) -> None:
        self._store_as(analysis.__name__, partial(analysis, *inputs, **options))

    def _store_as(self, name: str, compute: Callable[[], DataFrame]) -> None:
        marker_path = self._stamp_of(name)
        if not paths.exists(self._spark, marker_path):
            replace_table(compute(), f"{self._output_dir}/{name}")
            paths.touch(self._spark, marker_path)

    def _stamp_of(self, name: str) -> str:
        return f"{self._output_dir}/{name}/{self._stamp}"

    def _fingerprint(self, table_names: Sequence[str]) -> str:
        """Hash the rules and the path, size and modification time of every file in the tables' locations.

        If a table has no location (a view, for example), return a random value so that no marker matches.
        """
        locations = [table_location(self._spark, name) for name in table_names]
        if not all(locations):
            return uuid.uuid4().hex
        files = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(locations)
        )
        files_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return files.agg(
            F.hex(F.xxhash64(files_hash, F.lit(repr(self._rules))))
        ).first()[0]


def run_monthly_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Register a directory's core tables in the catalog and run the monthly report on them."""
    database = register_external_tables(spark, data_dir, CORE_TABLES)
    return MonthlyReport(
        spark, database, output_folder(spark, output_dir, "report"), rules=rules
    ).run()
