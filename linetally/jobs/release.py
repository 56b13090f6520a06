"""Release k-anonymized client usage totals for external research."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.bands import with_age_band
from linetally.functions.numbers import total
from linetally.operators.joins import lookup_join
from linetally.plans.rollups import TOTALS, measure_totals, drop_null_client_ids
from linetally.sources.scratch import materialize, output_folder, scratch_scope
from linetally.sources.sinks import replace_table
from linetally.sources.tables import Tables

QUASI_IDENTIFIERS = ("pais", "provincia", "sexo", "edad", "grupo_edad")
# Each generalization level suppresses one more of these columns.
SUPPRESSION_ORDER = ("edad", "provincia", "sexo", "pais")

_GENERALIZATION_LEVELS = range(len(SUPPRESSION_ORDER) + 1)


class UnsafeReleaseError(RuntimeError):
    """Raised when a group in the release is too small to satisfy k-anonymity."""


def deidentified_usage_release(
    clients: DataFrame, usage: DataFrame, output_dir: str, min_group: int = 10
) -> DataFrame:
    """Write and return the ``release`` table: each client's four usage totals, without ID or name.

    A client is released at the lowest generalization level (``coarsening``) at which at least ``min_group``
    remaining clients share the same quasi-identifiers, and is suppressed if no level qualifies. The ``tally``
    table counts clients per level, with a null level for suppressed clients. Nothing is written unless
    every group meets the minimum size.
    """
    with scratch_scope(clients.sparkSession):
        profiles = with_age_band(clients).select(
            "id_cliente", F.struct(*QUASI_IDENTIFIERS).alias("traits")
        )
        groups = materialize(
            _place_in_groups(materialize(profiles.groupBy("traits").count()), min_group)
        )
        totals = (
            drop_null_client_ids(usage).groupBy("id_cliente").agg(*measure_totals())
        )
        joined = lookup_join(profiles, groups.dropna(subset="group"), ["traits"]).join(
            totals, "id_cliente", "left"
        )
        total_cols = [F.zeroifnull(name).alias(name) for name in TOTALS.values()]
        deidentified = joined.select(
            "group.coarsening", "group.shown.*", "group.group_size", *total_cols
        )
        # Sort by the released columns so that row order does not leak client IDs.
        release = materialize(deidentified.sortWithinPartitions(*deidentified.columns))
        if (
            not release.groupBy("coarsening", *QUASI_IDENTIFIERS)
            .count()
            .where(F.col("count") < min_group)
            .isEmpty()
        ):
            raise UnsafeReleaseError(f"a group has fewer than {min_group} clients")
        replace_table(
            groups.groupBy("group.coarsening").agg(total("count").alias("n_clients")),
            f"{output_dir}/tally",
        )
        return replace_table(release, f"{output_dir}/release")


def _place_in_groups(kinds: DataFrame, min_group: int) -> DataFrame:
    """Add the release ``group`` to each (``traits``, ``count``) row of ``kinds``, or null if it is suppressed.

    Generalization levels are nested, so each level aggregates the undersized groups from the previous one.
    """
    remaining, groups = kinds, []
    for level in _GENERALIZATION_LEVELS:
        sizes = materialize(
            remaining.groupBy(_generalize_attributes(level).alias("traits")).agg(
                F.sum("count").alias("count")
            )
        )
        groups.append(
            sizes.where(F.col("count") >= min_group).select(F.lit(level), "*")
        )
        remaining = sizes.where(F.col("count") < min_group)
    released = reduce(DataFrame.union, groups).toDF("coarsening", "shown", "group_size")
    candidates = kinds.select(
        "*",
        F.posexplode(
            F.array(*map(_generalize_attributes, _GENERALIZATION_LEVELS))
        ).alias("coarsening", "shown"),
    )
    finest_group = F.min(
        F.when(F.isnotnull("group_size"), F.struct(*released.columns))
    ).alias("group")
    return (
        lookup_join(candidates, released, ["coarsening", "shown"], "left")
        .groupBy("traits", "count")
        .agg(finest_group)
    )


def _generalize_attributes(coarsening: int) -> Column:
    suppressed = SUPPRESSION_ORDER[:coarsening]
    return F.struct(
        *[
            F.when(F.lit(name not in suppressed), F.col("traits")[name]).alias(name)
            for name in QUASI_IDENTIFIERS
        ]
    )


def run_deidentified_usage_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release each client's usage totals, generalizing age, location and sex to reach k-anonymity (k = 10)."""
    tables = Tables.in_folder(spark, data_dir)
    return deidentified_usage_release(
        tables.clients, tables.usage, output_folder(spark, output_dir, "release")
    )
