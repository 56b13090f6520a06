"""Idempotent helpers for appending to and upserting into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.joins import lookup_join
from linetally.sources import paths
from linetally.sources.scratch import materialize
from linetally.sources.sinks import read_with_schema_of
from linetally.sources.versioned import KeyedTable


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose non-null key is not already in the table, and return the full table.

    Existing rows are pre-filtered on the first key column, so it should be the coarsest, such as a file name.
    """
    new_rows = df
    if paths.exists(df.sparkSession, path):
        leading_keys = materialize(df.select(keys[0]).distinct())
        existing_keys = lookup_join(
            read_with_schema_of(df, path).select(*keys),
            leading_keys,
            keys[:1],
            "left_semi",
        )
        new_rows = lookup_join(
            df, materialize(existing_keys.distinct()), keys, "left_anti"
        )
    new_rows.select(*df.columns).write.parquet(path, mode="append")
    return read_with_schema_of(df, path)


def get_newer_changes(
    table: KeyedTable, changes: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, if it is newer than the table's existing row.

    Changes are ordered by ``order_cols``, which the table must also store; nulls sort as oldest.
    The ``stored`` struct column holds the row that the change would replace, or null for a new key.
    """
    keys = list(table.keys)
    value_cols = [name for name in changes.columns if name not in keys]
    latest_values = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias(
        "winner"
    )
    latest = materialize(
        changes.groupBy(*keys).agg(latest_values).select(*keys, "winner.*")
    )
    existing = (
        table.read()
        .join(latest, keys, "left_semi")
        .select(*keys, F.struct("*").alias("stored"))
    )
    stored_order = F.struct(*[F.col("stored")[name].alias(name) for name in order_cols])
    return latest.join(existing, keys, "left").where(
        F.struct(*order_cols) > stored_order
    )
