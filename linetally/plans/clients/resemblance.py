"""Client similarity: fuzzy duplicate detection and nearest-neighbour search on usage profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import neutral_lower, squeeze
from linetally.operators.components import connected_components
from linetally.operators.joins import lookup_join
from linetally.operators.near_matches import single_edit_edges
from linetally.operators.neighbours import nearest_neighbours
from linetally.plans.rollups import (
    PROFILE,
    client_months,
    is_continuing,
    is_new,
    usage_profiles,
)
from linetally.sources.scratch import materialize
from linetally.sources.tables import Tables

# Blocking keys: two records are duplicate candidates only if they match on all of these columns.
SAME_PERSON_KEYS = ("pais", "provincia", "edad")


def duplicate_client_groups(clients: DataFrame) -> DataFrame:
    """Group likely duplicate client records, using the lowest client id as the group id.

    Records match if they share country, province and age, and their names are within edit distance 1
    after normalizing case and whitespace. Groups are the connected components of these matches.
    """
    match_keys = [*SAME_PERSON_KEYS, "name"]
    normalized = clients.select(
        "id_cliente",
        *SAME_PERSON_KEYS,
        squeeze(neutral_lower(F.col("nombre"))).alias("name")
    )
    normalized = materialize(normalized).dropna()
    # Deduplicate exact matches to their lowest id, so each distinct record is fuzzy-matched only once.
    nodes = materialize(
        normalized.groupBy(*match_keys).agg(
            F.min("id_cliente").alias("node"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        single_edit_edges(nodes, "node", "name", SAME_PERSON_KEYS)
    )
    duplicates = materialize(
        nodes.join(components, "node", "left")
        .where(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = duplicates.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("copies").alias("group_size")
    )
    members = lookup_join(
        normalized, duplicates.select(*match_keys, "component"), match_keys
    )
    return lookup_join(members, groups, ["component"]).select(
        "id_cliente", "group_id", "group_size"
    )


def rejoined_clients(
    groups: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    """Return new clients whose duplicate group contains another id billed in the previous month.

    ``groups`` is the result of :func:`duplicate_client_groups`. ``earlier_id`` is the lowest such id, and
    ``earlier_still_billed`` distinguishes an additional account from one that replaced all earlier accounts.
    """
    billed = groups.join(client_months(previous, current), "id_cliente")
    previously_billed = (
        billed.where(F.col("n_previous") > 0)
        .groupBy("group_id")
        .agg(
            F.min("id_cliente").alias("earlier_id"),
            F.bool_or(is_continuing()).alias("earlier_still_billed"),
        )
    )
    rejoined = lookup_join(
        billed.where(is_new()), materialize(previously_billed), ["group_id"]
    )
    return rejoined.select(
        "id_cliente",
        "earlier_id",
        "earlier_still_billed",
        "n_current",
        "amount_current",
    )


def similar_usage_clients(
    usage: DataFrame, previous: DataFrame, current: DataFrame, k: int = 5
) -> DataFrame:
    """Find each new client's exact ``k`` nearest neighbours among continuing clients, by usage profile."""
    billed = client_months(previous, current).where(F.col("n_current") > 0)
    profiles = materialize(
        usage_profiles(usage)
        .join(billed, "id_cliente")
        .select("id_cliente", *PROFILE, is_new().alias("is_new"))
    )
    is_new_client = F.col("is_new")
    return nearest_neighbours(
        profiles.where(is_new_client),
        profiles.where(~is_new_client),
        "id_cliente",
        PROFILE,
        k,
    )


def run_duplicate_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client records that are likely duplicates of the same person."""
    return duplicate_client_groups(Tables.in_folder(spark, data_dir).clients)


def run_rejoined_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new clients who were likely billed under another id in the previous month."""
    tables = Tables.in_folder(spark, data_dir)
    return rejoined_clients(
        duplicate_client_groups(tables.clients), tables.previous, tables.current
    )


def run_similar_usage_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new client, find the five continuing clients with the most similar usage."""
    tables = Tables.in_folder(spark, data_dir)
    return similar_usage_clients(tables.usage, tables.previous, tables.current)
