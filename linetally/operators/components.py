"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Labels are always materialized before a join. Both join inputs are then plain shuffles, so adaptive
query execution (AQE) can split the skewed partition of a high-degree node or a giant component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.sources.scratch import materialize, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every non-null node in the edges ``(a, b)``.

    A component is identified by one of its nodes. Each iteration labels every node with the
    lowest-hash node among itself and its neighbours. Rehashing shrinks any graph by a constant factor
    per iteration, so a chain of n nodes takes about log n iterations, compared with n for minimum-id
    label propagation.
    """
    with scratch_scope(edges.sparkSession) as persist_result:
        edges = materialize(edges.select("a", "b"))
        levels: list[DataFrame] = []
        while not levels or not edges.isEmpty():
            levels.append(materialize(_choose_leaders(edges, seed=len(levels))))
            edges = materialize(contract_edges(edges, levels[-1]))

        components = levels.pop()
        while levels:
            components = relabel(levels.pop(), components)
            if levels:
                components = materialize(components)
        return persist_result(components)


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Map edge endpoints through ``labels`` ``(node, component)``, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = edges.join(labels.toDF(endpoint, f"label_{endpoint}"), endpoint, "left")
    endpoints = [F.coalesce(f"label_{endpoint}", endpoint) for endpoint in ("a", "b")]
    contracted = edges.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    )
    return contracted.where(F.col("a") != F.col("b")).distinct()


def relabel(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap the components in ``labels`` ``(node, component)`` through ``merges``, which has the same schema."""
    joined = labels.join(merges.toDF("component", "merged"), "component", "left")
    return joined.select("node", F.coalesce("merged", "component").alias("component"))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("favourite")
        )
        .groupBy("node")
        .agg(F.min_by("favourite", hash_node("favourite")).alias("component"))
    )
