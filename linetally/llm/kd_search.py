"""Exact top-k search by inner product, with one KD-tree per shard (Friedman, Bentley and Finkel, 1977).

Duplicate rows are collapsed into one point with a count. Points are hash-partitioned on both id and vector,
so repeated vectors do not cause skew. Each query first searches a single shard. The k-th best score from
that shard is then used as a threshold to prune nodes in all other shards. Scores are exact 64-bit integers.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.arrays import expand_run_indices
from linetally.llm.corpus import read_table
from linetally.operators.ranking import top_per_group
from linetally.operators.skew import repeat_rows
from linetally.operators.tasks import register_pickle_by_value
from linetally.sources.scratch import materialize

register_pickle_by_value(__name__)

# Inner products cannot overflow int64 while squared norms stay below this limit.
_MAX_SQUARED_NORM = 9.2e18
# Relative tolerance added to the upper bounds to cover floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-11
_WORST_CANDIDATE = (-math.inf, -math.inf)
# Shard search output: the query's surrogate key, id and duplicate count, then the matched vector's id and score.
_MATCH_COLUMNS = ["query", "query_id", "copies", "vec_id", "score"]


@dataclass(frozen=True)
class VectorIndex:
    """A materialized index with one row of KD-tree arrays per non-empty ``shard``."""

    trees: DataFrame
    n_shards: int


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))

    return F.transform(embedding, quantize_component)


def build_index(
    vectors: DataFrame, shard_rows: int = 32_768, leaf_rows: int = 256
) -> VectorIndex:
    """Index integer ``(vec_id, vector)`` rows in shards of up to roughly ``shard_rows`` rows.

    Rows with a null id, vector or component are skipped, and duplicate rows are counted individually.
    Shorter vectors are zero-padded. Components large enough to overflow a score raise an error.
    """
    n_shards = max(
        vectors.sparkSession.sparkContext.defaultParallelism,
        math.ceil(vectors.count() / shard_rows),
    )

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        copies = shard["copies"].to_numpy()
        tree = _KdTree.over(ids, copies, _as_matrix(shard["vector"]), leaf_rows)
        return pa.table(
            {
                "shard": shard["shard"][:1],
                **{name: [array.ravel()] for name, array in vars(tree).items()},
            }
        )

    schema = ", ".join(
        ["shard bigint", *[f"{field.name} array<bigint>" for field in fields(_KdTree)]]
    )
    sharded = _deduplicate_valid_vectors(vectors).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_shards))
    )
    return VectorIndex(
        materialize(sharded.groupBy("shard").applyInArrow(build_shard_tree, schema)),
        n_shards,
    )


def top_inner_products(
    index: VectorIndex, queries: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Queries are ``(vec_id, vector)`` rows handled as in :func:`build_index`, so duplicate queries each get
    results. Ties are broken by the smaller ``vec_id``, and vectors with the query's own id are excluded.
    Each task holds one tree and one block of about ``block_rows`` queries. Other columns are ignored. The
    result is empty if there are no queries or no vectors.
    """
    unique_queries = materialize(
        _deduplicate_valid_vectors(queries).withColumn(
            "query", F.monotonically_increasing_id()
        )
    )
    n_blocks = math.ceil((unique_queries.count() + 1) / block_rows)
    sharded_queries = unique_queries.withColumn(
        "home", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(index.n_shards))
    )

    null_threshold = F.lit(None).cast("struct<score: bigint, preference: bigint>")
    initial_probes = sharded_queries.withColumns(
        {"shard": F.col("home"), "bar": null_threshold}
    )
    initial_matches = materialize(
        _search_shards(index, initial_probes, k, math.ceil(n_blocks / index.n_shards))
    )
    worst_match = F.min(F.struct("score", F.bitwise_not("vec_id").alias("preference")))
    thresholds = initial_matches.groupBy("query").agg(
        F.when(F.count("*") == k, worst_match).alias("bar")
    )

    all_shards = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(index.n_shards - 1))
    )
    remaining_probes = (
        sharded_queries.join(thresholds, "query", "left")
        .withColumn("shard", all_shards)
        .where(F.col("shard") != F.col("home"))
    )
    matches = initial_matches.unionByName(
        _search_shards(index, remaining_probes, k, n_blocks)
    )
    ranked = top_per_group(matches, ["query"], [F.desc("score"), "vec_id"], k, "rank")
    return repeat_rows(
        ranked.select("query_id", "rank", "vec_id", "score", "copies"), "copies"
    )


def run_inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner products for every fiftieth embedding, with components scaled by 256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(
        build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def _deduplicate_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    typed_columns = [
        F.col("vec_id").cast("bigint"),
        F.col("vector").cast("array<bigint>"),
    ]
    return (
        vectors.where(is_valid)
        .select(*typed_columns)
        .groupBy("vec_id", "vector")
        .agg(F.count("*").alias("copies"))
    )


def _search_shards(
    index: VectorIndex, probes: DataFrame, k: int, n_blocks: int
) -> DataFrame:
    """For each (query, shard) probe, return the shard's top ``k`` vectors above the ``bar`` threshold."""

    def search_block(tree_row: pa.Table, block: pa.Table) -> pa.Table:
        matches = []
        if len(tree_row) and len(block):
            tree = _KdTree.from_row(tree_row)
            vectors = _as_matrix(block["vector"], tree.points.shape[1])
            for probe, vector in zip(
                block.select(["query", "vec_id", "copies", "bar"]).to_pylist(), vectors
            ):
                *query_fields, threshold = probe.values()
                top_k = tree.search(
                    vector,
                    probe["vec_id"],
                    k,
                    tuple(threshold.values()) if threshold else _WORST_CANDIDATE,
                )
                matches += [
                    (*query_fields, ~inverted_id, score) for score, inverted_id in top_k
                ]
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, len(_MATCH_COLUMNS)).T),
            _MATCH_COLUMNS,
        )

    all_blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1)))
    trees = index.trees.withColumn("block", all_blocks).groupBy("shard", "block")
    blocks = probes.withColumn(
        "block", F.pmod(F.xxhash64("query"), F.lit(n_blocks))
    ).groupBy("shard", "block")
    return trees.cogroup(blocks).applyInArrow(
        search_block, ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    )


@dataclass(frozen=True)
class _KdTree:
    """An array-backed complete binary tree in which node n has children 2n + 1 and 2n + 2.

    Leaf i holds ``points[cuts[i]:cuts[i + 1]]``. Each node stores the tight bounding box, maximum
    squared norm and minimum id of its points.
    """

    ids: np.ndarray
    copies: np.ndarray
    points: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    max_norm: np.ndarray
    min_id: np.ndarray

    @classmethod
    def over(
        cls, ids: np.ndarray, copies: np.ndarray, points: np.ndarray, leaf_rows: int
    ) -> _KdTree:
        """Build a tree by median splits on the widest dimension until no leaf exceeds ``leaf_rows`` points."""
        n_leaves = 1 << ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()
        members = [np.arange(len(ids))]
        for node in range(n_leaves - 1):
            node_points = points[members[node]]
            middle = len(node_points) // 2
            order = np.argpartition(
                node_points[:, np.ptp(node_points, axis=0).argmax()], middle
            )
            members += np.split(members[node][order], [middle])
        leaves = members[n_leaves - 1 :]
        order = np.concatenate(leaves)
        squared_norms = (points * points).sum(axis=1)
        node_stats = [
            (
                points[m].min(axis=0),
                points[m].max(axis=0),
                squared_norms[m].max(),
                ids[m].min(),
            )
            for m in members
        ]
        leaf_offsets = np.cumsum([0, *map(len, leaves)])
        return cls(
            ids[order],
            copies[order],
            points[order],
            leaf_offsets,
            *map(np.array, zip(*node_stats)),
        )

    @classmethod
    def from_row(cls, tree_row: pa.Table) -> _KdTree:
        arrays = {
            field.name: tree_row[field.name][0].values.to_numpy()
            for field in fields(cls)
        }
        n_dims = len(arrays["points"]) // len(arrays["ids"])
        return cls(
            **arrays
            | {
                name: arrays[name].reshape(-1, n_dims)
                for name in ("points", "low", "high")
            }
        )

    def upper_bounds(self, query: np.ndarray) -> np.ndarray:
        """Return each node's score upper bound: the tighter of its box-corner and distance bounds.

        The distance bound follows from 2 q.x = |q|^2 + |x|^2 - |q - x|^2.
        """
        query = query.astype(float)
        corner_bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(
            query, 0
        )
        deltas = query - np.clip(query, self.low, self.high)
        squared_norm_sums = query @ query + self.max_norm
        return np.floor(
            np.minimum(
                corner_bounds,
                (squared_norm_sums - np.einsum("ij,ij->i", deltas, deltas)) / 2,
            )
            + _ROUNDING_TOLERANCE * squared_norm_sums
        )

    def search(
        self, query: np.ndarray, query_id: int, k: int, threshold: tuple
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` ``(score, ~id)`` pairs above ``threshold`` using best-first search."""
        bounds = self.upper_bounds(query).tolist()
        first_leaf = len(self.cuts) - 2
        min_id = self.min_id.tolist()
        leaf_offsets = self.cuts.tolist()
        top_k, frontier = [], [(-bounds[0], min_id[0], 0)]
        while frontier:
            node = heapq.heappop(frontier)[2]
            if (bounds[node], ~min_id[node]) <= threshold:
                break
            if node < first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(frontier, (-bounds[child], min_id[child], child))
                continue
            leaf = slice(
                leaf_offsets[node - first_leaf], leaf_offsets[node - first_leaf + 1]
            )
            scores = self.points[leaf] @ query
            if scores.max() >= threshold[0]:
                candidates = np.flatnonzero(
                    (scores >= threshold[0]) & (self.ids[leaf] != query_id)
                )
                candidates = np.repeat(
                    candidates, np.minimum(self.copies[leaf][candidates], k)
                )
                pairs = zip(
                    scores[candidates].tolist(), (~self.ids[leaf][candidates]).tolist()
                )
                top_k = sorted(
                    [*top_k, *(pair for pair in pairs if pair > threshold)],
                    reverse=True,
                )[:k]
                threshold = top_k[-1] if len(top_k) == k else threshold
        return top_k


def _as_matrix(vectors: pa.ChunkedArray, n_dims: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``n_dims``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), n_dims or 1)), np.int64)
    matrix[expand_run_indices(lengths)] = pc.list_flatten(vectors).to_numpy()
    if np.square(matrix, dtype=float).sum(axis=1).max() >= _MAX_SQUARED_NORM:
        raise OverflowError(
            "the vectors are too long for exact 64-bit inner products; scale them down"
        )
    return matrix[:, :n_dims]
