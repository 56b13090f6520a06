"""An exact k-nearest-neighbour join for low-dimensional points."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.ranking import top_per_group
from linetally.operators.skew import SALT, salt_hot_keys
from linetally.operators.tasks import (
    as_matrix,
    broadcast_object,
    register_pickle_by_value,
)
from linetally.session import shuffle_partitions
from linetally.sources.inline import from_rows
from linetally.sources.scratch import materialize

register_pickle_by_value(__name__)

REGION_ROWS = 100_000
MAX_REGIONS = 2**16
# A larger probe sample tightens each query's search radius. The cap bounds how much is collected and broadcast.
PROBE_ONE_IN = 32
MAX_PROBE_POINTS = 2**21
_LEAF_POINTS = 8
# Queries are processed in batches of about this many (query, cell) pairs to bound memory usage.
_VISITS_AT_ONCE = 20_000
_NEIGHBOUR_SCHEMA = "key bigint, neighbour_id bigint, distance double"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    key: str,
    coordinates: Sequence[str],
    k: int,
) -> DataFrame:
    """Return ``(key, place, neighbour_id, distance)`` for each query's ``k`` nearest candidates.

    ``key`` must be a unique bigint column. Ties are broken by the lower key.

    A sample of the candidates (the probe) partitions the space into regions with equal point counts.
    The distance to a query's k-th nearest probe point bounds its search radius, so the query is routed
    only to regions within that radius. Each region is searched in its own task and Spark merges the
    results. The probe affects only the partitioning, not the result.
    """
    spark = queries.sparkSession
    point_cols = [F.col(key).alias("key"), *coordinates]
    n_candidates = candidates.count()
    if n_candidates == 0:
        return _select_k_nearest(from_rows(spark, [], _NEIGHBOUR_SCHEMA), key, k)
    search = _build_regional_search(candidates, n_candidates, coordinates, k)
    schema = ", ".join(
        ["key bigint", *[f"{name} double" for name in coordinates], "region bigint"]
    )
    # Among candidates with identical coordinates, only the k with the lowest keys can appear in the result.
    assigned = (
        top_per_group(candidates, coordinates, [key], k)
        .select(*point_cols)
        .mapInArrow(search.settle, schema)
    )
    routed = materialize(
        queries.select(*point_cols).mapInArrow(search.route, f"{schema}, reach double")
    )
    routed, assigned = salt_hot_keys(routed, assigned, ["region"])
    by_region = routed.groupBy("region", SALT).cogroup(assigned.groupBy("region", SALT))
    return _select_k_nearest(
        by_region.applyInArrow(
            lambda left, right: search.visit(left, right), _NEIGHBOUR_SCHEMA
        ),
        key,
        k,
    )


def _build_regional_search(
    candidates: DataFrame, n_candidates: int, coordinates: Sequence[str], k: int
) -> _RegionalSearch:
    spark = candidates.sparkSession
    n_regions = min(
        MAX_REGIONS,
        max(shuffle_partitions(spark), math.ceil(n_candidates / REGION_ROWS)),
    )
    sample_size = min(
        MAX_PROBE_POINTS, max(128 * n_regions, n_candidates // PROBE_ONE_IN)
    )
    sample = (
        candidates.select(*coordinates)
        .sample(min(1.0, sample_size / n_candidates), seed=0)
        .toArrow()
    )
    # Deduplicate the points, or every query near a repeated point would be compared with all its copies.
    probe = _KdTree(np.unique(as_matrix(sample, coordinates), axis=0), k)
    depth = min(probe.depth, math.ceil(math.log2(n_regions)))
    return _RegionalSearch(broadcast_object(spark, probe), depth, coordinates, k)


def _select_k_nearest(neighbours: DataFrame, key: str, k: int) -> DataFrame:
    ranked = top_per_group(neighbours, ["key"], ["distance", "neighbour_id"], k)
    return ranked.select(F.col("key").alias(key), "place", "neighbour_id", "distance")


class _RegionalSearch:
    """The three executor-side search steps. Regions are the cells of the probe's k-d tree at ``depth``."""

    def __init__(
        self,
        probe: Callable[[], _KdTree],
        depth: int,
        coordinates: Sequence[str],
        k: int,
    ):
        self._probe = probe
        self._depth = depth
        self._coordinates = coordinates
        self._k = k

    def settle(self, candidates: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each candidate's ``region``."""
        probe = self._probe()
        for batch in candidates:
            region = probe.cell_of(as_matrix(batch, self._coordinates), self._depth)
            yield batch.append_column("region", pa.array(region))

    def route(self, queries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each query to every ``region`` within its search radius, which is added as ``reach``."""
        probe = self._probe()
        for batch in queries:
            points = as_matrix(batch, self._coordinates)
            radius = probe.kth_distance(points)
            for query_idx, region in probe.cells_within(points, radius, self._depth):
                routed = batch.take(query_idx).append_column("region", pa.array(region))
                yield routed.append_column("reach", pa.array(radius[query_idx]))

    def visit(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Find each query's nearest neighbours among one region's candidates."""
        schema = pa.schema(
            {"key": pa.int64(), "neighbour_id": pa.int64(), "distance": pa.float64()}
        )
        results = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_by("key")
            tree = _KdTree(as_matrix(candidates, self._coordinates), self._k)
            keys = candidates["key"].to_numpy()
            for batch in queries.to_batches(_VISITS_AT_ONCE):
                points = as_matrix(batch, self._coordinates)
                radius = batch["reach"].to_numpy()
                for query_idx, point_idx, distance in tree.nearest(points, radius):
                    results.append(
                        pa.record_batch(
                            [batch["key"].take(query_idx), keys[point_idx], distance],
                            schema=schema,
                        )
                    )
        return pa.Table.from_batches(results, schema)


class _KdTree:
    """A balanced, array-backed k-d tree with vectorized search. Node n has children 2n and 2n + 1."""

    def __init__(self, points: np.ndarray, k: int):
        n = len(points)
        self.k = k
        self.depth = max(0, (n // max(k, _LEAF_POINTS)).bit_length() - 1)
        self.axes, self.cuts = np.zeros(2**self.depth, dtype=np.int64), np.zeros(
            2**self.depth
        )
        order = np.arange(n)
        for width in 2 ** np.arange(self.depth):
            bounds = np.arange(2 * width + 1) * n // (2 * width)
            starts, midpoints = bounds[:-1:2], bounds[1::2]
            node = np.repeat(np.arange(width), np.diff(bounds[::2]))
            ordered = points[order]
            split_axes = (
                np.maximum.reduceat(ordered, starts)
                - np.minimum.reduceat(ordered, starts)
            ).argmax(axis=1)
            order = order[np.lexsort((ordered[np.arange(n), split_axes[node]], node))]
            self.axes[width : 2 * width] = split_axes
            self.cuts[width : 2 * width] = points[order[midpoints - 1], split_axes]
        # Leaves differ in size by at most one; pad the smaller ones with a NaN sentinel point.
        bounds = np.arange(2**self.depth + 1) * n // 2**self.depth
        slots = bounds[:-1, None] + np.arange(np.diff(bounds).max())
        self.leaves = np.where(
            slots < bounds[1:, None], order[np.minimum(slots, n - 1)], n
        )
        self.points = np.vstack([points, np.full(points.shape[1], np.nan)])

    def cell_of(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return the index of the cell at ``depth`` that contains each query."""
        node = np.ones(len(queries), dtype=np.int64)
        for _ in range(depth):
            node = 2 * node + (
                queries[np.arange(len(queries)), self.axes[node]] > self.cuts[node]
            )
        return node - 2**depth

    def cells_within(
        self, queries: np.ndarray, radius: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query, cell) indices for all cells at ``depth`` within each query's radius."""
        initial = (
            np.arange(len(queries)),
            np.ones(len(queries), dtype=np.int64),
            np.zeros_like(queries),
        )
        stack = [initial] if len(queries) else []
        while stack:
            query_idx, node, offsets = stack.pop()
            if len(query_idx) > _VISITS_AT_ONCE and query_idx.min() < query_idx.max():
                lower_half = query_idx <= (query_idx.min() + query_idx.max()) // 2
                stack += [
                    (query_idx[mask], node[mask], offsets[mask])
                    for mask in (~lower_half, lower_half)
                ]
            elif node[0] >= 2**depth:
                yield query_idx, node - 2**depth
            else:
                split_offset = queries[query_idx, self.axes[node]] - self.cuts[node]
                far_offsets = offsets.copy()
                far_offsets[np.arange(len(node)), self.axes[node]] = split_offset
                crosses = _euclidean_norm(far_offsets) <= radius[query_idx]
                near = 2 * node + (split_offset > 0)
                children = zip(
                    (query_idx, near, offsets),
                    (query_idx[crosses], near[crosses] ^ 1, far_offsets[crosses]),
                )
                stack.append(tuple(map(np.concatenate, children)))

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray | float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query index, point index, distance) for each query's k nearest points within its radius.

        Ties are broken by the lower point index.
        """
        leaf_distances = self._distances(queries, self.cell_of(queries, self.depth))
        padded = np.pad(leaf_distances, ((0, 0), (0, self.k)), constant_values=np.inf)
        radius = np.minimum(radius, np.sort(padded, axis=1)[:, self.k - 1])
        for leaf_query_idx, leaf in self.cells_within(queries, radius, self.depth):
            distances = self._distances(queries[leaf_query_idx], leaf)
            row, slot = np.nonzero(distances <= radius[leaf_query_idx, None])
            query_idx = leaf_query_idx[row]
            point_idx = self.leaves[leaf[row], slot]
            distance = distances[row, slot]
            order = np.lexsort((point_idx, distance, query_idx))
            top_k = order[
                np.arange(len(order))
                - np.searchsorted(query_idx[order], query_idx[order])
                < self.k
            ]
            yield query_idx[top_k], point_idx[top_k], distance[top_k]

    def kth_distance(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's distance to its k-th nearest point, or infinity if there are fewer than k points."""
        kth_distances = np.full(len(queries), np.inf)
        if len(self.points) > self.k:
            for query_idx, _, distance in self.nearest(queries, np.inf):
                kth_distances[query_idx[:: self.k]] = distance[self.k - 1 :: self.k]
        return kth_distances

    def _distances(self, queries: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        return _euclidean_norm(self.points[self.leaves[leaf]] - queries[:, None])


def _euclidean_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(vectors[..., axis] ** 2 for axis in range(vectors.shape[-1])))
