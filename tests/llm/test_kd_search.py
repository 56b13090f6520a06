"""Tests that check KD-tree search against brute-force scoring of all pairs."""

import math
import random

import pytest
from pyspark.errors import PythonException

from linetally.llm.kd_search import (
    build_index,
    quantize,
    run_inner_product_neighbours,
    top_inner_products,
)
from linetally.sources.inline import from_rows
from tests.llm.support import with_colliding_columns
from tests.support import get_dataset_path, rows_of


def brute_force_neighbours(rows, every, k):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if None not in (vec_id, vector, *(vector or ()))
    ]
    neighbours = []
    for query_id, query in (row for row in valid_rows if row[0] % every == 0):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sorted(neighbours)


def search(spark, rows, every, k):
    vectors = with_colliding_columns(
        from_rows(spark, rows, "vec_id bigint, vector array<bigint>")
    )
    index = build_index(vectors, shard_rows=300, leaf_rows=4)
    return rows_of(
        top_inner_products(
            index, vectors.where(f"vec_id % {every} = 0"), k, block_rows=16
        )
    )


@pytest.mark.parametrize("dimensions, spread", [(2, 3), (3, 17 * 10**8), (20, 200)])
def test_matches_brute_force_with_ties_duplicates_and_edge_cases(
    cluster_like, dimensions, spread
):
    rng = random.Random(dimensions)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(dimensions)])
        for vec_id in range(-300, 400)
    ]
    rows += (
        [(vec_id, rows[0][1]) for vec_id in range(400, 750)]
        + rows[:30]
        + rows[40:42] * 200
    )
    rows += [
        (800, None),
        (810, [1, None]),
        (820, []),
        (830, [5]),
        (830, [-5]),
        (840, [1] * 30),
        (None, [9, 9]),
    ]
    rows += [(-(2**63), rows[0][1]), (2**63 - 1, [spread] * dimensions)]
    assert search(cluster_like, rows, every=10, k=5) == brute_force_neighbours(
        rows, every=10, k=5
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1])], [(1, [1]), (2, [2])], [(0, [1, 2]), (1, [-3, 0]), (2, [0, 0])]],
)
def test_fewer_than_k_rows(spark, rows):
    assert search(spark, rows, every=10, k=5) == brute_force_neighbours(
        rows, every=10, k=5
    )


def test_matches_brute_force_on_sample_embeddings(spark):
    data_dir = get_dataset_path("sf0.01")
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    rows = [
        (row.vec_id, [math.floor(256 * x) for x in row.embedding]) for row in embeddings
    ]
    assert rows_of(
        run_inner_product_neighbours(spark, data_dir)
    ) == brute_force_neighbours(rows, every=50, k=5)


def test_quantize_maps_non_finite_components_to_null(spark):
    embeddings = from_rows(
        spark,
        [([-0.001, 0.5, math.nan, math.inf, -math.inf, None],)],
        "embedding array<float>",
    )
    assert embeddings.select(quantize("embedding", 256)).first()[0] == [
        -1,
        128,
        None,
        None,
        None,
        None,
    ]


def test_score_overflow_raises(spark):
    with pytest.raises(PythonException, match="too long"):
        search(spark, [(0, [2**40]), (1, [2**40])], every=1, k=1)
