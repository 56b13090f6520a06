"""Tests comparing each operator with a brute-force reference on data with hot keys, ties, duplicates and nulls."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.operators import ordered
from linetally.operators.clipping import sigma_clip
from linetally.operators.components import connected_components
from linetally.operators.daysets import day_block, day_gaps, day_mask, day_runs
from linetally.operators.heavy_hitters import heavy_hitters
from linetally.operators.joins import (
    flag_matches,
    join_many_to_many,
    lookup_join,
    prune_to_batch_keys,
)
from linetally.operators.markov import project_chain
from linetally.operators.near_matches import single_edit_edges
from linetally.operators.neighbours import nearest_neighbours
from linetally.operators.ranking import top_with_ties
from linetally.operators.skew import SALT, expand_ranges, salt_hot_keys, salted_sort
from linetally.operators.skyline import skyline
from linetally.operators.timelines import latest_change_day, threshold_date
from linetally.sources.inline import from_rows
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def pick():
    return random.Random(0)


@pytest.fixture
def copies(spark):
    """Return 9,000 rows in eight partitions: a third are duplicates of one row and a third have a null key."""
    row_id = F.col("id")
    return spark.range(0, 9000, 1, 8).select(
        F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id).alias("k")
    )


def partition_sizes(df):
    return [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    ]


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(cluster_like, copies, how):
    lookup = from_rows(
        cluster_like,
        [(0, "a"), (0, "b"), (4, "c"), (None, "d"), (5, "e")],
        "k bigint, v string",
    )
    assert rows_of(lookup_join(copies, lookup, ["k"], how)) == rows_of(
        copies.join(lookup, "k", how)
    )


def test_lookup_join_rejects_join_types_incompatible_with_salting(copies):
    with pytest.raises(ValueError, match="full"):
        lookup_join(copies, copies, ["k"], "full")


def test_salting_splits_and_replicates_only_hot_keys(cluster_like, copies):
    salted, lookup = salt_hot_keys(copies, cluster_like.range(9000).toDF("k"), ["k"])
    assert salted.groupBy("k", SALT).count().agg(F.max("count")).first()[0] < 1500
    assert rows_of(lookup.groupBy("k").count().where("count > 1").select("k")) == [(0,)]


def test_many_to_many_join_with_a_different_hot_key_on_each_side(cluster_like, pick):
    left = from_rows(
        cluster_like,
        [(pick.choice([1, 1, n % 9, None]), n) for n in range(200)],
        "k bigint, a bigint",
    )
    right = from_rows(
        cluster_like,
        [(pick.choice([2, 2, n % 9, None]), n) for n in range(200)],
        "k bigint, b bigint",
    )
    assert rows_of(join_many_to_many(left, right, ["k"])) == rows_of(
        left.join(right, "k")
    )


def test_large_table_is_pruned_only_when_batch_is_small(spark):
    large = spark.range(3_000_000)
    batch = from_rows(spark, [(7,), (7,), (-1,), (None,)], "id bigint")
    assert rows_of(prune_to_batch_keys(large, batch, ["id"])) == [(7,)]
    assert prune_to_batch_keys(large, large, ["id"]) is large


def test_flag_matches_does_not_duplicate_rows_or_match_nulls(spark):
    df = from_rows(spark, [(1,), (1,), (2,), (None,)], "k bigint")
    lookup = from_rows(spark, [(1,), (1,), (None,)], "k bigint")
    assert rows_of(flag_matches(df, lookup, ["k"], "found")) == [
        (None, False),
        (1, True),
        (1, True),
        (2, False),
    ]


def test_salted_sort_distributes_duplicates_across_partitions(cluster_like):
    duplicates = cluster_like.range(0, 8000, 1, 16).select((F.col("id") < 0).alias("k"))
    assert max(partition_sizes(salted_sort(duplicates, "k"))) <= 3000


def test_expand_ranges_across_chunks(spark):
    ranges = [("a", 0, 0), ("b", 3, 21), ("c", 4, 7), ("d", 7, 8)]
    df = from_rows(spark, ranges, "k string, first bigint, last bigint")
    expanded = expand_ranges(
        df, F.col("first"), F.col("last"), "at", ["k"], chunk=4
    ).select("k", "at")
    assert rows_of(expanded) == [
        (k, value) for k, first, last in ranges for value in range(first, last + 1)
    ]


@pytest.mark.parametrize("by", [["g"], []])
def test_range_partitioned_window_functions(cluster_like, pick, by):
    rows = [
        (
            pick.choice(["hot", "hot", None, f"g{t % 7}"]),
            t,
            pick.choice([None, -t, 5, t]),
        )
        for t in range(300)
    ]
    result = ordered.range_partition_groups(
        from_rows(cluster_like, rows, "g string, t bigint, v bigint"), by, ["t"]
    ).with_columns(
        number=ordered.group_row_number(),
        so_far=ordered.running_sum("v"),
        overall=ordered.group_sum("v"),
        least=ordered.running_min("v"),
        before=ordered.lag_value("t"),
        after=ordered.lead_value("t"),
    )
    expected = []
    for g, t, v in rows:
        group = [row for row in rows if not by or row[0] == g]
        values = [value for _, ts, value in group if ts <= t and value is not None]
        preceding = [ts for _, ts, _ in group if ts < t]
        following = [ts for _, ts, _ in group if ts > t]
        sums = len(preceding) + 1, sum(values), sum(value or 0 for *_, value in group)
        extremes = (
            min(values, default=None),
            max(preceding, default=None),
            min(following, default=None),
        )
        expected.append((g, t, v, *sums, *extremes))
    assert_same_rows(result.rows.collect(), expected)


def test_row_numbering_distributes_duplicates_across_partitions(cluster_like):
    duplicates = cluster_like.range(0, 8000, 1, 16).select((F.col("id") < 0).alias("k"))
    numbered = (
        ordered.range_partition_groups(duplicates, ["k"], ["k"])
        .with_columns(number=ordered.group_row_number())
        .rows
    )
    assignments = numbered.select("number", F.spark_partition_id()).collect()
    assert sorted(row_number for row_number, _ in assignments) == list(range(1, 8001))
    assert (
        max(Counter(partition_id for _, partition_id in assignments).values()) <= 3000
    )


def test_top_with_ties(cluster_like):
    rows = [
        ("a", 1, 5),
        ("a", 2, 5),
        ("a", 3, 4),
        (None, 4, -1),
        (None, 5, None),
        ("b", 6, None),
    ]
    result = top_with_ties(
        from_rows(cluster_like, rows, "g string, id bigint, v bigint"), ["g"], "v"
    )
    assert rows_of(result) == [(None, 4, -1), ("a", 1, 5), ("a", 2, 5)]


def test_day_runs_and_gaps_across_blocks(spark, pick):
    epoch = date(1970, 1, 1)
    days_by_group = {
        0: range(-70, 200),
        1: range(0, 63),
        2: range(1, 64),
        3: [63, 64],
        4: [-1, 1, 500],
    }
    days_by_group |= {
        group: pick.sample(range(-100, 100), 150) for group in range(5, 12)
    }
    rows = [
        (group, epoch + timedelta(day))
        for group, days in days_by_group.items()
        for day in [*days, *days]
    ]
    masks = (
        from_rows(spark, rows, "g int, day date")
        .groupBy("g", day_block("day"))
        .agg(day_mask("day").alias("mask"))
    )
    runs, gaps = [], []
    for group, days in days_by_group.items():
        starts, ends = (
            sorted(day for day in days if day + step not in days) for step in (-1, 1)
        )
        runs += [
            (group, epoch + timedelta(a), epoch + timedelta(b))
            for a, b in zip(starts, ends)
        ]
        gaps += [
            (group, epoch + timedelta(a + 1), epoch + timedelta(b - 1))
            for a, b in zip(ends, starts[1:])
        ]
    assert rows_of(day_runs(masks, ["g"], F.col("mask"))) == runs
    assert rows_of(day_gaps(masks, ["g"], F.col("mask"))) == gaps


def test_same_day_credit_does_not_reset_threshold_date(spark):
    first, second = date(2024, 8, 1), date(2024, 8, 2)
    rows = [
        ("peak", first, 10),
        ("peak", first, -9),
        ("later", first, -1),
        ("later", second, 11),
        ("never", first, 9),
    ]
    result = threshold_date(
        from_rows(spark, rows, "g string, day date, v bigint"), ["g"], "day", "v", 10
    )
    assert rows_of(result) == [
        ("later", second, 10),
        ("never", None, 9),
        ("peak", first, 1),
    ]


def test_latest_change_day(cluster_like):
    days = [date(2024, 8, day) for day in range(1, 6)]
    records = from_rows(
        cluster_like, [*((1, day) for day in days), (2, days[2])], "g int, day date"
    )
    changes = from_rows(
        cluster_like, [(1, days[1]), (1, days[3]), (3, days[0])], "g int, day date"
    )
    change_days = [
        row[2]
        for row in rows_of(latest_change_day(records, changes, ["g"], "day", "since"))
    ]
    assert change_days == [None, days[1], days[1], days[3], days[3], None]


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_connected_components_on_path_star_and_random_graphs(request, session, pick):
    spark = request.getfixturevalue(session)
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1100)]
    edges += [
        (pick.randrange(2000, 2200), pick.randrange(2000, 2200)) for _ in range(120)
    ]
    actual = defaultdict(set)
    for node, component in connected_components(
        from_rows(spark, edges, "a bigint, b bigint")
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == find_connected_components(edges)
    assert all(component in members for component, members in actual.items())


def test_single_edit_edges_yield_same_components_as_pairwise_comparison(spark, pick):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    texts = {
        (pick.randrange(40), "".join(pick.choices("aé😀", k=pick.randint(1, 5))))
        for _ in range(500)
    }
    texts |= {(99, "x" * 2000 + "y"), (99, "x" * 2000 + "z"), (99, "x" * 1999 + "ww")}
    rows = [(node, *text) for node, text in enumerate(sorted(texts))]
    pairs = [
        (a[0], b[0])
        for a, b in itertools.combinations(rows, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    ]
    edges = single_edit_edges(
        from_rows(spark, rows, "node bigint, block int, text string"),
        "node",
        "text",
        ["block"],
    )
    assert find_connected_components(edges.collect()) == find_connected_components(
        pairs
    )


@pytest.mark.parametrize("shape", ["independent", "all on the front", "copies"])
@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_skyline_with_small_blocks(request, session, shape):
    spark = request.getfixturevalue(session)
    points = np.random.default_rng(0).integers(-20, 20, (600, 4))
    if shape == "all on the front":
        points[:500, 3] = 30 - points[:500, :3].sum(axis=1)
    if shape == "copies":
        points[::3] = [19, 19, 0, 19]
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    expected = [
        row
        for row, p in zip(rows, points)
        if not ((points >= p).all(axis=1) & (points > p).any(axis=1)).any()
    ]
    df = from_rows(spark, rows, "id int, a bigint, b bigint, c bigint, d bigint")
    assert rows_of(skyline(df, ["a", "b", "c", "d"], block_rows=80)) == expected


@pytest.mark.parametrize("n_candidates", [0, 3, 5, 40, 6000])
def test_nearest_neighbours_are_exact(cluster_like, monkeypatch, n_candidates):
    monkeypatch.setattr("linetally.operators.neighbours._VISITS_AT_ONCE", 100)
    rng = np.random.default_rng(n_candidates)
    # Rounding creates distance ties; a third of the points are duplicates, and some queries are distant outliers.
    candidates, queries = (
        rng.normal(size=(n, 3)).round(1) for n in (n_candidates, 300)
    )
    candidates[::3], queries[::3] = 0, 0
    queries[1::10] += 50

    def make_points_df(points):
        rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
        return from_rows(cluster_like, rows, "id bigint, x double, y double, z double")

    expected = []
    for query_id, query in enumerate(queries):
        distances = np.sqrt(((candidates - query) ** 2).sum(axis=1))
        nearest = np.argsort(distances, kind="stable")[:5].tolist()
        expected += [
            (query_id, rank, match, float(distances[match]))
            for rank, match in enumerate(nearest, start=1)
        ]
    actual = nearest_neighbours(
        make_points_df(queries), make_points_df(candidates), "id", ["x", "y", "z"], 5
    )
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("cell_bits", [2, 12])
def test_sigma_clipping(spark, pick, cell_bits):
    groups = {
        1: [
            round(pick.lognormvariate(8, 1.2)) * pick.choice([1] * 9 + [-1])
            for _ in range(600)
        ],
        2: [0] * 9 + [10],
        3: [0] * 10 + [10],
        4: [2**63 - 1, -(2**63), *range(100)],
        None: [10**15 + n for n in range(50)] + [10**15 + 900],
    }
    expected = []
    for group, values in groups.items():
        retained, n_iter = values, 0
        while True:
            mean = Fraction(sum(retained), len(retained))
            variance = sum((value - mean) ** 2 for value in retained) / len(retained)
            inliers = [
                value for value in retained if (value - mean) ** 2 <= 9 * variance
            ]
            if inliers == retained:
                break
            retained, n_iter = inliers, n_iter + 1
        expected.append(
            (
                group,
                len(values),
                len(retained),
                n_iter,
                float(mean),
                math.sqrt(variance),
                max(retained),
            )
        )
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    assert_same_rows(
        sigma_clip(
            from_rows(spark, rows, "g int, v bigint"), "g", "v", 3, cell_bits
        ).collect(),
        expected,
    )


def test_heavy_hitters_stay_within_error_bounds_across_chunks(spark, pick):
    rows = [
        (pick.randrange(2), int(pick.paretovariate(0.4)) % 5000, pick.randint(1, 9))
        for _ in range(60_000)
    ]
    item_weights, totals = Counter(), Counter()
    for group, item, weight in rows:
        item_weights[group, item] += weight
        totals[group] += weight
    df = from_rows(spark, rows, "g int, item bigint, w bigint").repartition(30)
    actual = {
        (g, item): rest
        for g, item, *rest in heavy_hitters(
            df, "g", "item", "w", 0.01, 0.005, 500
        ).collect()
    }
    assert {
        key
        for key, item_weight in item_weights.items()
        if item_weight >= 0.01 * totals[key[0]]
    } <= actual.keys()
    for key, (estimate, total) in actual.items():
        assert total == totals[key[0]]
        assert (
            0.005 * total <= estimate <= item_weights[key] <= estimate + 0.005 * total
        )


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_markov_chain(request, session):
    spark = request.getfixturevalue(session)
    initial_distribution = from_rows(
        spark, [(1, 6), (1, 2), (9, 5)], "state bigint, mass bigint"
    )
    transition_rows = [(1, 1, 0.5), (1, 2, 0.25), (1, None, 0.25), (3, None, 1.0)]
    transitions = from_rows(
        spark, transition_rows, "state bigint, next_state bigint, share double"
    )
    masses = [[8.0, 0.0, 0.0, 5.0], [4.0, 2.0, 0.0, 5.0], [2.0, 3.0, 0.0, 5.0]]
    expected = [
        (step, state, mass)
        for step, row in enumerate(masses)
        for state, mass in zip([1, 2, 3, 9], row)
    ]
    assert rows_of(project_chain(initial_distribution, transitions, 2)) == expected
