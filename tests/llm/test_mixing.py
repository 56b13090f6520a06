"""Tests that check mixing targets against exact fractions and verify the guarantees of pivotal rounding."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from linetally.llm.mixing import MixConfig, build_mix_report, mix_sources, named_weights
from tests.llm.support import documents, executed_plan, edge_case_documents, split_words
from tests.support import sort_rows, rows_of


def build_corpus():
    rng = random.Random(6)
    sources = ["hot"] * 8 + ["a", "B", "é", "😀", "￿", "", None, "zz", "zz", "zz"]
    rows = [
        (n, "w " * rng.randint(1, 400), "xx", rng.choice(sources)) for n in range(900)
    ]
    return (
        rows
        + [(*row, None, "odd") for row in edge_case_documents()]
        + [(5000, None, None, "nothing")]
    )


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_sources_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark, cluster_like
):
    rows, config = build_corpus(), MixConfig(fan_in=8)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    report = build_mix_report(documents(spark, rows), config).collect()
    assert sort_rows(row[:2] for row in report) == sort_rows(
        (row[0], len(split_words(row[1]))) for row in rows
    )

    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.taken == row.copies * row.size and row.copies <= 2
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
    for source, source_rows in by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
    assert rows_of(
        build_mix_report(documents(cluster_like, rows[::-1]).repartition(7), config)
    ) == sort_rows(report)


def test_sampling_probability_is_independent_of_document_length(spark):
    rows = [(n, "w " * (1, 30)[n % 2], None, "only") for n in range(8000)]
    report = build_mix_report(
        documents(spark, rows),
        MixConfig(named_weights({"only": 1}), share=0.3, fan_in=128),
    )
    assert rows_of(report.groupBy("size").avg("copies")) == [
        (size, pytest.approx(0.3, abs=0.03)) for size in (1, 30)
    ]


def test_mixed_row_counts_match_report(cluster_like):
    docs = documents(
        cluster_like, build_corpus() + [(7, "one row many times", None, "hot")] * 5000
    )
    config = MixConfig(named_weights({"hot": 9, None: 0}, others=1))
    mixed = mix_sources(docs, config)
    assert mixed.dtypes == docs.dtypes
    assert "hashpartitioning(cast(" not in executed_plan(mixed)
    reported_counts = (
        build_mix_report(docs, config)
        .where("copies > 0")
        .groupBy("doc_id", "source")
        .sum("copies")
    )
    actual_counts = rows_of(mixed.groupBy("doc_id", "source").count())
    assert actual_counts == rows_of(reported_counts)
    assert max(count for *_, count in actual_counts) > 5000 and all(
        source is not None for _, source, _ in actual_counts
    )


def test_empty_input(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
    assert build_mix_report(documents(spark, [(1, None)])).collect() == [
        (1, 0, 0, 0.0, 0, 0, None)
    ]
