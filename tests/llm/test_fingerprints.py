"""Tests that check fingerprints and their diffs against Python set operations."""

import random

import pytest
from pyspark.sql import functions as F

from linetally.llm.fingerprints import (
    DEFAULT_WIDTH,
    reconcile_digests,
    fingerprint,
    diff_fingerprints,
    paragraph_digests,
)
from linetally.sources.inline import from_rows
from tests.llm.support import EDGE_CASE_TEXTS, executed_plan


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def distinct_paragraphs(text):
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def make_digest_pairs(spark, pairs):
    versions = from_rows(spark, pairs, "old_text string, new_text string").repartition(
        2
    )
    return versions.withColumns(
        {"old": paragraph_digests("old_text"), "new": paragraph_digests("new_text")}
    )


def test_reconciliation_recovers_exact_paragraph_diff(spark):
    rng = random.Random(5)
    pairs = [
        [lines(rng.choices(range(size), k=rng.randrange(size))) for _ in "ab"]
        for size in range(1, 120)
    ]
    pairs += [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
    ]
    pairs += [(lines(range(9000)), lines(range(3000, 12000)))]
    result = make_digest_pairs(spark, pairs).withColumn(
        "found", reconcile_digests("old", "new")
    )
    rows = result.collect()
    for old_text, new_text, old, new, diff in rows:
        a = distinct_paragraphs(old_text)
        b = distinct_paragraphs(new_text)
        assert diff.recovered
        assert (diff.removed, diff.added) == (
            sorted({*old} - {*new}),
            sorted({*new} - {*old}),
        )
        assert diff.likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
    assert {DEFAULT_WIDTH, 4 * DEFAULT_WIDTH, 1024 * DEFAULT_WIDTH} <= {
        row.found.width for row in rows
    }
    assert "Python" not in executed_plan(result)


def test_stored_fingerprints_recover_small_diffs_and_flag_large_diffs_as_unrecovered(
    spark,
):
    pairs = [
        (lines(range(5000)), lines(range(1, 5002))),
        (lines(range(500)), lines(range(500, 900))),
        (None, ""),
    ]
    stored = make_digest_pairs(spark, pairs).select(
        "old", "new", fingerprint("old").alias("a"), fingerprint("new").alias("b")
    )
    stored = spark.createDataFrame(stored.toArrow())
    small, large, empty = (
        stored.withColumn("found", diff_fingerprints("a", "b"))
        .orderBy(-F.size("old"))
        .collect()
    )
    assert len(small.a) < 1000
    assert small.found == (
        True,
        DEFAULT_WIDTH,
        small.old[:1],
        sorted(small.new[-2:]),
        pytest.approx(4999 / 5002),
    )
    assert (large.found.recovered, large.found.likeness) == (False, None)
    assert empty.a == empty.b and empty.found.likeness == 1


def test_fingerprints_match_iff_paragraph_sets_match(spark):
    pairs = {
        ("a\nb", "a\nb"): True,
        ("a\r\n\n b\na", "b\na"): True,
        ("a\nb", "a b"): False,
        ("a", "A"): False,
    }
    width_mismatch_diff = diff_fingerprints(
        fingerprint("old"), fingerprint("new", 2 * DEFAULT_WIDTH)
    )
    result = make_digest_pairs(spark, pairs).select(
        "old_text",
        "new_text",
        fingerprint("old") == fingerprint("new"),
        width_mismatch_diff,
    )
    assert {row[:2]: row[2:] for row in result.collect()} == {
        pair: (equal, None) for pair, equal in pairs.items()
    }
    assert (
        make_digest_pairs(spark, []).select(reconcile_digests("old", "new")).isEmpty()
    )
