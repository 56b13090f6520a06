"""Tests that check DartMinHash match rates against exact similarity, and duplicate classes against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from linetally.llm import near_duplicates
from linetally.llm.darts import hash_weighted_shingles, compute_minhash_signatures
from linetally.llm.near_duplicates import drop_near_duplicates, find_duplicate_classes
from tests.llm.support import (
    brute_force_duplicate_classes,
    documents,
    edge_case_documents,
    random_text,
    shingles,
    similarity,
)
from tests.support import rows_of


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def generate_near_duplicate_texts(rng):
    """Generate borderline near-duplicates, a sliding-window chain, shared-prefix texts and varying repeats of a phrase."""
    base = random_text(rng, 150)
    passage = random_text(rng, 100)
    words = random_text(rng, 400).split()
    texts = [
        base,
        base,
        base.upper(),
        *[apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(60)],
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[::3]]
    texts += [" ".join(words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [f"{passage} {random_text(rng, rng.randint(6, 40))}" for _ in range(90)]
    texts += [" ".join(words[:10] * repeats) for repeats in (2, 10, 11, 40)]
    return texts + [random_text(rng, rng.randint(1, 50)) for _ in range(30)]


@pytest.mark.parametrize("n_words, repeats", [(6, 1), (40, 3), (3000, 1)])
def test_signature_match_rate_estimates_weighted_jaccard(n_words, repeats):
    rng, z_scores = random.Random(7), []
    for _ in range(60):
        shared = random_text(rng, n_words)
        pair = [
            f"{shared} {random_text(rng, n_words // 4)}",
            " ".join([shared] * repeats),
        ]
        a, b = compute_minhash_signatures(
            *hash_weighted_shingles(pa.array(pair), 5), 192
        )
        jaccard = similarity(*map(shingles, pair))
        z_scores.append(
            ((a == b).mean() - jaccard) / np.sqrt(jaccard * (1 - jaccard) / 192)
        )
        assert (
            compute_minhash_signatures(
                *hash_weighted_shingles(pa.array(pair[1:]), 5), 192
            )
            == b
        ).all()
    assert abs(np.mean(z_scores)) < 0.5 and 0.7 < np.std(z_scores) < 1.3


def test_duplicate_classes_match_brute_force(cluster_like):
    rng = random.Random(8)
    texts = generate_near_duplicate_texts(rng)
    rows = [
        *zip(rng.sample(range(-200, 800), len(texts)), texts),
        *edge_case_documents(),
    ]
    assert rows_of(
        find_duplicate_classes(documents(cluster_like, rows))
    ) == brute_force_duplicate_classes(rows)


def test_keeps_one_row_per_class_without_quadratic_comparisons(spark, monkeypatch):
    rng = random.Random(9)
    pair_counts = []
    original_confirm = near_duplicates._confirmed

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    base = random_text(rng, 200)
    passage = random_text(rng, 100)
    duplicate_rows = [(n, apply_random_edits(rng, base, n % 3)) for n in range(1000)]
    shared_prefix_rows = [
        (n, f"{passage} {random_text(rng, rng.randint(15, 30))}")
        for n in range(1000, 2000)
    ]
    docs = documents(
        spark,
        [
            *duplicate_rows,
            *shared_prefix_rows,
            shared_prefix_rows[0],
            (3000, None),
            (3001, ""),
            (None, base),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert rows_of(deduplicated.select("doc_id", "text")) == [
        duplicate_rows[0],
        *shared_prefix_rows,
        (3000, None),
    ]
    assert sum(pair_counts) < 20_000


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
