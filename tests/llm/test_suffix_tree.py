"""Compare the suffix tree with a dict-based reference implementation and check its quality on held-out texts."""

import math
import random
import time
from collections import Counter, defaultdict
from contextlib import suppress
from functools import cache
from pathlib import Path

import pytest

from linetally.llm.corpus import in_fold, read_table
from linetally.llm.suffix_tree import (
    ADD_ONE_SCORES_SQL,
    TreeSettings,
    fit_suffix_tree,
    run_suffix_tree_scores,
    score_texts,
)
from linetally.sources.scratch import materialize
from tests.llm.support import (
    documents,
    fail_first_task_attempt,
    query_duckdb,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, get_dataset_path


def tokens(text):
    return (*split_words((text or "").encode().lower().decode()), None)


def build_reference_tree(texts, settings):
    """Return a function that computes P(token | context), and the list of retained contexts."""
    ngram_counts = Counter(
        sequence[start : start + length]
        for sequence in map(tokens, texts)
        for length in range(1, settings.depth + 2)
        for start in range(len(sequence) - length + 1)
    )
    unigram_counts = [count for ngram, count in ngram_counts.items() if len(ngram) == 1]
    successors_by_context = defaultdict(dict)
    for ngram, count in ngram_counts.items():
        if len(ngram) > 1 and count >= settings.min_count:
            successors_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def get_residual_mass(context):
        successors = successors_by_context[context]
        return ngram_counts[context] - sum(successors.values()), 1 - sum(
            probability(context[1:], t) for t in successors
        )

    @cache
    def is_retained(context):
        cells = [
            (count, probability(context[1:], token))
            for token, count in successors_by_context[context].items()
        ]
        divergence = sum(
            n * math.log(n / ngram_counts[context] / p)
            for n, p in [*cells, get_residual_mass(context)]
            if n
        )
        return divergence > settings.penalty * math.log(sum(unigram_counts)) * len(
            cells
        )

    @cache
    def probability(context, token):
        if not context:
            return (ngram_counts[(token,)] + 1) / (
                sum(unigram_counts) + len(unigram_counts) + 1
            )
        backoff_prob = probability(context[1:], token)
        if context not in successors_by_context or not is_retained(context):
            return backoff_prob
        residual_count, residual_backoff_prob = get_residual_mass(context)
        effective_count = successors_by_context[context].get(
            token, residual_count * backoff_prob / residual_backoff_prob
        )
        return (effective_count + settings.prior * backoff_prob) / (
            ngram_counts[context] + settings.prior
        )

    return probability, [
        context for context in successors_by_context if is_retained(context)
    ]


def generate_markov_texts(rng, n_texts):
    """Yield random texts in which the two words before an "x" determine the word after it."""
    for _ in range(n_texts):
        words = rng.choices("abx", k=3)
        while len(words) < 60:
            if words[-1] == "x":
                words.append(words[-3] + words[-2][0])
            else:
                words.append(rng.choice(["a", "B", "x", f"r{rng.randrange(999)}"]))
        yield " ".join(words)


@pytest.mark.parametrize(
    "session, settings, head_size, sieve_words",
    [
        ("spark", TreeSettings(), 1_000_000, 2**21),
        ("cluster_like", TreeSettings(2, min_count=50), 0, 2**21),
        ("spark", TreeSettings(), 20, 1),
    ],
)
def test_scores_match_reference_tree(
    request, monkeypatch, session, settings, head_size, sieve_words
):
    monkeypatch.setattr("linetally.llm.suffix_tree._SIEVE_WORDS", sieve_words)
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    train_rows = [*enumerate(generate_markov_texts(rng, 150)), *edge_case_documents()]
    eval_rows = [
        *train_rows,
        *enumerate(generate_markov_texts(rng, 20), 1000),
        (2000, "never seen before"),
    ]
    probability, retained_contexts = build_reference_tree(
        [text for _, text in train_rows], settings
    )
    assert max(map(len, retained_contexts)) == settings.depth
    vocabulary = {token for _, text in train_rows for token in tokens(text)} | {
        "unseen"
    }
    assert all(
        sum(probability(context, token) for token in vocabulary) == pytest.approx(1)
        for context in retained_contexts
    )

    def score(sequence):
        contexts = (
            sequence[max(0, i - settings.depth) : i] for i in range(len(sequence))
        )
        return sum(
            math.log10(probability(context, token))
            for context, token in zip(contexts, sequence)
        )

    tree = fit_suffix_tree(documents(spark, train_rows), settings)
    scores_df = score_texts(tree, documents(spark, eval_rows), head_size=head_size)
    assert_same_rows(
        scores_df.select("doc_id", "score").collect(),
        [(doc_id, score(tokens(text))) for doc_id, text in eval_rows],
    )


def test_learns_phrase_seen_four_times_in_millions_of_tokens(spark):
    phrase = (1, "quartz owls hum softly")
    tree = fit_suffix_tree(documents(spark, [phrase] * 4 + [(2, "a " * 100_000)] * 41))
    row = score_texts(tree, documents(spark, [phrase])).first()
    assert row.train_tokens > 4_000_000
    # Each one-word context predicts the next token; longer contexts add too little and are pruned.
    word_prob = 5 / (row.train_tokens + 7)
    end_prob = 46 / (row.train_tokens + 7)
    expected = math.log10(word_prob) + sum(
        math.log10((4 + 16 * backoff_prob) / 20)
        for backoff_prob in (word_prob, word_prob, word_prob, end_prob)
    )
    assert row.score == pytest.approx(expected)


def test_counts_match_reference_sql_on_edge_cases(spark):
    docs_df = documents(
        spark, edge_case_documents() + edge_case_documents(500)
    ).withColumn("held_out", in_fold(2, 7))
    tree = fit_suffix_tree(docs_df.where("NOT held_out"), TreeSettings(depth=0))
    scores_df = score_texts(tree, docs_df, ["doc_id", "held_out"])
    assert_same_rows(
        scores_df.drop("score").collect(),
        query_duckdb(ADD_ONE_SCORES_SQL, documents=docs_df),
    )


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark):
    data_dir = get_dataset_path("sf0.01")
    rows = run_suffix_tree_scores(spark, data_dir).collect()
    expected = query_duckdb(
        ADD_ONE_SCORES_SQL, documents=read_table(spark, data_dir, "documents")
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    gains = [row.score - row.base_score for row in rows if row.held_out]
    assert sum(gain > 0 for gain in gains) > 0.8 * len(gains)


def track_shuffle_bytes(spark):
    """Return a function that sums the bytes of shuffle files created after this call and still on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def iter_file_sizes():
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                yield path, path.stat().st_size

    existing_files = dict(iter_file_sizes())
    return lambda: sum(
        size for path, size in iter_file_sizes() if path not in existing_files
    )


def test_scoring_with_zero_head_size_shuffles_under_ten_bytes_per_token_and_fit_cleans_up_shuffles(
    cluster_like,
):
    rng = random.Random(2)
    phrases = [random_text(rng, 6) for _ in range(1000)]
    docs_df = materialize(
        documents(
            cluster_like,
            [(doc_id, " ".join(rng.choices(phrases, k=30))) for doc_id in range(1000)],
        )
    )
    get_fit_shuffle_bytes = track_shuffle_bytes(cluster_like)
    tree = fit_suffix_tree(docs_df.coalesce(2))
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while (
        remaining_bytes := get_fit_shuffle_bytes()
    ) >= 2000 and time.monotonic() < deadline:
        time.sleep(0.1)

    get_scoring_shuffle_bytes = track_shuffle_bytes(cluster_like)
    scores_df = score_texts(tree, docs_df.coalesce(2), head_size=0)
    assert sum(row.n_tokens for row in scores_df.collect()) == 181_000
    assert 0 < get_scoring_shuffle_bytes() < 10 * 181_000
    assert remaining_bytes < 2000


def test_scores_do_not_depend_on_block_size_sharding_encoding_or_task_retries(
    spark, monkeypatch
):
    for name, value in {
        "BLOCK_BYTES": 1,
        "TOKENS_PER_SHARD": 5000,
        "UNPACKED_RECORDS": 50,
        "CODED_WORDS": 5,
    }.items():
        monkeypatch.setattr(f"linetally.llm.suffix_tree._{name}", value)
    rows = [
        *enumerate(generate_markov_texts(random.Random(3), 100)),
        *edge_case_documents(),
    ]
    settings = TreeSettings(2)
    probability, _ = build_reference_tree([text for _, text in rows], settings)

    def score(sequence):
        return sum(
            math.log10(probability(sequence[max(0, i - 2) : i], token))
            for i, token in enumerate(sequence)
        )

    docs_df = documents(spark, rows).selectExpr(
        "doc_id", "text", "tags", "timestamp'2024-08-01 12:00:00' AS seen"
    )
    passthrough_values = docs_df.select("tags", "seen").first()
    scored_rows = score_texts(
        fit_suffix_tree(docs_df, settings),
        fail_first_task_attempt(docs_df),
        ["doc_id", "tags", "seen"],
        10,
    ).collect()
    assert all((row.tags, row.seen) == passthrough_values for row in scored_rows)
    assert_same_rows(
        [(row.doc_id, row.score) for row in scored_rows],
        [(doc_id, score(tokens(text))) for doc_id, text in rows],
    )


def test_empty_tables(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert score_texts(tree, documents(spark, [])).isEmpty()
    assert score_texts(tree, documents(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]
