"""Tests for language identification: parity with a reference implementation and held-out accuracy."""

import math
import random
from collections import Counter
from statistics import mean

import pytest
import regex

from linetally.llm.language import (
    fit_language_model,
    filter_by_language,
    predict_languages,
    run_language_predictions,
)
from tests.llm.support import documents, edge_case_documents, random_text
from tests.support import assert_same_rows, get_dataset_path

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta ra su".split(),
    "bb": "sch ün ver ta ei ng".split(),
    "cc": "ко ла ми ру не".split(),
}


def make_labelled_documents(rng, docs_per_lang):
    texts = [
        (random_text(rng, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(docs_per_lang)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


def collect_predictions(spark, model, rows):
    return predict_languages(model, documents(spark, rows)).collect()


def train_reference_identifier(rows, max_ngram=5):
    def tokenize(text):
        return regex.findall(
            r"[\p{L}\p{M}]+", "".join(char.lower()[0] for char in text or "")
        )

    def extract_features(word, order):
        padded = word if order == 1 else f" {word} "
        return (
            [(order, padded[i : i + order]) for i in range(len(padded) - order + 1)]
            if order
            else [(0, word)]
        )

    orders = [0, *range(max_ngram, 0, -1)]
    languages = sorted({lang for *_, lang in rows if lang})
    labelled_words = [
        (lang, word) for _, text, lang in rows if lang for word in tokenize(text)
    ]
    counts = Counter(
        (lang, feature)
        for lang, word in labelled_words
        for n in orders
        for feature in extract_features(word, n)
    )
    totals = Counter((lang, feature[0]) for lang, feature in counts.elements())
    log_probs = {
        (lang, feature): math.log10(n / totals[lang, feature[0]])
        for (lang, feature), n in counts.items()
    }
    unseen_log_prob = min(log_probs.values()) - 1
    vocabulary = {feature for _, feature in log_probs}

    def extract_with_backoff(word):
        return next(
            filter(
                None,
                (
                    [f for f in extract_features(word, n) if f in vocabulary]
                    for n in orders
                ),
            ),
            None,
        )

    def identify(text):
        if not regex.search(r"\p{L}", text or ""):
            return "und", 0.0
        word_features = [extract_with_backoff(word) for word in tokenize(text)]
        matched = list(filter(None, word_features))
        scores = [
            sum(
                mean(log_probs.get((lang, f), unseen_log_prob) for f in features)
                for features in matched
            )
            for lang in languages
        ]
        weights = [
            10 ** ((score - max(scores)) / math.sqrt(len(matched) or 1))
            for score in scores
        ]
        return languages[scores.index(max(scores))], len(matched) / len(
            word_features
        ) / sum(weights)

    return identify


@pytest.mark.parametrize("max_entries", [1_000_000, 150, 0])
def test_predictions_match_reference_implementation(spark, max_entries):
    rng = random.Random(2)
    train = [
        *make_labelled_documents(rng, 4),
        (90, None, "aa"),
        (91, "", "bb"),
        (92, "zzz qqq", None),
        (93, "?!", "cc"),
    ]
    texts = [
        random_text(rng, rng.randint(1, 3), sum(SYLLABLES.values(), ["q", "É"]))
        for _ in range(60)
    ]
    rows = [
        *enumerate([*texts, "KALO, kalo2mita", "́", "语言"]),
        *edge_case_documents(),
    ]
    identify = train_reference_identifier(train)
    actual = collect_predictions(
        spark,
        fit_language_model(documents(spark, train), max_entries=max_entries),
        rows,
    )
    assert_same_rows(actual, [(doc_id, *identify(text)) for doc_id, text in rows])


def test_small_model_classifies_unseen_words_by_ngrams(cluster_like):
    rng = random.Random(3)
    model = fit_language_model(
        documents(cluster_like, make_labelled_documents(rng, 5)), max_entries=150
    )
    assert len(model.head.gain) == 150
    rows = [
        (n, "".join(rng.choices(SYLLABLES[lang], k=9)), lang)
        for n, lang in enumerate([*SYLLABLES] * 5)
    ]
    assert sorted(
        row[:2] for row in collect_predictions(cluster_like, model, rows)
    ) == [(n, lang) for n, _, lang in rows]


def test_accuracy_on_held_out_documents(spark):
    data_dir = get_dataset_path("sf0.01")
    predictions = run_language_predictions(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    held_out = (
        predictions.where("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert (
        len(held_out) > 300
        and mean(row.lang == row.lang_pred for row in held_out) >= 0.99
    )
    assert all(0 <= row.score <= 1 for row in held_out)


def test_filter_preserves_valid_rows_and_drops_the_rest(spark):
    valid_rows = make_labelled_documents(random.Random(4), 3)
    docs = documents(
        spark,
        [*valid_rows, valid_rows[0], (50, None), (51, "12 34"), (52, "语言 文本")],
    )
    model = fit_language_model(docs)
    filtered = filter_by_language(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert sorted(row[:3] for row in filtered.collect()) == sorted(
        [*valid_rows, valid_rows[0]]
    )
    assert {
        row.lang for row in filter_by_language(docs, model, languages=["cc"]).collect()
    } == {"cc"}


def test_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_predictions(spark, model, [(1, "some words")]) == [(1, "und", 0.0)]
    assert collect_predictions(spark, model, []) == []
