"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word is a lowercased run of Unicode letters and marks. An in-vocabulary word is scored by its log
frequency in each language. An out-of-vocabulary word is padded with a space on each side and gets the
mean score of its longest known n-grams. Features are 64-bit hashes.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linetally.llm.arrays import (
    to_list_array,
    hash_spans,
    mix64,
    lengths_to_offsets,
    iter_text_blocks,
    iter_text_slices,
    expand_run_indices,
)
from linetally.llm.corpus import in_fold, null_to_empty, pack_other_columns, read_table
from linetally.operators.joins import lookup_join
from linetally.operators.tasks import broadcast_object, register_pickle_by_value
from linetally.sources.scratch import materialize, scratch_scope

register_pickle_by_value(__name__)

UNDETERMINED = "und"
# Feature order reserved for whole words; an n-gram has order n.
_WHOLE_WORD_ORDER = 0
# Bytes of text per block when pre-aggregating word counts before the shuffle.
_COUNT_BLOCK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class FrequentFeatures:
    """All entries of the most frequent features in CSR layout: feature ``i`` spans ``offsets[i]:offsets[i + 1]``.

    Each entry holds a ``language`` and a ``gain``: the log10 frequency in that language minus the model's floor.
    """

    features: pd.Index
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``table`` has every ``feature`` seen in training, with its ``frequencies`` by language.

    ``floor`` is the default log10 frequency for languages in which a feature was not seen.
    """

    languages: Sequence[str]
    max_ngram: int
    floor: float
    table: DataFrame
    head: FrequentFeatures


def fit_language_model(
    docs: DataFrame, max_ngram: int = 5, max_entries: int = 1_000_000
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of every ``text`` with a non-null ``lang``, including duplicates.

    The model stores all relative frequencies, and its floor is a tenth of the lowest. Up to ``max_entries``
    of them are also copied into ``head`` for broadcasting; this limit does not affect predictions.
    """
    with scratch_scope(docs.sparkSession) as materialize_result:
        labelled = docs.select("lang", "text").dropna()
        token_counts = _sum_counts(
            labelled.mapInArrow(
                _count_raw_tokens, "lang string, text string, count bigint"
            )
        )
        features = token_counts.mapInArrow(
            lambda batches: _count_features(batches, max_ngram),
            "lang string, order int, feature bigint, count bigint",
        )
        counts = materialize(_sum_counts(features))
        totals = materialize(
            counts.groupBy("lang", "order").agg(
                F.sum("count").alias("total"), F.min("count").alias("least")
            )
        )
        language_codes, min_frequency = totals.agg(
            F.collect_set("lang"), F.min(F.col("least") / F.col("total"))
        ).first()
        frequency = (F.col("count") / F.col("total")).alias("frequency")
        table = materialize_result(
            lookup_join(counts, totals, ["lang", "order"])
            .groupBy("feature")
            .agg(F.collect_list(F.struct("lang", frequency)).alias("frequencies"))
        )
        languages = sorted(language_codes)
        entries = (
            materialize(_select_most_frequent(table, max_entries))
            .toArrow()
            .sort_by("feature")
        )
    floor = math.log10(min_frequency or 1) - 1
    return LanguageModel(
        languages,
        max_ngram,
        floor,
        table,
        _build_frequent_features(entries, languages, floor),
    )


def predict_languages(
    model: LanguageModel,
    docs: DataFrame,
    passthrough_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_columns``, ``lang_pred`` and a ``score`` from 0 to 1 per row, using all words in its text.

    Each language's word scores are summed and divided by the square root of their count. The score is the top
    language's base-10 softmax probability times the fraction of words the model can score. Ties go to the
    first language in code point order. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model is empty. Words in the broadcast ``model.head`` are scored map-side;
    the rest are joined to ``model.table``.
    """
    get_frequent_features = broadcast_object(docs.sparkSession, model.head)
    n_languages = max(len(model.languages), 1)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_features = get_frequent_features()
        for batch in iter_text_slices(batches):
            yield pa.record_batch(
                {
                    **_score_frequent_words(
                        batch["text"], frequent_features, n_languages
                    ),
                    "carried": batch["carried"],
                }
            )

    texts = docs.select(
        F.struct(*passthrough_columns).alias("carried"),
        null_to_empty("text").alias("text"),
    )
    fields = (
        "has_letter boolean, n_words bigint, sums array<double>, rare array<string>"
    )
    schema = StructType.fromDDL(fields).add(texts.schema["carried"])
    scored = materialize(
        texts.mapInArrow(score_batches, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    rare_words = scored.select("row", F.explode("rare").alias("text"))
    matched_words = lookup_join(
        rare_words,
        _compute_word_gains(
            rare_words.select("text").distinct(), model, get_frequent_features
        ),
        ["text"],
    )
    rare_sums = F.array(*[F.sum(F.col("gains")[i]) for i in range(n_languages)])
    gains = matched_words.groupBy("row").agg(
        F.count("*").alias("found"), rare_sums.alias("rare_sums")
    )

    n_scored = F.col("n_words") - F.col("rare") + F.zeroifnull("found")
    sums = F.coalesce(F.zip_with("sums", "rare_sums", lambda a, b: a + b), "sums")
    evidence = F.col("evidence")
    max_evidence = F.array_max("evidence")
    top_probability = 1 / F.aggregate(
        evidence, F.lit(0.0), lambda acc, x: acc + F.pow(10.0, x - max_evidence)
    )
    top_language = F.element_at(
        F.lit([*model.languages, UNDETERMINED]),
        F.array_position(evidence, max_evidence).cast("int"),
    )
    return (
        scored.withColumn("rare", F.size("rare"))
        .join(gains, "row", "left")
        .withColumn(
            "evidence",
            F.transform(sums, lambda x: x / F.sqrt(F.greatest(n_scored, F.lit(1)))),
        )
        .select(
            "carried.*",
            F.when(F.col("has_letter"), top_language)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(F.col("has_letter"), top_probability * n_scored / F.col("n_words"))
            .otherwise(0.0)
            .alias("score"),
        )
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all model languages) with at least ``min_score``."""
    digest = F.unhex(F.sha2(null_to_empty("text"), 256))
    predictions = predict_languages(
        model, docs.select(digest.alias("digest"), "text"), ["digest"]
    )
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    rejected = materialize(
        predictions.where(~is_allowed | (F.col("score") < min_score))
        .select("digest")
        .distinct()
    )
    return lookup_join(
        pack_other_columns(docs, digest=digest), rejected, ["digest"], "left_anti"
    ).select("row.*")


def run_language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(1, 3).alias("held_out"), "lang", "text"
    )
    return predict_languages(
        fit_language_model(docs.where(~F.col("held_out"))), docs, ["doc_id", "held_out"]
    )


@dataclass(frozen=True)
class _WordSpans:
    """Word spans over code ``points`` with non-word characters zeroed. Each span includes one zero on each side."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __getitem__(self, selection: np.ndarray) -> _WordSpans:
        return _WordSpans(self.points, self.starts[selection], self.lengths[selection])

    def features(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature hashes of the given order and the word index of each."""
        if order == _WHOLE_WORD_ORDER:
            word_indices = np.arange(len(self.starts))
            hashes = hash_spans(self.points, self.starts, self.lengths)
        else:
            word_indices, char_offsets = expand_run_indices(
                np.maximum(self.lengths - order + 1, 0)
                if order > 1
                else self.lengths - 2
            )
            starts = self.starts[word_indices] + char_offsets + (order == 1)
            hashes = mix64(
                hash_spans(self.points, starts, np.full(len(word_indices), order))
            )
        return hashes.view(np.int64), word_indices

    def spellings(self) -> pa.Array:
        """Decode each word to a string."""
        word_indices, char_offsets = expand_run_indices(self.lengths - 1)
        joined = (
            self.points[self.starts[word_indices] + char_offsets + 1]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        return pa.array(joined.split("\0")[:-1], pa.string())


def _split_words(texts: pa.Array) -> tuple[_WordSpans, np.ndarray, np.ndarray]:
    """Return the word spans, the text index of each word, and whether each text contains a letter."""
    lowercased = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        " ".join(["", *lowercased.to_pylist(), ""]).encode("utf-32-le"), "<u4"
    )
    category_lookup = np.bincount(code_points).astype(bool).astype(np.uint8)
    for code_point in np.flatnonzero(category_lookup):
        category_lookup[code_point] = ord(unicodedata.category(chr(code_point))[0])
    categories = category_lookup[code_points]
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    text_offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
    words = _WordSpans(
        code_points * in_word, boundaries[::2], boundaries[1::2] - boundaries[::2] + 2
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(words.starts, text_offsets))
    )
    return words, text_indices, np.logical_or.reduceat(is_letter, text_offsets[:-1])


def _score_frequent_words(
    texts: pa.Array, frequent_features: FrequentFeatures, n_languages: int
) -> dict[str, np.ndarray | pa.Array]:
    """Sum each text's frequent-word gains by language into ``sums`` and list its other words in ``rare``."""
    words, text_indices, has_letter = _split_words(texts)
    feature_indices = frequent_features.features.get_indexer(
        words.features(_WHOLE_WORD_ORDER)[0]
    )
    matched = np.flatnonzero(feature_indices >= 0)
    unmatched = np.flatnonzero(feature_indices < 0)
    entry_starts = frequent_features.offsets[feature_indices[matched]]
    match_indices, entry_offsets = expand_run_indices(
        frequent_features.offsets[feature_indices[matched] + 1] - entry_starts
    )
    entry_indices = entry_starts[match_indices] + entry_offsets
    sums = np.bincount(
        text_indices[matched][match_indices] * n_languages
        + frequent_features.language[entry_indices],
        frequent_features.gain[entry_indices],
        len(texts) * n_languages,
    )
    return {
        "has_letter": has_letter,
        "n_words": np.bincount(text_indices, minlength=len(texts)),
        "sums": to_list_array(
            sums.astype(np.float64), np.full(len(texts), n_languages)
        ),
        "rare": to_list_array(
            words[unmatched].spellings(),
            np.bincount(text_indices[unmatched], minlength=len(texts)),
        ),
    }


def _compute_word_gains(
    words: DataFrame,
    model: LanguageModel,
    get_frequent_features: Callable[[], FrequentFeatures],
) -> DataFrame:
    """Given distinct words, return ``text`` and per-language ``gains`` for those with a word or n-gram match."""
    max_ngram = model.max_ngram
    languages = model.languages or [UNDETERMINED]
    frequencies = F.map_from_entries("frequencies")
    gains = [
        F.zeroifnull(F.log10(F.try_element_at(frequencies, F.lit(lang))) - model.floor)
        for lang in languages
    ]

    hashed = words.mapInArrow(_hash_words, "text string, feature bigint")
    word_frequencies = materialize(
        hashed.join(model.table, "feature", "left").withColumnRenamed("feature", "word")
    )
    oov_words = word_frequencies.where(F.isnull("frequencies"))
    ngrams = oov_words.select("text").mapInArrow(
        lambda batches: _backoff_ngrams(batches, get_frequent_features(), max_ngram),
        "word bigint, order int, feature bigint",
    )
    # Both join inputs are plain shuffles, so adaptive query execution can split partitions skewed by a hot n-gram.
    ngram_gains = (
        ngrams.join(model.table, "feature")
        .groupBy("word", "order")
        .agg(F.array(*map(F.avg, gains)).alias("gains"))
        .groupBy("word")
        .agg(F.max_by("gains", "order").alias("gains"))
    )
    whole_word_gains = word_frequencies.where(F.isnotnull("frequencies")).select(
        "text", F.array(*gains).alias("gains")
    )
    return materialize(
        whole_word_gains.unionByName(
            oov_words.join(ngram_gains, "word").select("text", "gains")
        )
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        yield pa.record_batch(
            {
                "text": batch["text"],
                "feature": _split_words(batch["text"])[0].features(_WHOLE_WORD_ORDER)[
                    0
                ],
            }
        )


def _backoff_ngrams(
    batches: Iterator[pa.RecordBatch],
    frequent_features: FrequentFeatures,
    max_ngram: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each word's n-grams, longest first, stopping after the first order with a match in ``frequent_features``."""
    for batch in iter_text_slices(batches):
        words, _, _ = _split_words(batch["text"])
        word_hashes, _ = words.features(_WHOLE_WORD_ORDER)
        for order in range(max_ngram, 0, -1):
            hashes, word_indices = words.features(order)
            yield pa.record_batch(
                {
                    "word": word_hashes[word_indices],
                    "order": np.full(len(word_indices), order, np.int32),
                    "feature": hashes,
                }
            )
            is_unmatched = (
                np.bincount(
                    word_indices[frequent_features.features.get_indexer(hashes) >= 0],
                    minlength=len(word_hashes),
                )
                == 0
            )
            words = words[is_unmatched]
            word_hashes = word_hashes[is_unmatched]


def _select_most_frequent(table: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` entries, ranking features by maximum frequency. ``size`` is the feature's entry count.

    A log2 histogram is computed first so that the long tail can be filtered out before sorting.
    """
    max_frequency = F.array_max("frequencies.frequency")
    size = F.size("frequencies")
    frequency_bin = F.floor(F.log2(max_frequency))
    min_bin, cumulative_count = 0, 0
    for min_bin, count in sorted(
        table.groupBy(frequency_bin.alias("tier")).agg(F.sum(size)).collect(),
        reverse=True,
    ):
        if (cumulative_count := cumulative_count + count) >= n:
            break
    candidates = table.where(frequency_bin >= min_bin)
    entries = candidates.select(
        max_frequency.alias("peak"),
        "feature",
        size.alias("size"),
        F.inline("frequencies"),
    )
    return entries.orderBy(F.desc("peak"), "feature", "lang").limit(n).drop("peak")


def _build_frequent_features(
    entries: pa.Table, languages: Sequence[str], floor: float
) -> FrequentFeatures:
    """Build the lookup from entries sorted by feature. Features with missing entries fall back to the model table."""
    _, entry_counts = np.unique(entries["feature"].to_numpy(), return_counts=True)
    entries = entries.filter(
        pa.array(np.repeat(entry_counts, entry_counts) == entries["size"].to_numpy())
    )
    features, entry_counts = np.unique(
        entries["feature"].to_numpy(), return_counts=True
    )
    language_indices = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    return FrequentFeatures(
        pd.Index(features),
        lengths_to_offsets(entry_counts),
        language_indices,
        np.log10(entries["frequency"].to_numpy()) - floor,
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.columns[:-1]).agg(F.sum("count").alias("count"))


def _count_raw_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count whitespace-delimited tokens so that features are extracted only once per distinct token."""
    for block in iter_text_blocks(batches, _COUNT_BLOCK_BYTES):
        for lang in pc.unique(block["lang"]):
            texts = block["text"].filter(pc.equal(block["lang"], lang))
            tokens, counts = pc.value_counts(
                pc.list_flatten(pc.ascii_split_whitespace(texts))
            ).flatten()
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(counts)), "text": tokens, "count": counts}
            )


def _count_features(
    batches: Iterator[pa.RecordBatch], max_ngram: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, row_bytes=0):
        for lang in pc.unique(batch["lang"]):
            token_counts = batch.filter(pc.equal(batch["lang"], lang))
            words, token_indices, _ = _split_words(token_counts["text"])
            weights = token_counts["count"].to_numpy()[token_indices]
            for order in range(max_ngram + 1):
                hashes, word_indices = words.features(order)
                codes, features = pd.factorize(hashes)
                constant_columns = {
                    "lang": pa.repeat(lang, len(features)),
                    "order": np.full(len(features), order, np.int32),
                }
                counts = np.bincount(codes, weights[word_indices]).astype(np.int64)
                yield pa.record_batch(
                    {**constant_columns, "feature": features, "count": counts}
                )
