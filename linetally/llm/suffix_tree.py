"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Tokens are ASCII-lowercased words, plus one end token per text. Each token and each n-gram is
represented by a 64-bit hash.

The root is a unigram model with add-one smoothing. Below it, a context is a candidate if some token follows
it at least ``min_count`` times, regardless of corpus size, and is retained if its next-token distribution
diverges significantly from that of its suffix. A token is scored using the longest retained suffix of
its context. The full tree grows with the corpus, so it is stored as a distributed table.

Counting and scoring each shuffle the texts once, as packed windows (see :mod:`linetally.llm.windows`).
This costs about ten bytes per token, regardless of corpus or tree size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linetally.functions.numbers import total
from linetally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    iter_text_blocks,
    iter_text_slices,
    word_hashes,
)
from linetally.llm.corpus import in_fold, null_to_empty, read_table
from linetally.llm.windows import (
    END,
    PAD,
    extract_windows,
    partition_windows,
    to_shard_key,
    hash_windows,
    pack_records,
    packed_record_counts,
    iter_sequence_keys,
    unpack,
)
from linetally.operators.tasks import (
    iter_chunks,
    broadcast_object,
    register_pickle_by_value,
)
from linetally.session import shuffle_partitions
from linetally.sources.scratch import materialize, scratch_scope, short_lived_shuffles

register_pickle_by_value(__name__)

# Number of tokens a task pre-aggregates before flushing the counts to the shuffle.
_COUNTS_PER_FLUSH = 500_000
# Windows are deduplicated within blocks of this many input bytes before the shuffle.
_BLOCK_BYTES = 2**22
# Target number of tokens per shard, and the number of records a shard unpacks and scores at a time.
_TOKENS_PER_SHARD = 1_000_000
_UNPACKED_RECORDS = 2**15
# Estimated bytes of text per token, used to choose the number of shards.
_TOKEN_BYTES = 6
# Maximum number of words shuffled as short codes. The rest are shuffled as hashes; results are unaffected.
_MAX_CODEBOOK_WORDS = 1_000_000
# Maximum Bloom filter size in 64-bit words. A saturated filter increases shuffle volume; results are unaffected.
_SIEVE_WORDS = 2**21
# Offsets of the key bits that select its three Bloom filter bits; the higher bits select the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18

ADD_ONE_SCORES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT n, doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token FROM docs
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (train_tokens + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY n, doc_id, held_out, train_tokens
"""


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting a suffix tree.

    ``depth`` is the maximum context length in tokens. A context's continuations are the tokens that follow it
    at least ``min_count`` times. Its distribution is smoothed towards its suffix's with ``prior`` pseudo-counts.
    It is retained if its count times the Kullback-Leibler divergence between the two exceeds ``penalty``
    times ln N per continuation; 0.5 corresponds to the Bayesian information criterion.
    """

    depth: int = 3
    min_count: int = 4
    prior: float = 16.0
    penalty: float = 0.5


@dataclass(frozen=True)
class Codebook:
    """Tokens encoded by frequency rank, and a Bloom filter of all tokens frequent enough to be in an n-gram."""

    ranked: pd.Index
    frequent: np.ndarray

    @classmethod
    def of(cls, frequent_df: DataFrame) -> Codebook:
        """Build a codebook from the ``key`` and ``count`` of the frequent tokens."""
        has_code = (
            F.col("count")
            > _find_head_count_threshold(frequent_df, _MAX_CODEBOOK_WORDS)
        ) & ~F.col("key").isin(END, PAD)
        words = (
            frequent_df.where(has_code)
            .toArrow()
            .sort_by([("count", "descending"), ("key", "ascending")])
        )
        return cls(
            pd.Index(np.concatenate([[END, PAD], words["key"].to_numpy()])),
            _build_bloom_filter(frequent_df),
        )

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        """Encode each token as its rank, falling back to its hash if it is not in the codebook."""
        ranks = self.ranked.get_indexer(tokens)
        return np.where(ranks >= 0, ranks, tokens)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree model.

    ``weights`` has one row per training token, retained context and continuation n-gram, with its ``key``,
    shard key (``home``), ``count``, unigram flag (``single``) and ``weight``. A text's log10 probability is
    its unigram log10 probability plus the weight of every n-gram it contains.
    """

    weights: DataFrame
    depth: int
    train_tokens: int
    log_unseen: float
    codebook: Codebook


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a tree from exact counts over each full ``text``, with one pass for tokens and one for all n-grams.

    Null texts are treated as empty, so they contribute one end token. Rows are not deduplicated.
    If the input is empty, the model assigns probability 1 to every text.
    """
    texts = docs.select(null_to_empty("text").alias("text"))
    is_frequent = F.col("count") >= settings.min_count
    with scratch_scope(docs.sparkSession) as persist_result, short_lived_shuffles(
        docs.sparkSession
    ):
        token_counts = materialize(_count_tokens(texts))
        n_tokens, n_distinct = token_counts.agg(total("count"), F.count("*")).first()
        log_unseen = -math.log10(n_tokens + n_distinct + 1)
        codebook = Codebook.of(token_counts.where(is_frequent))
        vocabulary = materialize(_to_unigrams(token_counts, codebook))
        ngrams = (
            materialize(_count_sequences(texts, codebook, settings, n_tokens))
            if settings.depth
            else None
        )

        level = vocabulary.where(is_frequent).withColumn(
            "p", (F.col("count") + 1) / (n_tokens + n_distinct + 1)
        )
        weight_dfs = [
            vocabulary.withColumns({"weight": F.lit(0.0), "single": F.lit(True)})
        ]
        while len(weight_dfs) <= settings.depth and not level.isEmpty():
            ngram_counts = ngrams.where(F.col("length") == len(weight_dfs) + 1).drop(
                "length"
            )
            level, new_weights = _grow_level(
                level,
                ngram_counts,
                settings.prior,
                settings.penalty * math.log(n_tokens),
            )
            weight_dfs.append(new_weights.withColumn("single", F.lit(False)))

        aggs = [
            *[F.max(name).alias(name) for name in ("home", "count", "single")],
            F.sum("weight").alias("weight"),
        ]
        weights = persist_result(
            reduce(lambda a, b: a.unionByName(b), weight_dfs).groupBy("key").agg(*aggs)
        )
    return SuffixTree(weights, len(weight_dfs) - 1, n_tokens, log_unseen, codebook)


def score_texts(
    tree: SuffixTree,
    docs: DataFrame,
    passthrough_cols: Sequence[str] = ("doc_id",),
    head_size: int = 1_000_000,
) -> DataFrame:
    """Score each row, returning ``passthrough_cols`` and ``n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the text's log10 probability under the full tree; ``base_score`` uses only the unigram root.
    Up to ``head_size`` of the most frequent n-grams (the head) are broadcast, and matching tokens and windows
    are scored map-side. The rest are shuffled to their tree shard, so ``head_size`` does not affect the result.
    Null or empty text is scored as one end token. Rows are scored independently, regardless of document ID.
    """
    spark, depth = docs.sparkSession, tree.depth
    weights = tree.weights.withColumn(
        "base", F.when(F.col("single"), F.log10(F.col("count") + 1)).otherwise(0.0)
    )
    head = weights.where(
        F.col("count") > _find_head_count_threshold(weights, head_size)
    ).select("key", "base", "weight")
    broadcast_lookups = broadcast_object(
        spark, (tree.codebook, _TreeWeights.of(head.toArrow()))
    )

    texts = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        null_to_empty("text").alias("text"),
    )
    n_bytes = (
        texts.select(F.octet_length("text").alias("size")).agg(total("size")).first()[0]
    )
    n_shards = _compute_shard_count(
        spark, max(tree.train_tokens, n_bytes // _TOKEN_BYTES)
    )
    fields = "n_tokens bigint, n_known bigint, base double, weight double"
    schema = StructType.fromDDL(fields).add(texts.schema["carried"])
    arrow_schema = to_arrow_schema(schema)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebook, head_weights = broadcast_lookups()
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            yield _build_shard_requests(block, codebook, head_weights, depth, n_shards)

    def score_shard(requests: pa.Table, shard_weights: pa.Table) -> pa.Table:
        return _score_shard_requests(requests, shard_weights, depth)

    def merge_scores(responses: pa.Table) -> pa.Table:
        return _merge_shard_scores(responses).cast(arrow_schema)

    # Sort so that a retried task assigns each text to the same block and position.
    indexed = texts.sortWithinPartitions("text").withColumn(
        "row", F.monotonically_increasing_id()
    )
    requests = indexed.mapInArrow(
        build_requests,
        "shard int, block bigint, windows binary, users binary, own binary",
    )
    shard_weights = weights.select(
        (F.col("home") % n_shards).alias("shard"), "key", "base", "weight"
    )
    requests, shard_weights = (
        df.repartitionById(n_shards, "shard").groupBy("shard")
        for df in (requests, shard_weights)
    )
    responses = requests.cogroup(shard_weights).applyInArrow(
        score_shard, "block bigint, sums binary, own binary"
    )
    scored = (
        responses.repartition(n_shards, "block")
        .groupBy("block")
        .applyInArrow(merge_scores, schema)
    )

    base_score = F.col("n_tokens") * tree.log_unseen + F.col("base")
    return scored.select(
        "carried.*",
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + F.col("weight")).alias("score"),
    )


def run_suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a suffix tree on six of seven folds and score every document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    return score_texts(
        fit_suffix_tree(docs.where(~F.col("held_out"))), docs, ["doc_id", "held_out"]
    )


@dataclass(frozen=True)
class _TreeWeights:
    """Lookup table for part of the tree. ``base`` is a token's unigram log10 probability minus an unseen token's."""

    keys: pd.Index
    base: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _TreeWeights:
        return cls(
            pd.Index(table["key"].to_numpy()),
            table["base"].to_numpy(),
            table["weight"].to_numpy(),
        )

    def gains(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's contribution to a text's known-token count, base and weight, as three rows."""
        base, weight = np.zeros((2, windows.shape[1]))
        for window_indices, keys in iter_sequence_keys(windows):
            positions = self.keys.get_indexer(keys)
            matched = window_indices[positions >= 0]
            positions = positions[positions >= 0]
            base[matched] += self.base[positions]
            weight[matched] += self.weight[positions]
        return np.stack([base > 0, base, weight])


def _compute_shard_count(spark: SparkSession, n_tokens: int) -> int:
    return max(shuffle_partitions(spark), math.ceil(n_tokens / _TOKENS_PER_SHARD))


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each token's hash (``key``) and ``count``. Partial counts are shuffled as one row of arrays per shard."""
    n_shards = shuffle_partitions(texts.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = (
            pa.record_batch({"key": _tokenize(batch["text"])[0]})
            for batch in iter_text_slices(batches)
        )
        for chunk in iter_chunks(occurrences, _COUNTS_PER_FLUSH):
            key_ids, keys = pd.factorize(chunk["key"].to_numpy())
            shard_ids = (keys % n_shards).astype(np.int32)
            order, (unique_shards, sizes) = np.argsort(shard_ids), np.unique(
                shard_ids, return_counts=True
            )
            keys, counts = (
                to_list_array(column[order], sizes)
                for column in (keys, np.bincount(key_ids))
            )
            yield pa.record_batch(
                {"shard": unique_shards, "key": keys, "count": counts}
            )

    return (
        texts.mapInArrow(
            count_partition, "shard int, key array<bigint>, count array<bigint>"
        )
        .repartitionById(n_shards, "shard")
        .select("shard", F.inline(F.arrays_zip("key", "count")))
        .groupBy("shard", "key")
        .agg(F.sum("count").alias("count"))
        .drop("shard")
    )


def _to_unigrams(token_counts: DataFrame, codebook: Codebook) -> DataFrame:
    """Convert token counts to unigram rows with columns ``key, home, count``."""
    broadcast_codebook = broadcast_object(token_counts.sparkSession, codebook)

    def rekey_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_codebook = broadcast_codebook()
        for batch in batches:
            keys = hash_windows(
                local_codebook.codes(batch["key"].to_numpy())[np.newaxis]
            )
            yield pa.record_batch(
                {"key": keys, "home": to_shard_key(keys), "count": batch["count"]}
            )

    return token_counts.mapInArrow(rekey_tokens, "key bigint, home int, count bigint")


def _count_sequences(
    texts: DataFrame, codebook: Codebook, settings: TreeSettings, n_tokens: int
) -> DataFrame:
    """Return ``length, key, home, context, suffix, count`` for n-grams (n > 1) seen at least ``min_count`` times.

    The context is the n-gram without its last token, and the suffix is the n-gram without its first.
    """
    broadcast_codebook = broadcast_object(texts.sparkSession, codebook)
    n_shards = _compute_shard_count(texts.sparkSession, n_tokens)
    depth = settings.depth
    min_count = settings.min_count

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_codebook = broadcast_codebook()
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            word_ids, words = pd.factorize(_tokenize_block(block)[0])
            windows, _ = extract_windows(
                local_codebook.codes(words)[word_ids],
                _might_contain(local_codebook.frequent, words)[word_ids],
                depth + 1,
            )
            _, windows, freqs, shard_ids = partition_windows(windows, n_shards)
            unique_shards, sizes = np.unique(shard_ids, return_counts=True)
            yield pa.record_batch(
                {
                    "shard": unique_shards,
                    "windows": pack_records([*windows, freqs], sizes),
                }
            )

    def count_ngrams(shard: pa.Table) -> pa.Table:
        unpacked = unpack(shard["windows"], depth + 2)
        windows, freqs = unpacked[:-1], unpacked[-1]
        shard_keys = np.full(len(freqs), -1, np.int32)
        tables = []
        for length, (indices, keys) in enumerate(iter_sequence_keys(windows), 1):
            shard_keys[indices] = np.where(
                shard_keys[indices] < 0, to_shard_key(keys), shard_keys[indices]
            )
            key_ids, keys = pd.factorize(keys)
            counts = np.bincount(key_ids, freqs[indices]).astype(np.int64)
            window_by_key = np.empty(len(keys), np.int64)
            window_by_key[key_ids] = indices
            frequent_ids = np.flatnonzero(counts >= min_count)
            codes = windows[:length, window_by_key[frequent_ids]]
            columns = {
                "length": np.full(len(frequent_ids), length, np.int32),
                "key": keys[frequent_ids],
                "home": shard_keys[window_by_key[frequent_ids]],
            }
            columns |= {
                "context": hash_windows(codes[:-1]),
                "suffix": hash_windows(codes[1:]),
                "count": counts[frequent_ids],
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    return (
        texts.mapInArrow(emit_windows, "shard int, windows binary")
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            count_ngrams,
            "length int, key bigint, home int, context bigint, suffix bigint, count bigint",
        )
    )


def _grow_level(
    parent_level: DataFrame, ngram_counts: DataFrame, prior: float, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Prune and smooth the contexts of one length. A pruned context backs off to its suffix.

    Return the next level, where ``p`` is the probability of an n-gram's last token given its context, and
    the weights that level adds. A retained context's backoff weight scales the probability of any following
    token, and a continuation's weight adjusts that to its own ``p``. Where a join key can be skewed, both
    sides of the join are plain shuffles, so adaptive query execution can split the skewed partitions.
    """
    count, backoff_p, context_count, scale = map(
        F.col, ("count", "inherited", "seen", "scale")
    )
    suffixes = parent_level.select(
        F.col("key").alias("suffix"), F.col("p").alias("inherited")
    )
    continuations = materialize(ngram_counts.join(suffixes, "suffix"))

    context_stats = continuations.groupBy("context").agg(
        F.count("*").alias("n_listed"),
        F.sum(count).alias("count"),
        F.sum(backoff_p).alias("inherited"),
        F.sum(count * F.ln(count / backoff_p)).alias("surprise"),
    )
    residual_count = context_count - count
    residual_p = F.greatest(1 - backoff_p, F.lit(1e-15))
    residual_kl = residual_count * F.ln(
        F.greatest(residual_count, F.lit(1)) / context_count / residual_p
    )
    retained = materialize(
        context_stats.join(
            parent_level.select(
                F.col("key").alias("context"), "home", count.alias("seen")
            ),
            "context",
        )
        .where(
            F.col("surprise") - count * F.ln(context_count) + residual_kl
            > threshold * F.col("n_listed")
        )
        .select(
            "context",
            "home",
            "seen",
            ((residual_count / residual_p + prior) / (context_count + prior)).alias(
                "scale"
            ),
        )
    )

    p = F.coalesce((count + prior * backoff_p) / (context_count + prior), backoff_p)
    weight = F.log10(p / backoff_p / scale).alias("weight")
    smoothed = continuations.join(retained.drop("home"), "context", "left")
    level = materialize(smoothed.select("key", "home", "count", p.alias("p"), weight))
    backoff_weights = retained.select(
        "context", "home", context_count, F.log10(scale)
    ).toDF("key", "home", "count", "weight")
    return level, backoff_weights.unionByName(level.drop("p").dropna(subset="weight"))


def _find_head_count_threshold(weights: DataFrame, head_size: int) -> int:
    """Return a count exceeded by at most ``head_size`` rows, using a histogram with eight buckets per power of two."""
    buckets = (
        weights.groupBy(F.floor(8 * F.log2("count")))
        .agg(F.max("count"), F.count("*"))
        .collect()
    )
    cumulative_rows = 0
    for _, max_count, n_rows in sorted(buckets, reverse=True):
        if (cumulative_rows := cumulative_rows + n_rows) > head_size:
            return max_count
    return 0


def _build_bloom_filter(df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter over the ``key`` column."""
    bloom_filter = np.zeros(min(df.count() // 4 + 1, _SIEVE_WORDS), np.int64)
    word_index = F.pmod(
        F.shiftright("key", _WORD_SHIFT), F.lit(len(bloom_filter))
    ).alias("word")
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    words = df.groupBy(word_index).agg(F.bit_or(bits).alias("bits")).toArrow()
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = reduce(np.bitwise_or, (1 << (keys >> shift & 63) for shift in _BIT_SHIFTS))
    return bloom_filter[(keys >> _WORD_SHIFT) % len(bloom_filter)] & bits == bits


def _score_unigrams(
    block: pa.Table, codebook: Codebook, head: _TreeWeights, depth: int
) -> tuple[np.ndarray, ...]:
    """Return text lengths, per-text sums over head unigrams, the unscored windows and each window's text index."""
    tokens, lengths = _tokenize_block(block)
    tokens, words = pd.factorize(tokens)
    codes = codebook.codes(words)
    text_indices = np.repeat(np.arange(len(block), dtype=np.int32), lengths)
    scores = head.gains(codes[np.newaxis])
    sums = np.stack(
        [
            np.add.reduceat(row[tokens], lengths_to_offsets(lengths)[:-1])
            for row in scores
        ]
    )
    misses = np.flatnonzero((scores[0] == 0)[tokens])
    unigram_windows = np.full((depth + 1, len(misses)), PAD)
    unigram_windows[0] = codes[tokens[misses]]
    windows, starts = extract_windows(
        codes[tokens], _might_contain(codebook.frequent, words)[tokens], depth + 1
    )
    return (
        lengths,
        sums,
        np.hstack([unigram_windows, windows]),
        np.append(text_indices[misses], text_indices[starts]),
    )


def _build_shard_requests(
    block: pa.Table, codebook: Codebook, head: _TreeWeights, depth: int, n_shards: int
) -> pa.RecordBatch:
    """Build one row per shard with the distinct ``windows`` not scored map-side and their text indices (``users``).

    An extra row stores the block's passthrough columns and map-side partial scores in ``own``.
    """
    lengths, sums, windows, text_indices = _score_unigrams(block, codebook, head, depth)
    order, windows, freqs, shard_ids = partition_windows(windows, n_shards)
    text_indices = text_indices[order]
    # A repeated window may be a hot key. If it is in the head, so are its shorter n-grams, which are no less frequent.
    in_head = freqs > 1
    in_head[freqs > 1] = (
        head.keys.get_indexer(hash_windows(windows.compress(in_head, axis=1))) >= 0
    )
    is_scored = np.repeat(in_head, freqs)
    scores = np.repeat(
        head.gains(windows.compress(in_head, axis=1)), freqs[in_head], axis=1
    )
    sums += _sum_by_group(text_indices[is_scored], scores, len(block))
    *windows, freqs, shard_ids = (
        field[~in_head] for field in (*windows, freqs, shard_ids)
    )
    unique_shards, sizes = np.unique(shard_ids, return_counts=True)

    local_scores = pa.table(
        [lengths, *sums, block["carried"]],
        ["n_tokens", "n_known", "base", "weight", "carried"],
    )
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), local_scores.schema
    ) as writer:
        writer.write_table(local_scores)
    block_id = block["row"][:1].to_numpy()
    return pa.record_batch(
        {
            "shard": np.append(
                unique_shards,
                to_shard_key(hash_windows(block_id[np.newaxis])) % n_shards,
            ),
            "block": np.repeat(block_id, len(unique_shards) + 1),
            "windows": pack_records([*windows, freqs], np.append(sizes, 0)),
            "users": pack_records(
                [text_indices[~is_scored]],
                np.append(np.add.reduceat(freqs, lengths_to_offsets(sizes)[:-1]), 0),
            ),
            "own": pa.array(
                [*[None] * len(unique_shards), sink.getvalue().to_pybytes()],
                pa.binary(),
            ),
        }
    )


def _score_shard_requests(
    requests: pa.Table, shard_weights: pa.Table, depth: int
) -> pa.Table:
    """Compute this shard's per-text partial scores (``sums``) for each row from :func:`_build_shard_requests`."""
    weights = _TreeWeights.of(shard_weights)
    responses = []
    for batch in _slice_packed_rows(requests, "users"):
        windows, (text_indices,) = unpack(batch["windows"], depth + 2), unpack(
            batch["users"], 1
        )
        scores = np.repeat(weights.gains(windows[:-1]), windows[-1], axis=1)
        hits = np.flatnonzero(scores.any(axis=0))
        request_indices = np.repeat(
            np.arange(len(batch)), packed_record_counts(batch["users"])
        )
        group_ids, group_keys = pd.factorize(
            request_indices[hits] << 32 | text_indices[hits]
        )
        n_known, base, weight = _sum_by_group(
            group_ids, scores.take(hits, axis=1), len(group_keys)
        )
        columns = [
            group_keys & 0xFFFFFFFF,
            n_known.astype(np.int64),
            base.view(np.int64),
            weight.view(np.int64),
        ]
        responses.append(
            pack_records(columns, np.bincount(group_keys >> 32, minlength=len(batch)))
        )
    return pa.table(
        {
            "block": requests["block"],
            "sums": pa.chunked_array(responses, pa.binary()),
            "own": requests["own"],
        }
    )


def _merge_shard_scores(responses: pa.Table) -> pa.Table:
    """Add the partial scores from all shards to a block's map-side scores."""
    local_scores = pa.ipc.open_stream(
        responses["own"].drop_null()[0].as_py()
    ).read_all()
    sums = np.stack(
        [local_scores[name].to_numpy() for name in ("n_known", "base", "weight")]
    )
    for batch in _slice_packed_rows(responses, "sums"):
        text_indices, n_known, base, weight = unpack(batch["sums"], 4)
        sums += _sum_by_group(
            text_indices,
            [n_known, base.view(np.float64), weight.view(np.float64)],
            len(local_scores),
        )
    return pa.table(
        [local_scores["n_tokens"], *sums, local_scores["carried"]],
        local_scores.column_names,
    )


def _sum_by_group(
    group_ids: np.ndarray, rows: Sequence[np.ndarray], n_groups: int
) -> np.ndarray:
    """Sum each row by group. Unlike ``bincount``, this uses pairwise summation to preserve precision on long texts."""
    order, sums = np.sort(
        group_ids.astype(np.int64) << 32 | np.arange(len(group_ids))
    ), np.zeros((len(rows), n_groups))
    order &= 0xFFFFFFFF
    group_starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))
    sums[:, group_ids[order[group_starts]]] = [
        np.add.reduceat(row[order], group_starts) for row in rows
    ]
    return sums


def _slice_packed_rows(table: pa.Table, packed_col: str) -> Iterator[pa.RecordBatch]:
    for batch in table.to_batches():
        yield from slice_by_size(
            batch, packed_record_counts(batch[packed_col]), _UNPACKED_RECORDS
        )


def _tokenize_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    tokens, lengths = zip(*map(_tokenize, block["text"].chunks))
    return np.concatenate(tokens), np.concatenate(lengths)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, lengths = word_hashes(pc.ascii_lower(texts))
    return np.insert(words.view(np.int64), np.cumsum(lengths), END), lengths + 1
