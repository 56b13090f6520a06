"""Resample a corpus's sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source's target sets the expected number of copies of each of its documents, e.g. 1.4. Rounding each
document independently would accumulate random error and miss the target. Instead, pairs of documents
randomly exchange their residual words until one has an integer copy count, preserving both their sum and
each one's expectation. The one residual left in each group moves up a reduction tree.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.numbers import total, integer_divide
from linetally.llm.bloom import BloomFilter
from linetally.llm.corpus import with_matching_key, read_table, row_key, word_count
from linetally.operators.joins import lookup_join
from linetally.operators.ordered import range_partition_groups, group_row_number
from linetally.operators.skew import expand_ranges
from linetally.operators.tasks import register_pickle_by_value
from linetally.sources.scratch import materialize, scratch_scope

register_pickle_by_value(__name__)

# Adds a non-negative ``weight`` column to a DataFrame with ``source`` and ``source_size``.
WeightAssigner = Callable[[DataFrame], DataFrame]

# Maximum number of copies of one document written by a single task.
_COPIES_PER_TASK = 4096


def round_robin_weights(weight_cycle: Sequence[float]) -> WeightAssigner:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = (
            range_partition_groups(sources, [], [F.asc_nulls_last("source")])
            .with_columns(place=group_row_number())
            .rows
        )
        weight_index = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
        return ranked.withColumn(
            "weight",
            F.get(F.lit([float(weight) for weight in weight_cycle]), weight_index),
        ).drop("place")

    return assign_weights


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightAssigner:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""
    weight_cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*weight_cases, F.lit(float(others)))
    )


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating a budget of ``share`` times the corpus word count across sources by weight.

    Each source is capped at ``max_repeats`` times its own word count. ``fan_in`` is the number of
    residuals processed per node of the reduction tree.
    """

    weights: WeightAssigner = round_robin_weights((5, 2, 1))
    share: float = 1.5
    max_repeats: int = 2
    seed: int = 0
    fan_in: int = 4096

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("a reduction tree needs a fan-in of at least 2")


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Resample ``docs`` to the copy counts reported by :func:`build_mix_report`, preserving all columns."""
    plan = _build_sampling_plan(docs, config).select("key", "copies")
    keyed_docs = with_matching_key(docs, plan)
    regular_docs = keyed_docs.dropDuplicates(["key"]).join(
        plan.where(F.col("copies").between(1, _COPIES_PER_TASK)), "key"
    )
    # Select the few heavily replicated rows with a Bloom filter to avoid shuffling the other texts twice.
    hot_keys = plan.where(F.col("copies") > _COPIES_PER_TASK)
    hot_docs = (
        BloomFilter.of(hot_keys, "key")
        .split(keyed_docs)[0]
        .dropDuplicates(["key"])
        .join(hot_keys, "key")
    )
    regular_copies = regular_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    hot_copies = expand_ranges(
        hot_docs, F.lit(1), F.col("copies"), "copy", ["key"], _COPIES_PER_TASK
    )
    return regular_copies.select("row").union(hot_copies.select("row")).select("row.*")


def build_mix_report(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, source`` per input row. Sizes are in words.

    A source's total ``taken`` differs from its target by at most half the size of one of its documents. The
    result is deterministic for the given rows and seed, regardless of row order or partitioning.

    A null source is treated as a regular source. Null and empty texts have size 0 and are never sampled.
    Ids may be null or duplicated; duplicate rows are counted individually and split their copies evenly.
    Other columns are ignored, and empty input produces an empty result.
    """
    rows = expand_ranges(
        _build_sampling_plan(docs, config),
        F.lit(0),
        F.col("repeats") - 1,
        "repeat",
        ["key"],
    )
    copies = integer_divide(F.col("copies") + F.col("repeat"), F.col("repeats"))
    sampled_words = (copies * F.col("size")).alias("taken")
    return rows.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def compute_source_targets(
    sources: DataFrame, budget_ratio: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``source_size`` and ``weight``.

    Any allocation above a source's ``max_repeats`` cap is redistributed by weight until no source exceeds its cap.
    """
    max_words = F.col("source_size").cast("double") * max_repeats
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        remaining_budget = total("source_size") * budget_ratio - total(
            F.when(is_capped, max_words)
        )
        uncapped_weight = total(F.when(~is_capped, F.col("weight")))
        n_capped, words, weight = sources.agg(
            F.count_if(is_capped), remaining_budget, uncapped_weight
        ).first()
        if n_capped == prev_n_capped or not weight:
            return sources.withColumn(
                "target", F.least(max_words, F.col("weight") * words_per_weight)
            )
        words_per_weight = max(words_per_weight, words / weight)
        prev_n_capped = n_capped


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources 5:2:1 to 150% of the corpus size and report the words sampled from each document."""
    return build_mix_report(read_table(spark, data_dir, "documents"))


def _build_sampling_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per distinct document with its input count (``repeats``) and total output ``copies``."""
    with scratch_scope(docs.sparkSession) as materialize_result:
        doc_sizes = docs.select(
            row_key().alias("key"), "source", word_count("text").alias("size")
        )
        unique_docs = materialize(
            doc_sizes.groupBy("key", "source", "size").agg(
                F.count("*").alias("repeats")
            )
        )
        sources = unique_docs.groupBy("source").agg(
            F.sum(F.col("size") * F.col("repeats")).alias("source_size"),
            F.ceil(F.count("*") / config.fan_in).alias("leaves"),
        )
        sources = materialize(config.weights(materialize(sources)))
        targets = compute_source_targets(sources, config.share, config.max_repeats)

        null_safe_key = {"source": F.struct("source")}
        joined = lookup_join(
            unique_docs.withColumns(null_safe_key),
            targets.withColumns(null_safe_key),
            ["source"],
        )
        expected_copies = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size") * F.col("repeats")
        ).otherwise(0.0)
        seeded_hash = F.xxhash64(F.lit(config.seed), "key")
        residuals = joined.select(
            *["key", "source.source", "size", "repeats", "source_size", "target"],
            seeded_hash.alias("ticket"),
            F.pmod(seeded_hash, "leaves").alias("node"),
            F.floor(expected_copies).alias("copies"),
            ((expected_copies - F.floor(expected_copies)) * F.col("size")).alias(
                "open_words"
            ),
        )
        return materialize_result(
            _round_copies_hierarchically(
                residuals, sources.agg(F.max("leaves")).first()[0] or 1, config.fan_in
            )
        )


def _round_copies_hierarchically(
    residuals: DataFrame, n_nodes: int, fan_in: int
) -> DataFrame:
    """Round the residual ``open_words`` into integer ``copies``. ``n_nodes`` is the maximum leaf count of any source."""
    rounded_levels: list[DataFrame] = []
    while True:
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64("ticket", F.lit(len(rounded_levels))), 11)
            / 2.0**53
        )
        level_input = residuals.withColumn("draw", uniform_draw)
        level_output = materialize(
            level_input.groupBy("source", "node").applyInArrow(
                _pivotal_sample, level_input.schema.toNullable()
            )
        )
        rounded_levels.append(level_output.where(F.col("open_words") == 0))
        residuals = level_output.where(F.col("open_words") > 0).withColumn(
            "node", integer_divide(F.col("node"), fan_in)
        )
        if n_nodes == 1:
            break
        n_nodes = math.ceil(n_nodes / fan_in)
    # A source's final residual cannot be paired, so round it to the nearest whole copy.
    rounded_levels.append(
        residuals.withColumn(
            "copies",
            F.col("copies") + F.floor(F.col("open_words") / F.col("size") + 0.5),
        )
    )
    return reduce(DataFrame.unionByName, rounded_levels).drop(
        "ticket", "node", "open_words", "draw"
    )


def _pivotal_sample(node: pa.Table) -> pa.Table:
    """Apply pivotal sampling to one node of the reduction tree, leaving at most one nonzero residual."""
    node = node.sort_by("ticket")
    sizes, residuals, copies, draws = (
        node[name].to_pylist() for name in ("size", "open_words", "copies", "draw")
    )
    pending_rows = (row for row, residual in enumerate(residuals) if residual > 0)
    pivot = next(pending_rows, None)
    for candidate in pending_rows:
        gain = min(sizes[pivot] - residuals[pivot], residuals[candidate])
        loss = min(sizes[candidate] - residuals[candidate], residuals[pivot])
        recipient, donor = (
            (pivot, candidate)
            if draws[candidate] * (gain + loss) < loss
            else (candidate, pivot)
        )
        combined_residual = residuals[pivot] + residuals[candidate]
        if combined_residual >= sizes[recipient]:
            copies[recipient] += 1
            residuals[recipient], residuals[donor], pivot = (
                0.0,
                combined_residual - sizes[recipient],
                donor,
            )
        else:
            residuals[recipient], residuals[donor], pivot = (
                combined_residual,
                0.0,
                recipient,
            )
    unchanged = node.drop_columns(["copies", "open_words"])
    return unchanged.append_column("copies", [copies]).append_column(
        "open_words", [residuals]
    )
