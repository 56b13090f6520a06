"""Weighted MinHash signatures of word shingles using DartMinHash (Christiani, 2020).

A shingle's weight is its occurrence count, and its region is that many unit-width strips along a rank
axis. Darts are hash-seeded points drawn on the strips from a Poisson process shared by all texts. Each
dart maps to one coordinate of the signature, which keeps the minimum-rank dart within the text's
regions. Two texts agree on a coordinate with probability equal to their weighted Jaccard similarity.
Only about k log k darts are needed for k coordinates, so n shingles cost O(n + k log k) rather than O(n k).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.llm.arrays import (
    GOLDEN,
    SLICE_BYTES,
    to_list_array,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    expand_run_indices,
    word_hashes,
)
from linetally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Poisson(1) inverse CDF table: maps 16 bits of a unit square's hash to its number of darts.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
# Per-row overhead: the darts of any text, however short, use about as much memory as this many bytes of text.
_ROW_BYTES = 4096


@dataclass(frozen=True)
class Shingler:
    """Represents texts as weighted sets of lowercase shingles of ``width`` consecutive words.

    A text with fewer words, or none, has a single shingle. All methods require non-null text columns.
    """

    width: int = 5

    def strips(self, text: Column | str) -> Column:
        """Return one distinct hash per shingle occurrence. Jaccard on these equals weighted Jaccard on the texts."""

        def compute_strips(texts: pa.Array) -> pa.Array:
            strips, strip_counts = hash_weighted_shingles(texts, self.width)
            return to_list_array(strips.view(np.int64), strip_counts)

        return _apply_sliced_udf(compute_strips, "array<bigint>", text)

    def band_keys(self, text: Column | str, n_bands: int, rows_per_band: int) -> Column:
        """Return one hash per LSH band of ``rows_per_band`` coordinates of the text's signature."""

        def compute_band_keys(texts: pa.Array) -> pa.Array:
            signatures = compute_minhash_signatures(
                *hash_weighted_shingles(texts, self.width), n_bands * rows_per_band
            )
            keys = (
                mix64(signatures.view(np.uint64)).reshape(-1, rows_per_band).sum(axis=1)
            )
            return to_list_array(keys.view(np.int64), np.full(len(texts), n_bands))

        return _apply_sliced_udf(compute_band_keys, "array<bigint>", text)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Compute the exact weighted Jaccard similarity of two texts."""

        def compute_jaccard(*text_arrays: pa.Array) -> pa.Array:
            (strips_a, counts_a), (strips_b, counts_b) = (
                hash_weighted_shingles(texts, self.width) for texts in text_arrays
            )
            is_shared = pd.Index(_salt_hashes_by_text(strips_a, counts_a)).isin(
                _salt_hashes_by_text(strips_b, counts_b)
            )
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(counts_a)[:-1], dtype=np.int64
            )
            return pa.array(
                intersection_sizes / (counts_a + counts_b - intersection_sizes)
            )

        return _apply_sliced_udf(compute_jaccard, "double", left, right)


def hash_weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one strip hash per shingle occurrence, grouped by text, and each text's strip count (total weight)."""
    words, n_words = word_hashes(pc.utf8_lower(texts))
    padded_lengths = np.maximum(n_words, width)
    words = np.insert(words, np.repeat(np.cumsum(n_words), padded_lengths - n_words), 0)
    rolling_hashes = words[: len(words) - width + 1]
    for shift in range(1, width):
        rolling_hashes = (
            rolling_hashes * GOLDEN + words[shift : shift + len(rolling_hashes)]
        )
    strip_counts = padded_lengths - width + 1
    text_idx, position = expand_run_indices(strip_counts)
    shingles = mix64(
        rolling_hashes[lengths_to_offsets(padded_lengths)[text_idx] + position]
    )

    # factorize assigns codes in order of first appearance, which preserves the order of the texts.
    codes, unique_shingles = pd.factorize(_salt_hashes_by_text(shingles, strip_counts))
    unique_shingles[codes] = shingles
    shingle_idx, occurrence_idx = expand_run_indices(np.bincount(codes))
    return unique_shingles[shingle_idx] + occurrence_idx.astype(np.uint64), strip_counts


def compute_minhash_signatures(
    strips: np.ndarray, strip_counts: np.ndarray, signature_length: int
) -> np.ndarray:
    """Return the minimum dart rank for each text and signature coordinate. The rank also identifies the dart."""
    min_ranks = np.full((len(strip_counts), signature_length), np.inf)
    text_idx = np.repeat(np.arange(len(strip_counts)), strip_counts)
    rank_limit = signature_length * (math.log(signature_length) + 2) / strip_counts
    while len(strips):
        strip_idx, rank_floor = expand_run_indices(
            np.ceil(rank_limit).astype(np.int64)[text_idx]
        )
        square_hashes = mix64(strips[strip_idx] + rank_floor.astype(np.uint64) * GOLDEN)
        square_idx, dart_idx = expand_run_indices(
            _POISSON_DART_COUNTS[square_hashes >> np.uint64(48)]
        )
        dart_hashes = mix64(square_hashes[square_idx] + dart_idx.astype(np.uint64))
        dart_text_idx = text_idx[strip_idx[square_idx]]
        rank = rank_floor[square_idx] + (dart_hashes >> np.uint64(11)) / 2.0**53
        coordinate = (dart_hashes.view(np.int64) & 0xFFFFFFFF) * signature_length >> 32
        np.minimum.at(
            min_ranks.reshape(-1), dart_text_idx * signature_length + coordinate, rank
        )
        # All squares below a text's rank limit were scanned, so only texts with an empty coordinate need a higher limit.
        needs_retry = np.isinf(min_ranks).any(axis=1)[text_idx]
        strips = strips[needs_retry]
        text_idx = text_idx[needs_retry]
        rank_limit = np.ceil(rank_limit) * 2
    return min_ranks


def _salt_hashes_by_text(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Salt each hash with its text index so that hashes only match within the same text."""
    return hashes ^ np.repeat(mix64(np.arange(len(counts), dtype=np.uint64)), counts)


def _apply_sliced_udf(
    func: Callable[..., pa.Array], result_type: str, *texts: Column | str
) -> Column:
    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), [str(n) for n in range(len(columns))])
        row_sizes = (
            sum(pc.binary_length(column).to_numpy() for column in columns) + _ROW_BYTES
        )
        return pa.concat_arrays(
            [
                func(*batch_slice.columns)
                for batch_slice in slice_by_size(batch, row_sizes, SLICE_BYTES)
            ]
        )

    return F.arrow_udf(apply, result_type)(*texts)
