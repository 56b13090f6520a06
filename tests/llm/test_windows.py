"""Tests for extracting, partitioning and packing windows of synthetic token codes."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from linetally.llm.windows import (
    END,
    extract_windows,
    partition_windows,
    hash_windows,
    pack_records,
    packed_record_counts,
    iter_sequence_keys,
    unpack,
)


@pytest.mark.parametrize("width", [1, 2, 4, 6])
def test_each_ngram_is_counted_once_in_a_single_shard(width):
    codes = np.append(
        np.random.default_rng(1).choice(
            [END, 2, 2, 3, 3, 500, 501, -(2**60), 777], 2000
        ),
        END,
    )
    ngram_counts = Counter(
        tuple(codes[start : start + length])
        for length in range(2, width + 1)
        for start in range(len(codes) - length + 1)
    )
    valid_counts = {
        ngram: n
        for ngram, n in ngram_counts.items()
        if END not in ngram[:-1] and 777 not in ngram
    }
    expected = {
        hash_windows(np.array(ngram)[:, np.newaxis])[0]: [n]
        for ngram, n in valid_counts.items()
    }
    assert len(expected) == len(valid_counts)

    _, windows, window_counts, shard_ids = partition_windows(
        extract_windows(codes, codes != 777, width)[0], 7
    )
    counts_by_key = defaultdict(Counter)
    for window_indices, keys in iter_sequence_keys(windows):
        for window_index, key in zip(window_indices, keys):
            counts_by_key[key][shard_ids[window_index]] += window_counts[window_index]
    assert {
        key: list(by_shard.values()) for key, by_shard in counts_by_key.items()
    } == expected


def test_ngrams_with_frequent_bigram_prefix_do_not_skew_shards():
    codes = np.array(
        [(2, 3, rare_code, END) for rare_code in range(1000, 21_000)]
    ).ravel()
    shard_sizes = np.bincount(
        partition_windows(extract_windows(codes, np.ones(len(codes), bool), 4)[0], 50)[
            3
        ]
    )
    assert shard_sizes.max() < 1.2 * shard_sizes.mean()


def test_pack_and_unpack_round_trip():
    fields = np.array([[0, 255, 256, -1, 2**63 - 1], [-(2**63), 1, 2**40, 7, 0]])
    packed = pack_records(fields, np.array([2, 0, 3]))
    assert packed_record_counts(packed).tolist() == [2, 0, 3]
    assert unpack(packed, 2).tolist() == fields.tolist()
    assert unpack(packed[1:], 2).tolist() == fields[:, 2:].tolist()
    assert unpack(packed[1:2], 2).shape == (2, 0)
