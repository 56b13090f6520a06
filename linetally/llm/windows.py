"""Compact encoding for shuffling all n-grams of a corpus in a few bytes per token.

N-grams that start at the same token are shuffled together as prefixes of a single window (Berberich and
Bedathur, 2013). An n-gram's shard key is a hash of its first two tokens. To avoid skew, the next token is added
while all tokens so far are common words, which spreads a frequent bigram's n-grams across all shards. Prefixes
shorter than the hashed prefix are emitted as separate windows.

Tokens are integer codes; lower codes are more frequent. Windows are matrix columns, padded with :data:`PAD`.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linetally.llm.arrays import GOLDEN, lengths_to_offsets
from linetally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

END, PAD = 0, 1
# Codes below this threshold count as common words. Affects only shard balance, never results.
COMMON_CODES = 32


def extract_windows(
    codes: np.ndarray, valid_mask: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return windows covering each n-gram of 2 to ``width`` valid tokens in a text once, and their start offsets."""
    padded = np.append(np.where(valid_mask, codes, PAD), np.full(width, PAD))
    starts = np.flatnonzero(
        valid_mask & (codes != END) & (padded[1 : len(codes) + 1] != PAD) & (width > 1)
    )
    windows = np.stack([padded[starts + offset] for offset in range(width)])
    window_parts = [windows]
    start_parts = [starts]
    all_common = _is_common(windows[0])
    for length in range(2, width):
        windows[length, (windows[length - 1] == END) | (windows[length - 1] == PAD)] = (
            PAD
        )
        all_common &= _is_common(windows[length - 1])
        split_indices = np.flatnonzero(all_common & (windows[length] != PAD))
        window_parts.append(windows.take(split_indices, axis=1))
        window_parts[-1][length:] = PAD
        start_parts.append(starts[split_indices])
    return np.hstack(window_parts), np.concatenate(start_parts)


def iter_sequence_keys(windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n starting at 1, yield the indices of the windows that carry an n-gram, and those n-grams' keys."""
    window_lengths = (windows != PAD).sum(
        axis=0, dtype=np.min_scalar_type(len(windows))
    )
    keys = np.zeros(len(window_lengths), np.int64)
    all_common = np.ones(len(window_lengths), bool)
    for length, codes in enumerate(windows, 1):
        keys = _extend_keys(keys, codes)
        all_common &= _is_common(codes)
        indices = np.flatnonzero(
            (window_lengths == length)
            | ((window_lengths > length) & ~all_common & (length > 1))
        )
        yield indices, keys[indices]


def hash_windows(windows: np.ndarray) -> np.ndarray:
    """Hash each full window to a 64-bit key."""
    keys = np.zeros(windows.shape[1], np.int64)
    for codes in windows:
        keys = np.where(codes == PAD, keys, _extend_keys(keys, codes))
    return keys


def to_shard_key(keys: np.ndarray) -> np.ndarray:
    """Derive each window's shard key from the key of its shortest n-gram."""
    return (keys & 0x7FFFFFFF).astype(np.int32)


def partition_windows(
    windows: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort windows by shard and run-length encode them. Return the order and each run's window, count and shard."""
    keys, shard_ids = _compute_keys_and_shards(windows, n_shards)
    # Pack shard, first code (helps compression), key and index into one integer: sort is much faster than argsort.
    shard_bits = n_shards.bit_length()
    index_mask = 2 ** len(keys).bit_length() - 1
    order = (
        np.minimum(windows[0].view(np.uint64), 2**14 - 1).view(np.int64) << 49
    ) | (keys & (2**49 - 1))
    order = (shard_ids.astype(np.int64) << (63 - shard_bits)) | (order >> shard_bits)
    order = np.sort((order & ~index_mask) | np.arange(len(keys))) & index_mask
    keys = keys[order]
    run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    first_indices = order[run_starts]
    return (
        order,
        windows.take(first_indices, axis=1),
        np.diff(run_starts, append=len(keys)),
        shard_ids[first_indices],
    )


def pack_records(fields: Sequence[np.ndarray], run_lengths: np.ndarray) -> pa.Array:
    """Serialize each consecutive run of records with 64-bit fields into one binary value.

    Each value holds the record count followed by the compressed records, with bytes grouped by significance.
    """
    codec, packed = pa.Codec("zstd"), []
    for start, end in pairwise(lengths_to_offsets(run_lengths).tolist()):
        run = np.array([field[start:end] for field in fields], np.int64)
        byte_planes = run.view(np.uint8).reshape(-1, 8).T.copy()
        packed.append(
            (end - start).to_bytes(4)
            + codec.compress(byte_planes.ravel(), asbytes=True)
        )
    return pa.array(packed, pa.binary())


def unpack(packed: pa.Array | pa.ChunkedArray, n_fields: int) -> np.ndarray:
    """Deserialize the output of :func:`pack_records` into a matrix with one row per field."""
    codec = pa.Codec("zstd")
    offsets = lengths_to_offsets(packed_record_counts(packed)).tolist()
    fields = np.zeros((n_fields, offsets[-1], 8), np.uint8)
    for value, (start, end) in zip(packed.to_pylist(), pairwise(offsets)):
        byte_planes = np.frombuffer(
            codec.decompress(value[4:], 8 * n_fields * (end - start)), np.uint8
        )
        for byte_index, plane in enumerate(
            byte_planes.reshape(8, n_fields, end - start)
        ):
            fields[:, start:end, byte_index] = plane
    return fields.view(np.int64)[:, :, 0]


def packed_record_counts(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of records in each packed value."""
    return np.array(
        [
            int.from_bytes(header)
            for header in pc.binary_slice(packed, 0, 4).to_pylist()
        ],
        np.int64,
    )


def _compute_keys_and_shards(
    windows: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's key (from its longest n-gram) and shard (from its shortest n-gram)."""
    keys = np.empty(windows.shape[1], np.int64)
    shard_keys = np.full(windows.shape[1], -1, np.int32)
    for indices, ngram_keys in iter_sequence_keys(windows):
        keys[indices], is_shortest = ngram_keys, shard_keys[indices] < 0
        shard_keys[indices[is_shortest]] = to_shard_key(ngram_keys[is_shortest])
    return keys, shard_keys % n_shards


def _extend_keys(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    keys = (keys ^ codes).view(np.uint64)
    keys *= GOLDEN
    keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _is_common(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.uint64) < COMMON_CODES
