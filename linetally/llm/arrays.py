"""Vectorized NumPy helpers for texts and ragged arrays, used by operators that run inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linetally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Bytes of text a task processes at a time, chosen to keep temporary arrays small and in the CPU cache.
SLICE_BYTES = 2**20
# The increment and the two multipliers of SplitMix64.
GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN
    values ^= values >> np.uint64(30)
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def slice_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into non-empty slices that exceed ``target_size`` by at most their last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(row_sizes)[:-1] // target_size, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about :data:`SLICE_BYTES`, sized by the non-null ``text`` column plus ``row_bytes`` per row."""
    for batch in batches:
        yield from slice_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy() + row_bytes, SLICE_BYTES
        )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Buffer rows into tables of about ``target_bytes`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch_slice in iter_text_slices(batches):
        buffer.append(batch_slice)
        buffered_bytes += batch_slice.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array without copying the bytes. The inverse of :func:`texts_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of an array, reading eight bytes at a time."""
    padded_bytes = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    starts = starts * data.itemsize
    lengths = lengths * data.itemsize
    uint64_windows = np.ndarray(
        len(padded_bytes) - 7, "<u8", padded_bytes, strides=(1,)
    )
    chunk_counts = (lengths + 7) >> 3
    span_idx, chunk_idx = expand_run_indices(chunk_counts)
    remaining_bytes = lengths[span_idx] - 8 * chunk_idx
    chunks = (
        uint64_windows[starts[span_idx] + 8 * chunk_idx]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN),
        lengths_to_offsets(chunk_counts)[:-1],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in non-null texts, in order, and the word count of each text."""
    data, offsets = texts_to_bytes(texts)
    delimited = np.insert(data, offsets, 0x20)
    in_word = (delimited != 0x20) & ((delimited < 0x09) | (delimited > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    first_word_idx = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return hash_spans(delimited, starts, ends - starts), np.diff(first_word_idx)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
