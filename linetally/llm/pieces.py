"""SentencePiece encoding with chunk deduplication and caching, plus decoding.

A chunk is a word with its leading whitespace markers. If no piece in the model spans a chunk
boundary, a text's token IDs are the concatenated IDs of its chunks, so each distinct chunk in the
corpus only needs to be encoded once:

1. Each task groups its texts into blocks and dictionary-encodes the chunks of each block.
2. The distinct chunks are hash-partitioned into shards. A shard encodes each new chunk and caches the result.
3. The token IDs are shuffled back to their blocks and reassembled in the original order.

A frequent word is shuffled once per block, which avoids hot keys, and no broadcast grows with the corpus.
"""

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from sentencepiece import SentencePieceProcessor

from linetally.llm.arrays import (
    to_list_array,
    texts_to_bytes,
    hash_spans,
    lengths_to_offsets,
    iter_text_blocks,
    bytes_to_texts,
)
from linetally.llm.corpus import null_to_empty, read_table
from linetally.operators.tasks import broadcast_object, register_pickle_by_value
from linetally.session import shuffle_partitions

register_pickle_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"
BLOCK_BYTES = 16 * 2**20
CHUNK_CACHE_BYTES = 256 * 2**20
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# A normalizer_spec message that disables the character map, dummy prefix and whitespace removal.
# Appending it to a serialized model overrides those three fields.
_WITHOUT_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# This byte never occurs in valid UTF-8.
_CHUNK_SEPARATOR = b"\xff"
# Blocks are few and large, so hash partitioning would cause skew. A golden-ratio stride distributes them evenly.
_STRIDE = 0.618034
# Approximate memory overhead of a Python dict entry with two byte strings, excluding their contents.
_ENTRY_BYTES = 120


def read_model(path: str | None = None) -> bytes:
    """Read a model (default: :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``) and validate that no piece spans chunks."""
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if SPACE_MARKER not in pieces or any(
        re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces
    ):
        raise ValueError(
            "this model's pieces can cross whitespace markers, so words cannot be segmented apart"
        )
    return model


def encode(
    docs: DataFrame,
    model: bytes,
    passthrough_cols: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
    table_bytes: int = CHUNK_CACHE_BYTES,
) -> DataFrame:
    """Return each row's ``passthrough_cols`` and the token ``ids`` of its full ``text``, without BOS or EOS.

    The IDs match the sentencepiece library exactly. ``round_trip`` adds the text ``decoded`` from them.
    Null or empty text produces no IDs. Rows are encoded independently, regardless of document ID, and
    other columns are ignored.

    There is one shard per shuffle partition, each caching up to roughly ``table_bytes`` of chunks. Once the
    cache is full, an uncached chunk is encoded once per block that contains it, with the same result.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)
    n_shards = shuffle_partitions(docs.sparkSession)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize = SentencePieceProcessor(model_proto=broadcast_model()).normalize
        partition_id = TaskContext.get().partitionId()
        for block_index, block in enumerate(iter_text_blocks(batches, block_bytes)):
            chunked = [
                _split_chunks([normalize(text) for text in texts.to_pylist()])
                for texts in block["text"].chunks
            ]
            row = _pack_block(
                f"{partition_id}-{block_index}", block["carried"], chunked, n_shards
            )
            target_partition = (
                partition_id + int(block_index * _STRIDE * n_shards)
            ) % n_shards
            yield row.append_column("task", pa.array([target_partition], pa.int32()))

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _ChunkCache(broadcast_model(), table_bytes)
        for batch in batches:
            responses = [cache.answer(request.as_py()) for request in batch["chunks"]]
            yield batch.drop_columns("chunks").append_column(
                "ids", pa.array(responses, pa.binary())
            )

    def assemble_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({})
        ids = _assemble_token_ids(
            block, responses, _ChunkCache(broadcast_model(), room=0)
        )
        decoded = (
            {
                "decoded": _decode(
                    ids, SentencePieceProcessor(model_proto=broadcast_model())
                )
            }
            if round_trip
            else {}
        )
        return pa.table({"carried": block["carried"][0].values, "ids": ids, **decoded})

    texts = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        null_to_empty("text").alias("text"),
    )
    passthrough_type = texts.schema["carried"].dataType
    block_fields = (
        "block string, requests array<struct<shard: int, chunks: binary>>, "
        "tiers binary, numbers binary, lengths array<bigint>"
    )
    block_schema = (
        StructType.fromDDL(block_fields)
        .add("carried", ArrayType(passthrough_type))
        .add("task", "integer")
    )
    blocks = texts.mapInArrow(build_blocks, block_schema)
    requests = blocks.select("task", "block", F.inline("requests")).repartitionById(
        n_shards, "shard"
    )
    responses = requests.mapInArrow(
        encode_chunks, "task int, block string, shard int, ids binary"
    )
    blocks, responses = (
        df.repartitionById(n_shards, "task").groupBy("task", "block")
        for df in (blocks, responses)
    )
    schema = StructType.fromDDL("ids array<int>" + ", decoded string" * round_trip).add(
        "carried", passthrough_type
    )
    return (
        blocks.cogroup(responses)
        .applyInArrow(assemble_block, schema)
        .select("carried.*", *schema.names[:-1])
    )


def decode(spark: SparkSession, model: bytes, ids: Column | str) -> Column:
    """Decode an array of token IDs with sentencepiece. Null and empty arrays decode to an empty string."""
    broadcast_model = broadcast_object(spark, model)

    def decode_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=broadcast_model())
        return (_decode(column, processor) for column in columns)

    return F.arrow_udf(decode_batches, "string")(
        F.coalesce(ids, F.array()).cast("array<int>")
    )


def run_piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and SHA-256 digests of both results."""
    return encode(
        read_table(spark, data_dir, "documents"),
        read_model(model_path),
        round_trip=True,
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


class _ChunkCache:
    """Cache of sentinel-terminated token IDs by chunk. Holds about ``room`` bytes and never evicts."""

    def __init__(self, model: bytes, room: int) -> None:
        self.processor = SentencePieceProcessor(
            model_proto=model + _WITHOUT_NORMALIZATION
        )
        self.closer = self.processor.vocab_size()
        self.id_type = "H" if self.closer < 2**16 else "I"
        self.known: dict[bytes, bytes] = {}
        self.room = room

    def answer(self, request: bytes) -> bytes:
        """Encode a compressed list of distinct chunks and return their compressed token IDs."""
        chunks = zstandard.decompress(request).split(_CHUNK_SEPARATOR)
        encoded = list(map(self.known.get, chunks))
        cache_misses = [i for i, entry in enumerate(encoded) if entry is None]
        for i, ids in zip(
            cache_misses,
            self.processor.encode([chunks[i] for i in cache_misses], num_threads=1),
        ):
            encoded[i] = array(self.id_type, [*ids, self.closer]).tobytes()
            if self.room > 0:
                self.known[chunks[i]] = encoded[i]
                self.room -= len(chunks[i]) + len(encoded[i]) + _ENTRY_BYTES
        return zstandard.compress(b"".join(encoded))

    def unpack(self, responses: Sequence[bytes]) -> pa.ListArray:
        """Decompress the responses into one list of token IDs per chunk."""
        flat_ids = np.frombuffer(
            b"".join(map(zstandard.decompress, responses)), self.id_type
        )
        ends = np.flatnonzero(flat_ids == self.closer)
        return to_list_array(
            np.delete(flat_ids, ends).astype(np.int32), np.diff(ends, prepend=-1) - 1
        )


def _split_chunks(normalized: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts, with markers replaced by spaces, and the chunk count per text."""
    data, offsets = texts_to_bytes(
        pa.array([text.replace(SPACE_MARKER, " ") for text in normalized], pa.string())
    )
    is_marker = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return bytes_to_texts(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _pack_block(
    id_prefix: str,
    passthrough: pa.ChunkedArray,
    chunked: Sequence[tuple[pa.Array, np.ndarray]],
    n_shards: int,
) -> pa.RecordBatch:
    """Pack a block into one row, sorting and dictionary-encoding its chunks to improve compression."""
    encoded = pa.concat_arrays([chunks for chunks, _ in chunked]).dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), texts_to_bytes(
        encoded.dictionary
    )
    shards = (
        hash_spans(data, offsets[:-1], np.diff(offsets)) % np.uint64(n_shards)
    ).astype(np.int32)
    lexical_order = pc.sort_indices(encoded.dictionary).to_numpy()
    order = lexical_order[np.argsort(shards[lexical_order], kind="stable")]

    sorted_chunks = encoded.dictionary.take(order).cast(pa.binary())
    digest = xxhash.xxh3_128()
    requests = []
    for shard, start, count in zip(
        *np.unique(shards[order], return_index=True, return_counts=True)
    ):
        chunks = zstandard.compress(
            _CHUNK_SEPARATOR.join(sorted_chunks.slice(start, count).to_pylist())
        )
        requests.append((shard, chunks))
        digest.update(chunks)

    freq_buckets = np.log2(np.bincount(codes)[order]).astype(np.int8)
    ranks = np.empty(len(order), "<u4")
    ranks[order[_argsort_by_frequency(freq_buckets)]] = np.arange(len(order))
    byte_planes = ranks[codes].view(np.uint8).reshape(-1, 4).T
    return pa.record_batch(
        {
            "block": [f"{id_prefix}-{digest.hexdigest()}"],
            "requests": pa.array(
                [requests],
                pa.list_(pa.struct({"shard": pa.int32(), "chunks": pa.binary()})),
            ),
            "tiers": [zstandard.compress(freq_buckets.tobytes())],
            "numbers": [zstandard.compress(byte_planes.tobytes(), 1)],
            "lengths": [np.concatenate([lengths for _, lengths in chunked])],
            "carried": pa.ListArray.from_arrays(
                [0, len(passthrough)], passthrough.combine_chunks()
            ),
        }
    )


def _assemble_token_ids(
    block: pa.Table, responses: pa.Table, cache: _ChunkCache
) -> pa.ListArray:
    """Reassemble the token IDs of each text in a block from the shard responses.

    The input is scanned twice: once for the blocks and once for their requests. If the row order changes
    between scans, the digests in the block IDs no longer match and the block falls back to encoding locally.
    """
    (row,) = block.drop_columns("carried").to_pylist()
    ids_by_shard = dict(
        zip(responses["shard"].to_pylist(), responses["ids"].to_pylist())
    )
    ids = cache.unpack(
        [
            ids_by_shard.get(req["shard"]) or cache.answer(req["chunks"])
            for req in row["requests"]
        ]
    )
    freq_buckets = np.frombuffer(zstandard.decompress(row["tiers"]), np.int8)
    ranks = (
        np.frombuffer(zstandard.decompress(row["numbers"]), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<u4")
    )
    by_position = ids.take(_argsort_by_frequency(freq_buckets)).take(ranks)
    return pa.ListArray.from_arrays(
        by_position.offsets.take(lengths_to_offsets(row["lengths"])), by_position.values
    )


def _argsort_by_frequency(freq_buckets: np.ndarray) -> np.ndarray:
    return np.argsort(-freq_buckets, kind="stable")


def _decode(ids: pa.ListArray, processor: SentencePieceProcessor) -> pa.Array:
    return pa.array(
        [processor.decode(row.values.to_numpy()) for row in ids], pa.string()
    )
