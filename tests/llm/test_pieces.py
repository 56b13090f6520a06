"""Compare chunk-cached encoding with the sentencepiece library's encoding of whole texts."""

import hashlib
import random

import pytest
import zstandard
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from linetally.llm.pieces import (
    _ChunkCache,
    decode,
    encode,
    read_model,
    run_piece_round_trip,
)
from linetally.sources.inline import from_rows
from tests.llm.support import documents, executed_plan, edge_case_documents
from tests.support import get_dataset_path, sort_rows, rows_of

# Serialised model fields: whitespace removal without a dummy prefix, and an extra piece "a▁b".
REMOVE_EXTRA_WHITESPACES_SPEC = b"\x1a\x04\x18\x00\x20\x01"
CROSS_WORD_PIECE = b"\x0a\x07\x0a\x05" + "a▁b".encode()


def rows():
    rng = random.Random(10)
    parts = [
        " ",
        " ",
        "  ",
        " " * 19,
        "▁",
        "\n",
        "\r\n",
        "\t",
        "the",
        "ing",
        "É",
        "語",
        "😀",
        "\x00",
        "</s>",
        "7",
        ".",
    ]
    return [
        *enumerate(
            "".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)
        ),
        *edge_case_documents(),
    ]


def expected(model, input_rows):
    processor = SentencePieceProcessor(model_proto=model)
    return sort_rows(
        (doc_id, ids := processor.encode(text or ""), processor.decode(ids))
        for doc_id, text in input_rows
    )


@pytest.mark.parametrize(
    "change, block_bytes",
    [(b"", 2**24), (b"", 1), (REMOVE_EXTRA_WHITESPACES_SPEC, 2**24)],
)
def test_ids_and_decoded_texts_match_sentencepiece(cluster_like, change, block_bytes):
    model = read_model() + change
    encoded_df = encode(
        documents(cluster_like, rows()), model, round_trip=True, block_bytes=block_bytes
    )
    assert rows_of(encoded_df) == expected(model, rows())


def test_full_chunk_cache_stops_growing_and_returns_same_results():
    small_cache = _ChunkCache(read_model(), room=2000)
    large_cache = _ChunkCache(read_model(), room=2**20)
    for start in (0, 250, 0):
        request = zstandard.compress(
            b"\xff".join(f" word{n}".encode() for n in range(start, start + 500))
        )
        assert small_cache.answer(request) == large_cache.answer(request)
    assert 0 < len(small_cache.known) < 20 and len(large_cache.known) == 750


def test_ids_do_not_depend_on_chunk_cache_size(spark):
    encoded_df = encode(
        documents(spark, rows()),
        read_model(),
        round_trip=True,
        block_bytes=1,
        table_bytes=1000,
    )
    assert rows_of(encoded_df) == expected(read_model(), rows())


def test_encode_handles_nondeterministic_row_order(spark):
    def permute_rows(batches):
        return (
            batch.take(random.SystemRandom().sample(range(len(batch)), len(batch)))
            for batch in batches
        )

    docs_df = documents(spark, rows()).select("doc_id", "text")
    encoded_df = encode(docs_df.mapInArrow(permute_rows, docs_df.schema), read_model())
    assert rows_of(
        encoded_df.withColumn("decoded", decode(spark, read_model(), "ids"))
    ) == expected(read_model(), rows())


def test_round_trip_digests_match_sentencepiece_on_sample_documents(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = get_dataset_path("sf0.001")
    doc_rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    encoded_rows = expected(read_model(), doc_rows)
    digests = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in encoded_rows
    ]
    assert rows_of(run_piece_round_trip(spark, data_dir)) == digests


def test_encode_and_decode_handle_empty_and_null_input(spark):
    assert encode(documents(spark, []), read_model()).isEmpty()
    assert rows_of(encode(documents(spark, [(1, None), (2, "")]), read_model())) == [
        (1, []),
        (2, []),
    ]
    empty_ids_df = from_rows(spark, [(None,), ([],)], "ids array<int>")
    assert rows_of(empty_ids_df.select(decode(spark, read_model(), F.col("ids")))) == [
        ("",),
        ("",),
    ]


def test_read_model_rejects_pieces_that_cross_word_boundaries(tmp_path):
    (tmp_path / "crossing.model").write_bytes(read_model() + CROSS_WORD_PIECE)
    with pytest.raises(ValueError, match="cross"):
        read_model(str(tmp_path / "crossing.model"))


def test_blocks_requests_and_responses_are_each_shuffled_once(spark):
    plan = executed_plan(run_piece_round_trip(spark, get_dataset_path("sf0.001")))
    assert plan.partition("== Initial Plan ==")[0].count("Exchange") == 3
