"""Tests for WARC round trips and for assembling captures from third-party WARC files."""

import gzip
import hashlib
import random
import zlib

import pytest

from linetally.llm.captures import (
    PAGE_RECORDS_SQL,
    CorruptArchiveError,
    archive_pages,
    assemble_captures,
    build_page_index,
    run_archive_round_trip,
)
from linetally.llm.corpus import read_table
from linetally.llm.warc_files import read_records
from linetally.sources.inline import from_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    fail_first_task_attempt,
    query_duckdb,
    with_colliding_columns,
)
from tests.support import get_dataset_path, sort_rows, rows_of

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(warc_type, record_id, *concurrent_to, block=b""):
    links = "".join(
        f"warc-concurrent-to: <{other_id}>\r\n" for other_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}content-length:{len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_round_trip_preserves_payloads_and_marks_revisits(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    rng = random.Random(11)
    # Synthetic pages: one body mimics a WARC record, and one URL attempts header injection.
    bodies = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        "\r\n\r\n" + record("response", "fake").decode() * 2,
        *["hot" * 50] * 8,
    ]
    urls = [None, "", "https://a.test/ü b?q#f", "http://a.test/\r\nWARC-Type: metadata"]
    pages = [
        (page_id, rng.choice(urls), rng.choice(bodies))
        for page_id in rng.sample(range(-50, 200), 150)
    ]
    pages += [(-99, None, "hot" * 50)] * 2 + [(None, None, "hot" * 50), pages[0]]
    archive_pages(
        with_colliding_columns(from_rows(spark, pages, PAGE_SCHEMA).repartition(3)),
        f"{tmp_path}/warc",
    )

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, body in pages
            if body == html and other_id is not None
        )
        outcome = (
            ("revisit", original_id)
            if len(payload) >= 100 and page_id != original_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *outcome, 1)
        )
    assert rows_of(
        build_page_index(read_records(spark, f"{tmp_path}/warc")).drop("url")
    ) == sort_rows(expected)


def test_sample_pages_with_duplicates_match_reference_sql(spark, tmp_path):
    sample_pages = read_table(spark, get_dataset_path("sf0.01"), "pages")
    pages = sample_pages.union(sample_pages.selectExpr("page_id + 1000", "url", "html"))
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    result = run_archive_round_trip(spark, str(tmp_path)).drop("url", "n_requests")
    assert rows_of(result) == sort_rows(query_duckdb(PAGE_RECORDS_SQL, pages=pages))


def test_retried_task_writes_large_page_to_one_file_with_gzip_member_per_record(
    spark, tmp_path
):
    large_html = "<p>" * 6_000_000
    archive_pages(
        fail_first_task_attempt(
            from_rows(spark, [(1, "http://a.test/x?y", large_html)], PAGE_SCHEMA)
        ),
        f"{tmp_path}/warc",
    )
    (compressed,) = [
        path.read_bytes() for path in (tmp_path / "warc").glob("*.warc.gz")
    ]
    first_member = zlib.decompressobj(31).decompress(compressed)
    assert first_member.startswith(b"WARC/1.1\r\nWARC-Type: request\r\n")
    assert first_member.endswith(
        b"Content-Length: 35\r\n\r\nGET /x?y HTTP/1.1\r\nHost: a.test\r\n\r\n\r\n\r\n"
    )
    assert gzip.decompress(compressed).count(b"WARC/1.1\r\n") == 3
    (capture,) = assemble_captures(read_records(spark, f"{tmp_path}/warc")).collect()
    assert capture.response.payload == large_html.encode()
    assert (
        capture.metadata[0].payload == b"page-id: 1\r\n"
        and capture.requests[0].target_uri == "http://a.test/x?y"
    )


def test_assembles_captures_across_files_regardless_of_link_direction(
    cluster_like, tmp_path
):
    plain_records = [
        record("warcinfo", "info"),
        record("metadata", "m1", "a"),
        record("response", "b", "qb"),
    ]
    gzip_records = [
        record("request", "qa", "a"),
        record("response", "a", "qa"),
        record("request", "qb"),
    ]
    gzip_records += [
        record("metadata", "m2", "a", "qa"),
        record("metadata", "m1", "a"),
        record("metadata", "m3", "qb"),
    ]
    gzip_records += [record("revisit", "c"), record("request", "lost", "z")]
    (tmp_path / "1.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = assemble_captures(read_records(cluster_like, str(tmp_path)))
    assert rows_of(
        captures.select("capture_id", "requests.record_id", "metadata.record_id")
    ) == [
        ("<a>", ["<qa>"], ["<m1>", "<m2>"]),
        ("<b>", ["<qb>"], ["<m3>"]),
        ("<c>", [], []),
    ]


def test_splits_oversized_capture_without_losing_records(spark, tmp_path):
    # A synthetic capture with far more request and metadata records than any real one.
    records = [
        record("response", "hot"),
        record("response", "calm"),
        record("request", "q", "calm"),
    ]
    records += [record("request", f"q{n}", "hot") for n in range(300)] * 2
    records += [
        record("metadata", f"m{n}", "hot", block=b"page-id: %d" % n)
        for n in range(7, 107)
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(records))
    records_df = read_records(spark, str(tmp_path))
    small_capture, *hot_parts = (
        assemble_captures(records_df, part_records=50)
        .orderBy("capture_id", "part")
        .collect()
    )
    assert (small_capture.part, len(small_capture.requests)) == (0, 1)
    assert [(row.part, row.response is not None) for row in hot_parts] == [
        (part, part == 0) for part in range(8)
    ]
    ids_by_part = [
        [item.record_id for item in row.requests + row.metadata] for row in hot_parts
    ]
    assert (
        max(map(len, ids_by_part)) < 100
        and sum(map(len, ids_by_part)) == len(set().union(*ids_by_part)) == 400
    )
    assert rows_of(
        build_page_index(records_df, 50).select("page_id", "n_requests")
    ) == sort_rows([(None, 1), (7, 300)])


def test_records_sharing_a_link_target_are_not_cross_joined(cluster_like, tmp_path):
    # Simulate a writer that links every record in a crawl to its first request.
    records = [
        record(warc_type, f"{warc_type}{n}", "first")
        for warc_type in ("response", "metadata")
        for n in range(40)
    ]
    (tmp_path / "1.warc").write_bytes(b"".join([record("request", "first"), *records]))
    captures = assemble_captures(read_records(cluster_like, str(tmp_path)))
    actual = captures.selectExpr("capture_id", "requests.record_id", "size(metadata)")
    assert rows_of(actual) == sort_rows(
        (f"<response{n}>", ["<first>"], 0 if n else 40) for n in range(40)
    )


def test_reports_corruption_after_reading_preceding_records(spark, tmp_path):
    # These files are corrupted on purpose.
    valid_record = record("response", "a", block=b"body")
    compressed = gzip.compress(valid_record)
    files = {
        "junk": valid_record + b"junk\r\n\r\n",
        "short": valid_record + valid_record[:-9],
        "zip": compressed + compressed[:20],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_records(spark, str(tmp_path)).collect()
    actual = [
        (row.file.rsplit("/", 1)[1], row.payload, bool(row.damage)) for row in rows
    ]
    assert sort_rows(actual) == [
        row for name in files for row in [(name, None, True), (name, b"body", False)]
    ]
    with pytest.raises(
        CorruptArchiveError, match="short: the last record is cut short"
    ):
        build_page_index(read_records(spark, str(tmp_path / "short")))


def test_empty_input(spark, tmp_path):
    archive_pages(from_rows(spark, [], PAGE_SCHEMA), f"{tmp_path}/warc")
    assert build_page_index(read_records(spark, f"{tmp_path}/warc")).isEmpty()


def test_files_roll_over_at_size_limit_and_captures_span_files(spark, tmp_path):
    # Synthetic pages of widely varying sizes, all written by a single task.
    rng = random.Random(3)
    pages = [
        (n, f"http://a.test/{n}", rng.randbytes(rng.choice([0, 20, 1500])).hex())
        for n in range(200)
    ]
    archive_pages(
        from_rows(spark, pages, PAGE_SCHEMA).coalesce(1),
        str(tmp_path / "warc"),
        file_bytes=40_000,
    )
    sizes = sorted(
        path.stat().st_size for path in (tmp_path / "warc").glob("*.warc.gz")
    )
    assert len(sizes) > 5 and 20_000 < sizes[1] and sizes[-1] <= 40_000
    index = build_page_index(read_records(spark, str(tmp_path / "warc"))).select(
        "page_id", "payload_bytes", "n_requests"
    )
    assert rows_of(index) == sort_rows((n, len(html), 1) for n, _, html in pages)
