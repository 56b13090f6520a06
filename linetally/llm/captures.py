"""Archive web pages as WARC transactions with deduplicated payloads, and reassemble them into captures.

A capture is a response or revisit record with the request and metadata records of the same fetch.
The records are linked only by ``WARC-Concurrent-To``, and may appear in any order and in different files.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.bloom import sparse_lookup_join
from linetally.llm.corpus import null_to_empty, read_table
from linetally.llm.warc_files import (
    CRLF,
    FILE_BYTES,
    read_records,
    record,
    write_records,
)
from linetally.operators.joins import join_many_to_many, lookup_join
from linetally.sources.scratch import materialize, output_folder

# Below this payload size a revisit record would save no space.
MIN_REVISIT_BYTES = 100
# Approximate maximum number of request and metadata records in one row of a capture.
PART_RECORDS = 1024
# The WARC 1.1 profile for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE_RECORDS_SQL = f"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *, nullif(min(page_id) FILTER (payload_bytes >= {MIN_REVISIT_BYTES}) OVER same_payload, page_id) AS refers_to
    FROM payloads WINDOW same_payload AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""


class CorruptArchiveError(RuntimeError):
    """Raised when a WARC file is truncated or corrupt, so some of its captures are lost."""


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write a request, a response or revisit, and a metadata record for each ``(page_id, url, html)``.

    Identical payloads of at least :data:`MIN_REVISIT_BYTES` are deduplicated: the page with the smallest id
    (nulls last) is written as the response and the others as revisits. The page id is stored in the metadata
    record. Every record is dated ``fetched_at``, which defaults to now. Files roll over at about ``file_bytes``.

    Null html becomes an empty payload and a null URL becomes ``about:blank``. Spaces and control characters in
    a URL become ``%20``. Duplicate rows are all written, with the same record ids. Other columns are ignored.
    """
    payload = null_to_empty("html").cast("binary")
    uri = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    payloads = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    payloads = payloads.withColumn("name", F.concat_ws(" ", "digest", "uri", "page_id"))
    originals = (
        payloads.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.isnull("page_id"), "page_id", "name"))["name"].alias(
                "original"
            ),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > 1)
    )
    warc_date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_records(
        _build_page_records(
            sparse_lookup_join(payloads, originals.drop("n"), "digest"), warc_date
        ),
        output_dir,
        file_bytes,
    )


def assemble_captures(
    records: DataFrame, part_records: int = PART_RECORDS
) -> DataFrame:
    """Return one row per response or revisit: ``capture_id``, ``part`` 0, ``response``, ``requests`` and ``metadata``.

    Records are nested with all their fields. A record belongs to a capture if either is concurrent to the
    other, or if both are concurrent to a third record; if several captures share that third record, the one
    with the smallest id is chosen. Request and metadata records are deduplicated and sorted by id; those with
    no matching response are dropped. ``records`` is read several times and should be materialized.

    A capture with more than ``part_records`` request and metadata records keeps about that many in part 0.
    The rest go in rows with a higher ``part`` and a null response, which are aggregated by separate tasks.
    """
    response_records = records.where(F.col("record_type").isin("response", "revisit"))
    responses = response_records.select(
        F.col("record_id").alias("capture_id"), F.struct("*").alias("response")
    )
    related_records = records.where(
        F.col("record_type").isin("request", "metadata")
    ).select(F.struct("*").alias("record"))
    linked_records = materialize(_link_to_captures(related_records, responses))

    part_counts = linked_records.groupBy("capture_id").agg(
        F.ceil(F.count("*") / part_records).alias("n_parts")
    )
    with_part_counts = sparse_lookup_join(
        linked_records, part_counts.where(F.col("n_parts") > 1), "capture_id"
    )
    part = (
        F.zeroifnull(F.pmod(F.xxhash64(_record_dedup_key()), "n_parts"))
        .cast("int")
        .alias("part")
    )

    def collect_records(record_type: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(F.col("record.record_type") == record_type, F.col("record"))
            )
        )

    record_types = {"requests": "request", "metadata": "metadata"}
    record_lists = with_part_counts.groupBy("capture_id", part).agg(
        *[
            collect_records(record_type).alias(name)
            for name, record_type in record_types.items()
        ]
    )
    list_columns = [F.coalesce(name, F.array()).alias(name) for name in record_types]
    return (
        lookup_join(
            responses, record_lists.where(F.col("part") == 0), ["capture_id"], "left"
        )
        .select("capture_id", F.lit(0).alias("part"), "response", *list_columns)
        .unionByName(record_lists.where(F.col("part") > 0), allowMissingColumns=True)
    )


def build_page_index(records: DataFrame, part_records: int = PART_RECORDS) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, n_requests`` per capture.

    The page id is the smallest in the capture's metadata. A revisit takes its size, digest and ``refers_to``
    page id from the referenced response, or nulls if that is missing. Page payloads are dropped on read and
    never shuffled. Corrupt input raises :class:`CorruptArchiveError`; to index only the intact records, first
    filter out rows with a non-null ``damage``.
    """
    metadata_payload = F.when(F.col("record_type") == "metadata", F.col("payload"))
    column_overrides = {
        "payload": metadata_payload,
        "damage": F.concat("file", F.lit(": "), "damage"),
    }
    materialized = materialize(
        records.withColumns(column_overrides).drop("http_header", "file")
    )
    if corrupt_row := materialized.select("damage").dropna().first():
        raise CorruptArchiveError(corrupt_row.damage)
    pages = _flatten_captures(
        assemble_captures(materialized.drop("damage"), part_records)
    )
    responses = pages.where(F.col("record_type") == "response")
    originals = responses.select(
        "capture_id",
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisit_columns = ["page_id", "record_type", "url", "n_requests"]
    revisits = pages.where(F.col("record_type") == "revisit").select(
        F.col("refers_to").alias("capture_id"), *revisit_columns
    )
    resolved_revisits = lookup_join(
        revisits, originals.distinct(), ["capture_id"], "left"
    )
    page_index = responses.drop("refers_to").unionByName(
        resolved_revisits, allowMissingColumns=True
    )
    return page_index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "n_requests",
    )


def run_archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC files, then read the files back and index their captures."""
    warc_dir = f"{output_folder(spark, output_dir, 'archive')}/warc"
    archive_pages(read_table(spark, data_dir, "pages"), warc_dir)
    return build_page_index(read_records(spark, warc_dir))


def _record_dedup_key() -> Column:
    """Return the deduplication key of a nested ``record``. The digest distinguishes records that have no id."""
    return F.struct("record.record_id", "record.payload_digest")


def _link_to_captures(related_records: DataFrame, responses: DataFrame) -> DataFrame:
    """Return distinct ``(capture_id, record)`` pairs. Each link adds at most one, even if many share a target."""
    response_refs = materialize(
        responses.select(
            "capture_id", F.explode("response.concurrent_to").alias("named")
        ).distinct()
    )
    self_first_order = F.struct(F.col("capture_id") != F.col("named"), "capture_id")
    candidates = response_refs.union(responses.select("capture_id", "capture_id"))
    capture_lookup = candidates.groupBy("named").agg(
        F.min(self_first_order)["capture_id"].alias("capture_id")
    )
    outgoing_links = lookup_join(
        related_records.withColumn("named", F.explode("record.concurrent_to")),
        capture_lookup,
        ["named"],
    )
    incoming_links = join_many_to_many(
        related_records.withColumn("named", F.col("record.record_id")),
        response_refs,
        ["named"],
    )
    links = outgoing_links.unionByName(incoming_links).withColumn(
        "identity", _record_dedup_key()
    )
    return links.dropDuplicates(["capture_id", "identity"]).select(
        "capture_id", "record"
    )


def _flatten_captures(captures: DataFrame) -> DataFrame:
    """Return one flat row per response or revisit, aggregating ``page_id`` and ``n_requests`` over its parts."""
    metadata_text = F.array_join(F.col("metadata.payload").cast("array<string>"), CRLF)
    page_ids = F.regexp_extract_all(
        metadata_text, F.lit(r"(?m)^page-id: (-?\d+)")
    ).try_cast("array<bigint>")
    parts = materialize(
        captures.select(
            "capture_id",
            "part",
            F.array_min(page_ids).alias("page_id"),
            *[
                f"response.{name}"
                for name in (
                    "payload_bytes",
                    "payload_digest",
                    "record_type",
                    "refers_to",
                )
            ],
            F.col("response.target_uri").alias("url"),
            F.size("requests").alias("n_requests"),
        )
    )
    overflow_parts = parts.where(F.col("part") > 0).groupBy("capture_id")
    overflow_totals = overflow_parts.agg(
        F.min("page_id").alias("further_id"),
        F.sum("n_requests").alias("further_requests"),
    )
    merged_columns = {
        "page_id": F.least("page_id", "further_id"),
        "n_requests": F.col("n_requests") + F.zeroifnull("further_requests"),
    }
    return sparse_lookup_join(
        parts.where(F.col("part") == 0), overflow_totals, "capture_id"
    ).withColumns(merged_columns)


def _build_page_records(pages: DataFrame, warc_date: str) -> DataFrame:
    """Build three consecutive WARC records per page: request, response or revisit, and metadata."""

    def build_entry(
        record_type: Column, content_type: str, block: Column, **headers: Column
    ) -> Column:
        null_string = F.lit(None).cast("string")
        return F.struct(
            record_type.alias("record_type"),
            F.lit(content_type).alias("content_type"),
            block.cast("binary").alias("block"),
            *[
                headers.get(name, null_string).alias(name)
                for name in ("id", "concurrent_to", "refers_to", "payload_digest")
            ],
        )

    def build_crlf_line(*parts: Column | str) -> Column:
        return F.concat(*map(F.lit, parts), F.lit(CRLF))

    is_revisit = F.col("original") != F.col("name")
    host, target = (
        F.regexp_extract("uri", r"://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    content_length = F.octet_length("payload").cast("string")
    http_header = build_crlf_line(
        f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: ",
        content_length,
        CRLF,
    )
    request = build_entry(
        F.lit("request"),
        "application/http;msgtype=request",
        build_crlf_line("GET /", target, f" HTTP/1.1{CRLF}Host: ", host, CRLF),
        id=_record_id("name", "request"),
        concurrent_to=F.col("response_id"),
    )
    response = build_entry(
        F.when(is_revisit, "revisit").otherwise("response"),
        "application/http;msgtype=response",
        F.concat(
            http_header.cast("binary"),
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        ),
        id=F.col("response_id"),
        refers_to=F.when(is_revisit, _record_id("original", "response")),
        payload_digest=F.concat(F.lit("sha256:"), "digest"),
    )
    metadata = build_entry(
        F.lit("metadata"),
        "application/warc-fields",
        null_to_empty(build_crlf_line("page-id: ", F.col("page_id").cast("string"))),
        id=_record_id("name", "metadata"),
        concurrent_to=F.col("response_id"),
    )
    warc_headers = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Concurrent-To": F.col("concurrent_to"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Profile": F.when(F.col("refers_to").isNotNull(), REVISIT_PROFILE),
        "WARC-Payload-Digest": F.col("payload_digest"),
        "Content-Type": F.col("content_type"),
    }
    with_response_id = pages.withColumn("response_id", _record_id("name", "response"))
    entries = with_response_id.select(
        "uri", F.inline(F.array(request, response, metadata))
    )
    return entries.select(record(warc_headers, F.col("block")).alias("record"))


def _record_id(name_column: str, record_type: str) -> Column:
    """Build a deterministic name-based UUID, so revisits can reference their response and task retries reuse ids."""
    hex_digest = F.md5(F.concat(F.lit(record_type), name_column))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
