"""Read and write WARC records (ISO 28500) on any file system supported by Spark."""

import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.tasks import register_pickle_by_value
from linetally.sources.paths import change_extensions

register_pickle_by_value(__name__)

T = TypeVar("T")

CRLF = "\r\n"
FILE_BYTES = 64 * 2**20
# Spark can only split output files by row count, so records are written in similarly sized bundles.
_BUNDLES_PER_FILE = 16
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 31
_GZIP_LEVEL = 3
# A gzip member ends with its little-endian uncompressed size, so up to this limit its last byte is 0.
_MEMBER_BYTES = 2**24 - 1
_READ_BYTES = 8192
_BATCH_BYTES = 4 * 2**20

_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_RAW_SCHEMA = (
    "header string, http_header string, payload binary, damage string, file string"
)


def record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC 1.1 record with a binary block, omitting null fields and adding Content-Length."""
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    ]
    length_line = F.concat(
        F.lit("Content-Length: "), F.octet_length(block).cast("string")
    )
    header = F.concat_ws(
        CRLF, F.lit("WARC/1.1"), *header_lines, length_line, F.lit(CRLF)
    )
    return F.concat(header.cast("binary"), block, F.lit(_BLANK_LINE))


def write_records(
    records: DataFrame, output_dir: str, max_file_bytes: int = FILE_BYTES
) -> None:
    """Write the binary ``record`` column to a new directory of ``.warc.gz`` files, one gzip member per record.

    A file can exceed ``max_file_bytes`` only if it has compressed records larger than 1/16 of that limit.
    Output goes through Spark's text writer, so failed or retried tasks leave no orphan files. The writer
    requires a line separator, so the trailing zero byte of each bundle's last gzip member is used as one.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (_gzip(item.as_py()) for batch in batches for item in batch["record"])
        for bundle in _bundle_by_size(
            members, len, max_file_bytes // _BUNDLES_PER_FILE
        ):
            yield pa.record_batch({"bundle": [b"".join(bundle)[:-1]]})

    bundles = (
        records.select("record")
        .mapInArrow(compress_batches, "bundle binary")
        .select(F.col("bundle").cast("string"))
    )
    bundles.write.option("maxRecordsPerFile", _BUNDLES_PER_FILE).text(
        output_dir, compression="none", lineSep="\0"
    )
    change_extensions(records.sparkSession, output_dir, ".txt", ".warc.gz")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one row per record.

    The columns are ``record_id, record_type, concurrent_to, refers_to, target_uri, date, http_header,
    payload, payload_bytes, payload_digest, damage, file``. Missing fields are null. The payload is the
    block after any HTTP header; its size and SHA-256 are computed from the bytes read. Each task holds one
    raw file in memory and decompresses it incrementally. A truncated or corrupt file yields the records
    parsed before the error, followed by one row with only ``file`` and ``damage`` set.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def field_pattern(name: str) -> str:
        return rf"\n(?i:{name}):[ \t]*([^\r]*)"

    def extract_field(name: str) -> Column:
        return F.get(F.regexp_extract_all("header", F.lit(field_pattern(name))), 0)

    return files.mapInArrow(_parse_files, _RAW_SCHEMA).select(
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        F.regexp_extract_all(
            "header", F.lit(field_pattern("WARC-Concurrent-To"))
        ).alias("concurrent_to"),
        extract_field("WARC-Refers-To").alias("refers_to"),
        extract_field("WARC-Target-URI").alias("target_uri"),
        extract_field("WARC-Date").alias("date"),
        "http_header",
        "payload",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "damage",
        "file",
    )


def _gzip(data: bytes) -> bytes:
    offsets = range(0, len(data), _MEMBER_BYTES)
    return b"".join(
        zlib.compress(data[start : start + _MEMBER_BYTES], _GZIP_LEVEL, _GZIP_FORMAT)
        for start in offsets
    )


def _bundle_by_size(
    items: Iterable[T], size_of: Callable[[T], int], max_bytes: int
) -> Iterator[list[T]]:
    """Group consecutive items into lists of at most ``max_bytes``. An oversized item gets its own list."""
    bundle, bundle_bytes = [], 0
    for item in items:
        item_bytes = size_of(item)
        if bundle and bundle_bytes + item_bytes > max_bytes:
            yield bundle
            bundle, bundle_bytes = [], 0
        bundle.append(item)
        bundle_bytes += item_bytes
    if bundle:
        yield bundle


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_names = ["header", "http_header", "payload", "damage", "file"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            records = _parse_records(memoryview(content.as_buffer()).cast("B"))
            for rows in _bundle_by_size(
                records, lambda row: sum(map(len, filter(None, row))), _BATCH_BYTES
            ):
                columns = map(
                    pa.array,
                    zip(*rows),
                    [pa.string(), pa.string(), pa.binary(), pa.string()],
                )
                yield pa.record_batch(
                    [*columns, pa.repeat(path, len(rows))], column_names
                )


def _parse_records(
    content: memoryview,
) -> Iterator[tuple[str | None, str | None, bytes | None, str | None]]:
    """Yield the WARC header, HTTP header, payload and parse error for each record in a file."""
    chunks = (
        content[start : start + _READ_BYTES]
        for start in range(0, len(content), _READ_BYTES)
    )
    try:
        for header, block in _split_records(
            _inflate(chunks) if content[:2] == _GZIP_MAGIC else chunks
        ):
            if _HTTP_CONTENT_TYPE_PATTERN.search(header):
                http_header, _, payload = block.partition(_BLANK_LINE)
                yield header.decode(errors="replace"), http_header.decode(
                    errors="replace"
                ), payload, None
            else:
                yield header.decode(errors="replace"), None, block, None
    except (ValueError, zlib.error) as error:
        yield None, None, None, str(error)


def _inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(_GZIP_FORMAT)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise ValueError("the last gzip member is cut short")


def _split_records(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Split a stream into headers and blocks by Content-Length, since a block may itself look like WARC."""
    buffer = bytearray()
    header = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if header is None:
                if (header_end := buffer.find(_BLANK_LINE)) < 0:
                    break
                header = bytes(buffer[:header_end])
                if not header.startswith(b"WARC/") or not (
                    length_match := _CONTENT_LENGTH_PATTERN.search(header)
                ):
                    raise ValueError("a record has no WARC header with a length")
                content_length = int(length_match[1])
                del buffer[: header_end + len(_BLANK_LINE)]
            if len(buffer) < content_length + len(_BLANK_LINE):
                break
            yield header, bytes(buffer[:content_length])
            del buffer[: content_length + len(_BLANK_LINE)]
            header = None
    if header is not None or buffer.strip():
        raise ValueError("the last record is cut short")
