"""Read and write web archives (WARC, ISO 28500) using Spark's built-in file sources.

Archives can therefore be stored on any file system Spark supports, and failed tasks leave no partial files.
This relies only on Spark's text source passing arbitrary bytes through unchanged.
"""

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillscore.functions.barrier import pushdown_barrier
from tillscore.llm.columns import text_or_empty
from tillscore.operators.joins import GROUP_SIZE_COL, join_group_aggregates
from tillscore.sources import files
from tillscore.sources.scratch import materialize, temporary_tables

_LINE_END = "\r\n"
_BLANK_LINE = 2 * _LINE_END
# The text writer appends a separator to every row. It doubles as the last zero byte of a gzip member's length field.
_ROW_END = b"\0"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "declared_digest": pa.string(),
        "http_line": pa.string(),
        "fields": _FIELDS_TYPE,
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
# Maps each output column to the WARC header it is read from.
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
}
_BATCH_BYTES = 8 << 20
_READ_BYTES = 1 << 16
# Larger than any archive, so files are never split.
_UNSPLIT_PARTITION_SIZE = "1t"


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write ``pages`` (page_id, url, html) to the new directory ``path`` as .warc.gz, one gzip member per record.

    Each row produces a request, a response and a metadata record; the last holds ``page-id`` and ``payload-length``.
    The payload is the UTF-8 encoded html, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id gets the response, and the others get a revisit record referring to
    it. Pages with a null id always get a response. Control characters and spaces are stripped from URLs, and null
    URLs become empty. Record ids are derived from the row, so they are stable across reruns and duplicate rows
    produce duplicate records. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html").cast("binary")
    payloads_df = pages.select(
        "page_id",
        F.regexp_replace(text_or_empty("url"), r"[\x00-\x20]", "").alias("url"),
        payload.alias("payload"),
        pushdown_barrier(F.sha2(payload, 256)).alias("digest"),
    )
    with temporary_tables(spark):
        digest_groups = payloads_df.where(F.col("page_id").isNotNull()).groupBy(
            "digest", F.length("payload").alias("size")
        )
        digest_stats_df = digest_groups.agg(
            F.min("page_id").alias("first_id"), F.count("*").alias(GROUP_SIZE_COL)
        )
        # Short payloads never become revisit records, but are included so the join can detect their skewed keys.
        duplicates_df = materialize(digest_stats_df.where(F.col(GROUP_SIZE_COL) > 1))
        is_revisit = (F.col("size") >= min_revisit_bytes) & (
            F.col("page_id") > F.col("first_id")
        )
        joined_df = join_group_aggregates(
            payloads_df, duplicates_df, ["digest"], ["page_id"], "left"
        )
        members = F.arrow_udf(_gzip_members, "binary")(
            _serialise_capture(is_revisit.eqNullSafe(True), captured_at)
        )
        joined_df.select(members.cast("string")).write.text(
            path, lineSep=_ROW_END.decode()
        )
    for name in files.list_names(spark, path):
        if name.endswith(".txt"):
            files.move(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_records(
    spark: SparkSession, path: str, with_payload: bool = True
) -> DataFrame:
    """Read the archives at ``path`` into one row per record, including its main WARC headers.

    ``fields`` holds the HTTP headers, or the content of a ``warc-fields`` block, keyed by lower-case name; duplicate
    names keep the last value. The payload is the raw HTTP body, or the block for non-HTTP records. Its size and
    SHA-256 are computed even if ``with_payload`` is false. Corrupt data produces a row with an ``error``, and parsing
    resumes at the next record. Each file (uncompressed, or single- or multi-member ``.gz``) is streamed by one task
    and never fully loaded into memory.
    """
    file = F.col("_metadata.file_path").alias("file")
    content = F.col("value").cast("binary").alias("content")
    is_compressed = F.col("_metadata.file_name").endswith(".gz")
    compressed_df = (
        spark.read.text(path, lineSep=_BLANK_LINE)
        .where(is_compressed)
        .select(file, content)
    )
    uncompressed_df = (
        _read_unsplit(spark, path).where(~is_compressed).select(file, content)
    )
    return compressed_df.union(uncompressed_df).mapInArrow(
        lambda batches: _parse_batches(batches, with_payload),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _read_unsplit(spark: SparkSession, path: str) -> DataFrame:
    """Read files as chunks delimited by blank lines, with one task per file.

    Files are not splittable, since a record's offset is only known from the previous record's length. A scan takes
    its split size from the session that created it, so cloning the session leaves the caller's config unchanged.
    """
    session = spark._jsparkSession.cloneSession()
    for config_key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        session.conf().set(config_key, _UNSPLIT_PARTITION_SIZE)
    return DataFrame(session.read().option("lineSep", _BLANK_LINE).text(path), spark)


def _serialise_capture(is_revisit: Column, captured_at: str) -> Column:
    """Serialise a page's request, response (or revisit) and metadata records to an array of binary values."""
    url, page_id = F.col("url"), F.col("page_id")
    response_id = _record_id("response", page_id)

    def build_record(
        record_type: Column,
        record_id: Column,
        content_type: str,
        block: Column,
        **extra_headers: Column,
    ) -> Column:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": F.lit(captured_at),
            "WARC-Target-URI": url,
            **{
                "WARC-" + name.replace("_", "-"): value
                for name, value in extra_headers.items()
            },
            "Content-Type": F.lit(content_type),
            "Content-Length": F.octet_length(block),
        }
        return F.concat(
            F.lit("WARC/1.1" + _LINE_END),
            _format_fields(headers),
            F.lit(_LINE_END),
            block,
            F.lit(_BLANK_LINE),
        )

    host, target = (
        F.regexp_extract(url, r"://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    http_request = F.concat(
        F.lit("GET /"),
        target,
        F.lit(" HTTP/1.1" + _LINE_END),
        _format_fields({"Host": host}),
        F.lit(_LINE_END),
    )
    entity_headers = _format_fields(
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        }
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    http_response = F.concat(
        F.lit("HTTP/1.1 200 OK" + _LINE_END), entity_headers, F.lit(_LINE_END), body
    )
    metadata = _format_fields(
        {"page-id": page_id, "payload-length": F.length("payload")}
    )

    def build_concurrent_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        return build_record(
            F.lit(record_type),
            _record_id(record_type, page_id),
            content_type,
            block,
            Concurrent_To=response_id,
        )

    response = build_record(
        F.when(is_revisit, "revisit").otherwise("response"),
        response_id,
        "application/http; msgtype=response",
        http_response,
        Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
        Profile=F.when(is_revisit, _REVISIT_PROFILE),
        Refers_To=F.when(is_revisit, _record_id("response", F.col("first_id"))),
    )
    request = build_concurrent_record(
        "request", "application/http; msgtype=request", http_request
    )
    return F.array(
        request,
        response,
        build_concurrent_record("metadata", "application/warc-fields", metadata),
    ).cast("array<binary>")


def _gzip_members(transactions: pa.Array) -> pa.Array:
    def compress_records(records: list[bytes]) -> bytes:
        members = b"".join(
            gzip.compress(record, compresslevel=1, mtime=0) for record in records
        )
        # The length field ends in a non-zero byte only for records of 16 MB or more; if so, append an empty member.
        return (
            members
            if members.endswith(_ROW_END)
            else members + gzip.compress(b"", mtime=0)
        )[:-1]

    return pa.array(
        [compress_records(records.as_py()) for records in transactions], pa.binary()
    )


def _record_id(record_type: str, page_id: Column) -> Column:
    """Build a name-based UUID from the record type, page id and payload digest, using the URL if the id is null."""
    name_hash = F.md5(
        F.concat_ws(
            " ",
            F.lit(record_type),
            F.coalesce(page_id.cast("string"), F.sha1("url")),
            "digest",
        )
    )
    return F.regexp_replace(
        name_hash, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_fields(fields: dict[str, Column]) -> Column:
    """Format each non-null field as a ``name: value`` line."""
    lines = (
        F.concat(F.lit(name + ": "), value.cast("string"), F.lit(_LINE_END))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from the chunks Spark's reader split at blank lines."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self._pieces = (piece + _BLANK_LINE.encode() for piece in pieces)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def _parse_batches(
    batches: Iterator[pa.RecordBatch], with_payload: bool
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["file"].to_pylist(), batch["content"].to_pylist())
    )
    rows, buffered_bytes = [], 0
    for file, file_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
        for row in _iter_records(
            io.BufferedReader(
                _ReassembledStream(content for _, content in file_chunks), _READ_BYTES
            )
        ):
            rows.append(
                row
                | {
                    "file": file,
                    "payload": row.get("payload") if with_payload else None,
                }
            )
            if (
                buffered_bytes := buffered_bytes + row.get("payload_bytes", 0) + 1_000
            ) > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_records(stream: io.BufferedReader) -> Iterator[dict]:
    is_resyncing = False
    for line in stream:
        if line.startswith(b"WARC/"):
            yield (row := _parse_record(stream))
            is_resyncing = "error" in row
        elif line.strip() and not is_resyncing:
            yield {"error": "bytes outside any record"}
            is_resyncing = True


def _parse_record(stream: io.BufferedReader) -> dict:
    header_pairs = _read_fields(stream)
    headers = dict(header_pairs)
    row = {column: headers.get(name) for column, name in _HEADERS.items()}
    row["concurrent_to"] = [
        value for name, value in header_pairs if name == "warc-concurrent-to"
    ]
    content_length = headers.get("content-length", "")
    if not (content_length.isdecimal() and len(content_length) < 19):
        return row | {"error": "no valid Content-Length"}
    # Content-Length may be wrong, so read incrementally instead of preallocating.
    block = io.BytesIO()
    remaining_bytes = int(content_length)
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, _READ_BYTES))):
        remaining_bytes -= block.write(chunk)
    if remaining_bytes or stream.readline() != _LINE_END.encode():
        return row | {"error": "the block does not end at its Content-Length"}

    block.seek(0)
    content_type = headers.get("content-type", "")
    if content_type.startswith("application/http"):
        row["http_line"] = block.readline().decode(errors="replace").strip()
    if content_type.startswith(("application/http", "application/warc-fields")):
        row["fields"] = dict(_read_fields(block))
    payload = block.read()
    digest = hashlib.sha256(payload).hexdigest()
    return row | {
        "payload_bytes": len(payload),
        "payload_sha256": digest,
        "payload": payload,
    }


def _read_fields(stream: Iterable[bytes]) -> list[tuple[str, str]]:
    """Parse ``name: value`` lines up to the first blank line. Indented lines continue the previous value."""
    fields = []
    for line in stream:
        if not (text := line.decode(errors="replace").strip(" \t\r\n")):
            break
        if fields and line.startswith((b" ", b"\t")):
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {text}"
        else:
            name, _, value = text.partition(":")
            fields.append((name.lower(), value.strip(" \t")))
    return fields
