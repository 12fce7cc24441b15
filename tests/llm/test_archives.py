"""Tests for lossless WARC round trips and capture assembly, using synthetic pages and corrupt records."""

import gzip
import hashlib
import re
import zlib

from pyspark.sql import SparkSession

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import with_clashing_columns
from tests.samples import make_df
from tillscore.llm.captures import assemble_captures, page_index
from tillscore.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tillscore.llm.warc_files import read_records, write_archives
from tillscore.session import session_settings
from tillscore.sources.scratch import materialize


def archive_and_read_records(spark, base_dir, rows):
    pages = with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    write_archives(pages.repartition(3), str(base_dir / "archives"))
    return materialize(read_records(spark, str(base_dir / "archives")))


def make_warc_record(
    record_type: str,
    record_id: str,
    *concurrent_ids: str,
    block: bytes = b"",
    length=None,
) -> bytes:
    headers = [
        f"WARC-Type: {record_type}",
        f"warc-record-id:  <{record_id}>",
        f"WARC-Target-URI: http://{record_id}.example/",
    ]
    headers += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    headers.append(f"Content-Length: {len(block) if length is None else length}")
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def test_matches_sql_on_sample_data(spark, data_dir):
    assert_matches_sql(archived_pages(spark, data_dir), ARCHIVED_PAGES_SQL, data_dir)


def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path):
    warc_like_html = (
        "\r\n\r\n"
        + make_warc_record("response", "inside").decode()
        + "\r\n\r\r\n\r\n\r"
    )
    pages = {
        1: None,
        2: "",
        3: "é" * 50,
        4: "é" * 50,
        5: "x" * 99,
        6: "x" * 99,
        7: warc_like_html,
        8: "\x00\r\n" * 700_000,
    }
    pages |= dict.fromkeys(range(100, 1_600), "é" * 50) | {None: "é" * 50}
    rows = [
        (page_id, f"http://site.example/{page_id}" if html else None, html)
        for page_id, html in pages.items()
    ]
    records = archive_and_read_records(spark, tmp_path, [*rows, rows[2], rows[3]])
    assert records.filter("error IS NOT NULL").count() == 0
    captures = materialize(assemble_captures(records))

    expected = []
    for page_id, html in pages.items():
        payload = (html or "").encode()
        is_revisit = html == pages[3] and page_id not in (3, None)
        type_and_original_id = ("revisit", 3) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_original_id,
            )
        )
    assert_same_rows(page_index(captures), expected)
    capture = captures.filter("target_uri = 'http://site.example/7'").first()
    (request,), (metadata,) = capture.requests, capture.metadata
    assert (request.http_line, request.fields) == (
        "GET /7 HTTP/1.1",
        {"host": "site.example"},
    )
    assert capture.response.payload.decode() == warc_like_html and metadata.fields[
        "payload-length"
    ] == str(len(warc_like_html))
    assert captures.filter("size(requests) <> 1 OR size(metadata) <> 1").count() == 0


def test_writes_standard_warc_with_one_gzip_member_per_record(spark, tmp_path):
    archive_and_read_records(
        spark, tmp_path, [(1, "http://a.example/b\r\nInjected: 1", "<p>é</p>")]
    )
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "archives").glob("*.warc.gz")
    )
    record_types = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header_bytes, _, content = decompressor.decompress(remaining).partition(
            b"\r\n\r\n"
        )
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ") for line in lines)
        assert (
            version == "WARC/1.1"
            and "WARC-Date" in headers
            and "Injected" not in headers
        )
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", headers["WARC-Record-ID"]
        )
        assert (
            decompressor.eof
            and content[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        record_types.append(headers["WARC-Type"])
        remaining = decompressor.unused_data
    assert record_types == ["request", "response", "metadata"]


def test_joins_concurrent_records_in_either_direction_and_across_files(spark, tmp_path):
    gzip_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m2", "q2"),
    ]
    gzip_records += [
        make_warc_record("response", "a1", "q1", block=b"\xff\xfe"),
        make_warc_record("request", "q4", "lost"),
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    plain_records = [
        make_warc_record("metadata", "m1", "q1", "a1"),
        make_warc_record("metadata", "m9", "a1"),
        make_warc_record("request", "q2", "a2"),
    ]
    plain_records += [
        make_warc_record("revisit", "a2"),
        make_warc_record("resource", "a3"),
        make_warc_record("metadata", "m4", "lost"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(plain_records))

    captures = assemble_captures(materialize(read_records(spark, str(tmp_path))))
    actual = captures.select(
        "target_uri", "requests.record_id", "response.payload", "metadata.record_id"
    )
    expected = [
        ("http://a1.example/", ["<q1>"], b"\xff\xfe", ["<m1>", "<m9>"]),
        ("http://a2.example/", ["<q2>"], b"", ["<m2>"]),
        ("http://a3.example/", [], b"", []),
        ("http://m4.example/", ["<q4>"], None, ["<m4>"]),
    ]
    assert_same_rows(actual, expected)


def test_splits_skewed_capture_across_rows_without_losing_records(spark, tmp_path):
    metadata_records = [make_warc_record("metadata", f"m{n}", "a") for n in range(300)]
    (tmp_path / "hot.warc").write_bytes(
        b"".join([make_warc_record("response", "a"), *metadata_records])
    )
    rows = assemble_captures(
        materialize(read_records(spark, str(tmp_path))), records_per_row=50
    ).collect()
    assert sorted((row.part, row.response is not None) for row in rows) == [
        (part, part == 0) for part in range(6)
    ]
    assert len({record.record_id for row in rows for record in row.metadata}) == 300


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    chunks = [
        b"junk\r\nmore junk\r\n",
        make_warc_record("response", "a"),
        make_warc_record("response", "b", block=b"12345", length=2),
    ]
    chunks += [
        make_warc_record("response", "c", length="x"),
        make_warc_record("response", "d"),
        make_warc_record("response", "e", length=10**15),
    ]
    (tmp_path / "damaged.warc").write_bytes(b"".join(chunks))
    actual = read_records(spark, str(tmp_path), with_payload=False).selectExpr(
        "record_id", "error IS NULL", "payload"
    )
    is_valid_by_id = {
        None: False,
        "<a>": True,
        "<b>": False,
        "<c>": False,
        "<d>": True,
        "<e>": False,
    }
    assert_same_rows(actual, [(*entry, None) for entry in is_valid_by_id.items()])


def test_uncompressed_archive_larger_than_partition_is_not_split(spark, tmp_path):
    blocks = {
        f"a{n}": b"\r\n\r\n"
        + make_warc_record("response", "inside") * n
        + b"\r\n\r" * (n % 3)
        for n in range(120)
    }
    (tmp_path / "large.warc").write_bytes(
        b"".join(
            make_warc_record("response", record_id, block=blocks[record_id])
            for record_id in blocks
        )
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        actual = read_records(spark, str(tmp_path)).select(
            "record_id", "payload", "error"
        )
        assert_same_rows(
            actual,
            [(f"<{record_id}>", block, None) for record_id, block in blocks.items()],
        )
        for session in (
            SparkSession.getActiveSession(),
            SparkSession.builder.getOrCreate(),
            actual.sparkSession,
        ):
            assert session.conf.get("spark.sql.files.maxPartitionBytes") == "10000"


def test_empty_input(spark, tmp_path):
    assert (
        page_index(
            assemble_captures(archive_and_read_records(spark, tmp_path, []))
        ).collect()
        == []
    )
