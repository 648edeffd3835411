import gzip
import hashlib
import tracemalloc
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, with_extra_columns, write_table
from tests.support import (
    assert_results_equal,
    utc_timestamp,
    make_dataframe,
    to_sorted_rows,
)
from tickertone.llm import warc_files
from tickertone.llm.queries import archive_pages
from tickertone.llm.warc import pages_to_chunks, chunks_to_page_records
from tickertone.llm.warc_files import (
    to_arrow_uri,
    in_record_order,
    read_archives,
    read_chunks,
    write_archives,
)

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "é" * 40


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    rows = [
        *((n, f"http://example.com/{n}", "é" * 50) for n in range(100, 160)),
        (1, None, None),
        (2, "", ""),
        (3, "http://example.com/a b\r\nWARC-Type: revisit", "x" * 99),
        (4, "http://example.com/é", "x" * 99),
        (5, "http://example.com/", FAKE_WARC_RECORD),
        (5, "http://example.com/", FAKE_WARC_RECORD),
        (6, "http://example.com/", FAKE_WARC_RECORD),
        (None, "http://example.com/", FAKE_WARC_RECORD),
        (7, "http://example.com/long", generate_text(0, 700_000)),
    ]
    pages = with_extra_columns(
        make_dataframe(spark, rows, PAGE_SCHEMA), "digest", "payload", "original"
    ).repartition(2)
    archives = write_archives(
        pages_to_chunks(pages), str(tmp_path / "new folder"), archive_bytes=5000
    )
    records = chunks_to_page_records(read_archives(archives))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = 5 if page_id == 6 else 100 if (page_id or 0) > 100 else None
        expected.append(
            (
                page_id,
                len(payload),
                sha256(payload),
                "revisit" if original_id else "response",
                original_id,
            )
        )
    assert_results_equal(records.drop("url", "n_chunks"), expected)
    urls = dict(to_sorted_rows(records.select("page_id", "url")))
    assert (urls[1], urls[3], urls[4]) == (
        "about:blank",
        "http://example.com/a%20bWARC-Type:%20revisit",
        rows[63][1],
    )
    assert archives.count() > 2 and archives.agg(F.sum("n_records")).first()[0] == len(
        rows
    )


def test_archive_pages_preserves_very_long_url(spark, tmp_path):
    url = "http://example.com/" + "a" * 2_000_000
    html = "é" * 50
    data_dir = write_table(
        tmp_path,
        "pages",
        [(3, url, html), (2, url[:30], html), (1, None, None)],
        PAGE_SCHEMA,
    )
    assert_results_equal(
        archive_pages(spark, data_dir),
        [
            (1, 0, sha256(b""), "response", None, "about:blank", 1),
            (2, 100, sha256(html.encode()), "response", None, url[:30], 1),
            (3, 100, sha256(html.encode()), "revisit", 2, url, 1),
        ],
    )


def test_very_long_http_header_is_excluded_from_payload(tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\nLink: " + b"a" * 2_000_000 + b"\r\n\r\n"
    warc_header = (
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
        % (len(http_header) + 4)
    )
    (tmp_path / "long.warc").write_bytes(warc_header + http_header + b"body\r\n\r\n")
    [(chunk, _)] = read_chunks((tmp_path / "long.warc").as_uri())
    assert (chunk["http_head"], chunk["digest_so_far"]) == (
        http_header,
        sha256(b"body"),
    )


def test_hadoop_uri_schemes_are_translated_and_unknown_schemes_fail_fast(
    spark, monkeypatch
):
    assert (
        to_arrow_uri("s3a://bucket/s3a://x")
        == to_arrow_uri("s3n://bucket/s3a://x")
        == "s3://bucket/s3a://x"
    )
    assert (
        to_arrow_uri("wasbs://box@me.blob.core.windows.net/a.blob.b")
        == "abfss://box@me.dfs.core.windows.net/a.blob.b"
    )
    assert to_arrow_uri("hdfs://host/warc") == "hdfs://host/warc"
    monkeypatch.setattr(warc_files, "absolute_uri", lambda _, folder: folder)
    with pytest.raises(ValueError, match="cannot be written to unheard://of/warc"):
        write_archives(spark.range(1), "unheard://of/warc")


def test_records_are_standard_gzip_members_and_revisits_have_no_payload(
    spark, tmp_path
):
    pages = make_dataframe(
        spark,
        [(1, "http://example.com/", "y" * 100), (2, "http://example.org/", "y" * 100)],
        PAGE_SCHEMA,
    )
    chunks = pages_to_chunks(
        pages, utc_timestamp("2025-03-04T05:06:07"), chunk_bytes=30
    )
    write_archives(in_record_order(chunks.repartition(4)), str(tmp_path))
    remaining = b"".join(path.read_bytes() for path in tmp_path.iterdir())
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    for record, payload in zip(sorted(members), [b"y" * 100, b""], strict=True):
        warc_header, block = record.split(b"\r\n\r\n", 1)
        version, *fields = warc_header.decode().split("\r\n")
        headers = dict(field.split(": ", 1) for field in fields)
        assert (version, headers["WARC-Date"]) == ("WARC/1.1", "2025-03-04T05:06:07Z")
        assert headers["WARC-Payload-Digest"] == "sha256:" + sha256(b"y" * 100)
        assert (
            ("WARC-Refers-To" in headers)
            == ("WARC-Profile" in headers)
            == (not payload)
        )
        assert len(block) == int(headers["Content-Length"]) + 4
        assert block.startswith(b"HTTP/1.1 200 OK") and block.endswith(
            b"100\r\n\r\n" + payload + b"\r\n\r\n"
        )


def test_chunks_have_cumulative_digests_and_can_be_rewritten(spark, tmp_path):
    payload = bytes(range(256))
    source_path = tmp_path / "plain.warc"
    warc_header = b"WARC/1.0\r\nWARC-Record-ID: <a>\r\nNote: folded\r\n line\r\ncontent-length: 256\r\n\r\n"
    source_path.write_bytes(warc_header + payload + b"\r\n\r\n")
    manifest = make_dataframe(
        spark,
        [(source_path.as_uri(),), (source_path.as_uri(),), (None,)],
        "archive string",
    )
    rewritten = write_archives(
        read_archives(manifest, chunk_bytes=7), str(tmp_path / "copy")
    )
    columns = [
        "chunk_number",
        "is_last",
        "data",
        "bytes_so_far",
        "digest_so_far",
        "headers.note",
    ]
    assert to_sorted_rows(
        read_archives(rewritten, chunk_bytes=100).select(columns)
    ) == [
        (
            n,
            stop == 256,
            payload[100 * n : stop],
            stop,
            sha256(payload[:stop]),
            "folded line",
        )
        for n, stop in enumerate([100, 200, 256])
    ]


def test_large_record_is_read_with_bounded_memory(tmp_path):
    with gzip.open(tmp_path / "huge.warc.gz", "wb", 1) as sink:
        sink.write(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % (64 << 20))
        sink.writelines([bytes(1 << 20)] * 64)
    tracemalloc.start()
    n_chunks = sum(1 for _ in read_chunks((tmp_path / "huge.warc.gz").as_uri()))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_chunks == 1024 and peak_bytes < 2 << 20


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        b"WARC/1.1\r\nA: b\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut",
    ],
)
def test_malformed_file_error_includes_filename(tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(ValueError, match="broken.warc is not a whole WARC file"):
        list(read_chunks((tmp_path / "broken.warc").as_uri()))


@pytest.mark.parametrize(
    ("left_out", "message"), [(1, "out of order"), (2, "do not add up")]
)
def test_missing_chunk_raises(spark, tmp_path, left_out, message):
    chunks = pages_to_chunks(
        make_dataframe(spark, [(1, "", "z" * 30)], PAGE_SCHEMA), chunk_bytes=10
    )
    with pytest.raises(Exception, match=message):
        write_archives(chunks.filter(F.col("chunk_number") != left_out), str(tmp_path))


def test_empty_table_writes_no_archives(spark, tmp_path):
    archives = write_archives(
        pages_to_chunks(make_dataframe(spark, [], PAGE_SCHEMA)), str(tmp_path)
    )
    assert chunks_to_page_records(read_archives(archives)).collect() == [] and not list(
        tmp_path.iterdir()
    )
