"""Read and write WARC archives (ISO 28500) as a table of chunks, without buffering whole records in memory.

Each chunk row contains its record's ``record_id``, WARC ``headers`` and ``http_head``, a zero-based
``chunk_number``, an ``is_last`` flag, and a slice of the payload as ``data``. An empty payload is one empty chunk.
Tasks stream the files through PyArrow, so they must be on a file system it supports: a shared mount,
HDFS, S3, Google Cloud Storage or Azure. PyArrow reads credentials from the environment, not from Hadoop.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import sys
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, count

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.session import materialize, task_count
from tickertone.sources.files import absolute_uri

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 256 << 20
BATCH_BYTES = 4 << 20
VERSION_LINE_BYTES = 64
ROWS_PER_BATCH = 64
COMPRESSION_LEVEL = 4
END_OF_RECORD = b"\r\n\r\n"

WRITE_COLUMNS = ("record_id", "headers", "http_head", "chunk_number", "is_last", "data")
READ_CHUNK_SCHEMA = (
    "archive string, record_id string, headers map<string, string>, http_head binary, chunk_number long,"
    " is_last boolean, data binary, bytes_so_far long, digest_so_far string"
)


def in_record_order(chunks: DataFrame) -> DataFrame:
    """Repartition by record and sort within partitions to restore chunk order after a shuffle."""
    return chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_number"
    )


def write_archives(
    chunks: DataFrame, output_dir: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write chunks to ``.warc.gz`` files and return a manifest of ``archive``, ``n_records`` and ``n_bytes``.

    Each record is a separate gzip member, and output rolls over to a new file after ``archive_bytes``.
    The write fails unless each record's chunks are contiguous and ordered within a partition and add up
    to its ``Content-Length``. Empty input produces no files.

    Every task attempt uses new file names and nothing is overwritten, so a lost executor may leave an
    orphan file: only files in the manifest are valid. If PyArrow cannot access ``output_dir``, a
    ``ValueError`` is raised before any task starts.
    """
    uri = absolute_uri(chunks.sparkSession, output_dir)
    try:
        FileSystem.get_file_info(*FileSystem.from_uri(to_arrow_uri(uri)))
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"Archives cannot be written to {output_dir}: {error}"
        ) from error

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(to_arrow_uri(uri))
        rows = _iter_rows(batches)
        for first_archive_chunk in rows:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            file_system.create_dir(path)
            with file_system.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=1 << 20
            ) as sink:
                for first_record_chunk in chain([first_archive_chunk], rows):
                    _write_record(sink, first_record_chunk, rows)
                    n_records += 1
                    if (n_bytes := sink.tell()) >= archive_bytes:
                        break
            yield pa.record_batch(
                {
                    "archive": [f"{uri}/{file_name}"],
                    "n_records": [n_records],
                    "n_bytes": [n_bytes],
                }
            )

    manifest = chunks.select(*WRITE_COLUMNS).mapInArrow(
        write_partition, "archive string, n_records long, n_bytes long"
    )
    return materialize(manifest, "archives")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records as chunks from the plain or gzipped files whose URIs are in the ``archive`` column.

    Each chunk also includes its source ``archive`` and the cumulative payload size and hex SHA-256 through
    that chunk, as ``bytes_so_far`` and ``digest_so_far``. Header names are lowercased, and duplicate headers
    keep the last value. Non-HTTP records have an empty ``http_head``. Null URIs are skipped and duplicate
    URIs are read once. A truncated or malformed file raises an error that includes its URI. Headers are
    loaded fully into memory, with no size limit.
    """
    schema = to_arrow_schema(StructType.fromDDL(READ_CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_chunks, n_bytes = [], 0
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                for chunk, size in read_chunks(archive, chunk_bytes):
                    buffered_chunks.append(chunk)
                    if (n_bytes := n_bytes + size) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffered_chunks, schema)
                        buffered_chunks, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_chunks, schema)

    files = (
        archives.select("archive")
        .dropna()
        .distinct()
        .repartition(task_count(archives.sparkSession))
    )
    return files.mapInArrow(read_partition, READ_CHUNK_SCHEMA)


def read_chunks(
    archive: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[dict, int]]:
    """Stream one file's chunk rows, each with its size in bytes."""
    file_system, path = FileSystem.from_uri(to_arrow_uri(archive))
    with file_system.open_input_stream(path, compression=None) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            while version_line := stream.readline(VERSION_LINE_BYTES):
                if version_line.startswith(b"WARC/"):
                    yield from _read_record(stream, archive, chunk_bytes)
                elif version_line.strip():
                    raise ValueError(f"a record begins with {version_line[:20]!r}")
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{archive} is not a whole WARC file: {error}") from error


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop S3 or Azure connector URI to its PyArrow equivalent."""
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    return re.sub(r"^wasb(s?://[^/.]+)\.blob\.", r"abfs\1.dfs.", uri)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch[start : start + ROWS_PER_BATCH].to_pylist()


def _write_record(
    sink: pa.NativeFile, first_chunk: dict, remaining_chunks: Iterator[dict]
) -> None:
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=16 + zlib.MAX_WBITS)
    record_id = first_chunk["record_id"]
    http_head = first_chunk["http_head"] or b""
    fields = [
        (name, value) for name, value in first_chunk["headers"] if value is not None
    ]
    lines = [
        f"{name}: {value}".replace("\r", " ").replace("\n", " ")
        for name, value in fields
    ]
    sink.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head
        )
    )
    remaining_bytes = _content_length(
        {name.lower(): value for name, value in fields}
    ) - len(http_head)
    for chunk_number, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_number"]) != (record_id, chunk_number):
            raise ValueError(
                f"The chunks of {record_id} are out of order; see in_record_order"
            )
        data = chunk["data"] or b""
        sink.write(compressor.compress(data))
        remaining_bytes -= len(data)
        if chunk["is_last"]:
            break
    if remaining_bytes:
        raise ValueError(
            f"The chunks of {record_id} do not add up to its Content-Length"
        )
    sink.write(compressor.compress(END_OF_RECORD) + compressor.flush())


def _read_record(
    stream: io.BufferedIOBase, archive: str, chunk_bytes: int
) -> Iterator[tuple[dict, int]]:
    header_block = _read_header_block(stream)
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n") if line)
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
    content_length = _content_length(headers)
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_head = _read_header_block(stream, content_length) if is_http else b""
    record_id = headers.get("warc-record-id")
    record = {
        "archive": archive,
        "record_id": record_id,
        "headers": headers,
        "http_head": http_head,
    }

    payload_bytes = content_length - len(http_head)
    bytes_read = 0
    digest = hashlib.sha256()
    for chunk_number in count():
        read_size = min(chunk_bytes, payload_bytes - bytes_read)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise EOFError(f"it ends inside {record_id}")
        digest.update(data)
        bytes_read += read_size
        progress = {
            "is_last": bytes_read == payload_bytes,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.hexdigest(),
        }
        yield {**record, "chunk_number": chunk_number, "data": data, **progress}, len(
            header_block
        ) + len(http_head) + read_size
        if bytes_read == payload_bytes:
            return


def _read_header_block(stream: io.BufferedIOBase, limit: int = sys.maxsize) -> bytes:
    """Read up to and including the first blank line, stopping at ``limit`` bytes to stay within the record."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _content_length(headers: dict[str, str]) -> int:
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    return int(headers["content-length"])
