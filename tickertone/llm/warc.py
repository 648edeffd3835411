"""Convert web pages to chunked WARC records with payload deduplication, and summarize records read from archives."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import salted_left_join, utf8_bytes
from tickertone.llm.warc_files import CHUNK_BYTES
from tickertone.session import materialize

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 100
PAGE_ID_HEADER = "Page-ID"
DIGEST_PREFIX = "sha256:"
# Profile URI defined by the WARC standard for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to a chunked WARC record for ``write_archives``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes the response record, and
    the others become revisit records that reference it and store no payload. A page with a null ID is
    always a response. Rows with the same ID and HTML produce the same record type and record ID.

    A null or empty URL is written as ``about:blank``. Spaces in URLs are percent-encoded and control
    characters are removed. URLs and HTML have no length limit. ``captured_at`` defaults to the current time.
    """
    payloads = pages.select(
        "page_id", "url", utf8_bytes("html").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    records = payloads.join(
        _find_revisits(payloads, min_revisit_bytes), ["page_id", "digest"], "left"
    )

    is_revisit = F.col("original").isNotNull()
    payload_bytes = F.length("payload")
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        payload_bytes,
    )
    url = F.replace(F.regexp_replace("url", r"\p{Cntrl}", ""), F.lit(" "), F.lit("%20"))
    stored_bytes = F.when(is_revisit, 0).otherwise(payload_bytes)
    headers = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit(DIGEST_PREFIX), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        PAGE_ID_HEADER: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + stored_bytes,
    }
    header_values = F.array(*(value.cast("string") for value in headers.values()))
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(stored_bytes, F.lit(1)), F.lit(chunk_bytes)
    )
    chunked_records = records.withColumn("record_id", _record_id("page_id")).select(
        "record_id",
        F.map_from_arrays(F.lit(list(headers)), header_values).alias("headers"),
        http_head.cast("binary").alias("http_head"),
        F.size(chunk_starts).alias("n_chunks"),
        F.transform(
            chunk_starts, lambda start: F.substring("payload", start, chunk_bytes)
        ).alias("chunks"),
        is_revisit.alias("is_revisit"),
    )
    chunks = chunked_records.select(
        "*", F.posexplode_outer("chunks").alias("chunk_number", "data")
    )
    return chunks.select(
        "record_id",
        "headers",
        "http_head",
        F.col("chunk_number").cast("long"),
        (F.col("chunk_number") == F.col("n_chunks") - 1).alias("is_last"),
        F.when(F.col("is_revisit"), F.lit(b"")).otherwise(F.col("data")).alias("data"),
    )


def chunks_to_page_records(chunks: DataFrame) -> DataFrame:
    """Summarize the chunks from ``read_archives`` as one row per response or revisit record.

    The output columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``,
    ``url`` and ``n_chunks``. Size and digest are computed from the bytes read, not taken from the headers.
    A revisit gets its size, digest and ``refers_to`` page ID from the response it references; all three are
    null if that response is missing from the input. ``page_id`` is null for records written by other software.
    """
    headers = F.col("headers")
    last_chunks = chunks.filter(
        F.col("is_last") & headers["warc-type"].isin(RESPONSE, REVISIT)
    ).select(
        "record_id",
        headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-refers-to"].alias("original_id"),
        headers["warc-target-uri"].alias("url"),
        (F.col("chunk_number") + 1).alias("n_chunks"),
        "bytes_so_far",
        "digest_so_far",
    )
    records = materialize(last_chunks, "records")
    payload = F.struct("bytes_so_far", "digest_so_far", "page_id").alias("payload")
    responses = records.filter(F.col("record_type") == RESPONSE).select("*", payload)
    originals = responses.groupBy(F.col("record_id").alias("original_id")).agg(
        F.min("payload").alias("payload")
    )
    revisits = salted_left_join(
        records.filter(F.col("record_type") == REVISIT),
        originals,
        "original_id",
        "record_id",
    )
    return responses.unionByName(revisits).select(
        "page_id",
        F.col("payload.bytes_so_far").alias("payload_bytes"),
        F.col("payload.digest_so_far").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == REVISIT, F.col("payload.page_id")).alias(
            "refers_to"
        ),
        "url",
        "n_chunks",
    )


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages whose payload duplicates that of an ``original`` page.

    The result is materialized so that Spark can broadcast it when it is small and avoid shuffling payloads.
    """
    digests = materialize(
        payloads.filter(F.length("payload") >= min_bytes).select("page_id", "digest"),
        "digests",
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("latest")
    )
    originals = id_ranges.filter(F.col("original") < F.col("latest")).drop("latest")
    duplicates = salted_left_join(digests, originals, "digest", "page_id").filter(
        F.col("page_id") > F.col("original")
    )
    return materialize(duplicates.distinct(), "revisits")


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries and revisit records derive the same ID."""
    md5_hex = F.md5(F.concat_ws("/", page_id_col, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
