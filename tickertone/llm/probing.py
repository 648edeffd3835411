"""Look up document keys in compact arrays that are sharded by key.

The lookup strategy depends on the total array size. Arrays within the broadcast threshold are broadcast,
and arrays up to several times that size are memory-mapped from a mounted shared directory. Neither
strategy shuffles the documents. Otherwise, each bundle of documents (``parcel``) sends each shard one
request row of distinct keys and receives only their values, in the same order. All strategies give the
same result.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickertone.llm.arrays import (
    as_blobs,
    as_lists,
    flatten_blobs,
    scale,
    shard_ranges,
    sorted_distinct,
)
from tickertone.llm.frames import materialize_with_shuffle_cleanup
from tickertone.llm.parcels import materialize_bundles, unpack_bundle
from tickertone.llm.texts import map_texts
from tickertone.session import get_job_dir
from tickertone.sources.files import absolute_uri

MAX_BROADCAST_BYTES = 128 << 20
# Approximate Python workers per machine. Each holds its own copy of a broadcast, but they share a memory-mapped file.
WORKERS_PER_MACHINE = 8
BYTES_PER_MAPPED_FILE = 48 << 20
# Approximate limits on the text volume and number of bundles that one shard replica serves at a time.
TEXT_BYTES_PER_REPLICA = 16 << 20
PARCELS_PER_LANE = 500_000
# Keys use far more disk than their values, so they are shuffled in this many sequential waves.
TASK_WAVES = 2
REQUEST_SCHEMA = "shard long, parcel long, long_keys binary, short_keys binary"
RESPONSE_SCHEMA = "shard long, parcel long, long_values binary, short_values binary"

LookupFn = Callable[[np.ndarray], np.ndarray]
ShardReader = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ShortKeyCodec:
    """Codec for keys that can be shuffled as 32 bits and whose values fit in one byte.

    ``among(keys)`` returns a mask of eligible keys, ``shorten`` encodes them as signed 32-bit integers,
    and ``widen`` decodes those into keys that map to the same values within their shard.
    """

    among: Callable[[np.ndarray], np.ndarray]
    shorten: Callable[[np.ndarray], np.ndarray]
    widen: Callable[[np.ndarray], np.ndarray]


NO_SHORT_KEYS = ShortKeyCodec(
    lambda keys: np.zeros(len(keys), bool), np.int32, np.uint64
)


@dataclass(frozen=True)
class ShardedArrays:
    """A materialized table with one row per non-empty shard: ``shard``, ``n_bytes`` and its arrays.

    ``read(table, rows, keys)`` looks up unsigned 64-bit keys, each in the given row of a sorted Arrow
    table of shards, and returns their values, with 0 for missing keys.
    """

    shards: DataFrame
    n_shards: int
    read: ShardReader
    short_keys: ShortKeyCodec = NO_SHORT_KEYS

    def n_bytes(self) -> int:
        """Return the total size of all arrays in bytes."""
        return self.shards.agg(F.sum("n_bytes")).first()[0] or 0


@dataclass(frozen=True)
class TextLookup:
    """Callbacks that extract lookup keys from texts and compute results from the looked-up values.

    ``keys_of(texts)`` returns every key the texts may need, in any order and possibly with duplicates.
    ``compute(texts, lookup)`` returns one value of type ``returns`` per text.
    """

    keys_of: Callable[[list[bytes]], np.ndarray]
    compute: Callable[[list[bytes], LookupFn], pa.Array]
    returns: str


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard id for a key. Equivalent to ``arrays.scale``."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 32) * n_shards, 32)


def distinct_keys(
    extract_keys: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], text_col: str
) -> Column:
    """Return an array column with the distinct keys of each text."""

    def build_key_lists(texts: list[bytes]) -> pa.Array:
        keys, text_indices = extract_keys(texts)
        order = np.lexsort((keys, text_indices))
        keys = keys[order]
        text_indices = text_indices[order]
        is_first = np.ones(len(keys), bool)
        is_first[1:] = (keys[1:] != keys[:-1]) | (text_indices[1:] != text_indices[:-1])
        return as_lists(
            keys[is_first].view(np.int64), text_indices[is_first], len(texts)
        )

    return map_texts(lambda: build_key_lists, "array<long>", text_col)


def with_lookup_column(
    docs: DataFrame,
    name: str,
    arrays: ShardedArrays,
    text_lookup: TextLookup,
    text_col: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the column ``name``, computed by ``text_lookup`` from each text and the arrays."""
    n_bytes = arrays.n_bytes()
    if n_bytes <= max_broadcast_bytes:
        load_tables = _broadcast_shards(arrays.shards)
    elif n_bytes <= WORKERS_PER_MACHINE * max_broadcast_bytes and (
        shard_dir := _new_mounted_path(docs.sparkSession)
    ):
        load_tables = _memory_map_shards(
            arrays.shards.coalesce(n_bytes // BYTES_PER_MAPPED_FILE + 1), shard_dir
        )
    else:
        return _with_shuffle_lookup(docs, name, arrays, text_lookup, text_col)
    n_shards = arrays.n_shards
    read_shard = arrays.read
    compute = text_lookup.compute

    def init_task() -> Callable[[list[bytes]], pa.Array]:
        lookup = _make_shard_lookup(load_tables(), n_shards, read_shard)
        return lambda texts: compute(texts, lookup)

    return docs.withColumn(name, map_texts(init_task, text_lookup.returns, text_col))


def _broadcast_shards(shards: DataFrame) -> Callable[[], list[pa.Table]]:
    """Broadcast all shards as one Arrow table and return a function that loads it in a task."""
    broadcast = shards.sparkSession.sparkContext.broadcast(
        _sort_by_shard(shards.toArrow())
    )
    pa.default_memory_pool().release_unused()
    return lambda: [broadcast.value]


def _new_mounted_path(spark: SparkSession) -> str | None:
    """Return a new path in the shared directory, or None if it is not mounted on the local file system."""
    uri = urlsplit(absolute_uri(spark, get_job_dir(spark, "mapped-shards")))
    return unquote(uri.path) if uri.scheme == "file" else None


def _memory_map_shards(
    shards: DataFrame, shard_dir: str
) -> Callable[[], list[pa.Table]]:
    """Write one file per partition and return a function that memory-maps them. The driver collects only paths."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            # Each task attempt uses a unique file name, so a retry never overwrites a memory-mapped file.
            table = _sort_by_shard(pa.Table.from_batches(buffered))
            path = f"{shard_dir}/{uuid.uuid4().hex}.arrow"
            os.makedirs(shard_dir, exist_ok=True)
            with pa.OSFile(path, "wb") as sink, pa.ipc.new_file(
                sink, table.schema
            ) as writer:
                writer.write_table(table)
            del buffered, table
            pa.default_memory_pool().release_unused()
            yield pa.record_batch({"path": [path]})

    paths = [
        row.path for row in shards.mapInArrow(write_partition, "path string").collect()
    ]
    return lambda: [pa.ipc.open_file(pa.memory_map(path)).read_all() for path in paths]


def _sort_by_shard(table: pa.Table) -> pa.Table:
    """Sort the table by shard into a single chunk. Slices are zero-copy, so the arrays are copied only once."""
    rows = [table.slice(row, 1) for row in np.argsort(table["shard"].to_numpy())]
    return pa.concat_tables(rows or [table]).combine_chunks()


def _make_shard_lookup(
    tables: Sequence[pa.Table], n_shards: int, read_shard: ShardReader
) -> LookupFn:
    """Build a lookup function over tables that together contain all shards."""
    shard_to_table, shard_to_row = np.full((2, n_shards), -1, np.int32)
    for table_index, table in enumerate(tables):
        table_shards = table["shard"].to_numpy()
        shard_to_table[table_shards], shard_to_row[table_shards] = (
            table_index,
            np.arange(len(table)),
        )

    def lookup(keys: np.ndarray) -> np.ndarray:
        shards = scale(keys, n_shards)
        values = np.zeros(len(keys), np.int64)
        table_indices = shard_to_table[shards]
        for table_index, table in enumerate(tables):
            if len(key_indices := np.flatnonzero(table_indices == table_index)):
                values[key_indices] = read_shard(
                    table, shard_to_row[shards[key_indices]], keys[key_indices]
                )
        return values

    return lookup


def _with_shuffle_lookup(
    docs: DataFrame,
    name: str,
    arrays: ShardedArrays,
    text_lookup: TextLookup,
    text_col: str,
) -> DataFrame:
    """Shuffle each bundle's keys to their shards and compute its rows' results from the responses."""
    n_shards = arrays.n_shards
    short_keys = arrays.short_keys

    def extract_bundle_keys(bundle: pa.BinaryScalar) -> np.ndarray:
        return sorted_distinct(
            np.concatenate(
                [text_lookup.keys_of(texts) for _, texts in unpack_bundle(bundle)]
            )
        )

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, bundle in zip(batch["parcel"].to_pylist(), batch["rows"]):
                yield _build_requests(
                    bundle_id, extract_bundle_keys(bundle), n_shards, short_keys
                )

    def compute_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, responses in zip(batch["rows"], batch["answers"]):
                lookup = _make_response_lookup(
                    extract_bundle_keys(bundle), responses.values, short_keys
                )
                for row_batch, texts in unpack_bundle(bundle):
                    yield row_batch.append_column(
                        "result", text_lookup.compute(texts, lookup)
                    )

    def materialize_responses(wave: DataFrame) -> DataFrame:
        wave_responses = _serve_requests(
            wave.mapInArrow(generate_requests, REQUEST_SCHEMA),
            arrays,
            _replica_count(wave, n_shards),
        )
        return materialize_with_shuffle_cleanup(wave_responses, "answers")

    row_without_text = F.struct("*").withField(text_col, F.lit(False))
    wrapped = docs.select(F.col(text_col).alias("text"), row_without_text.alias("row"))
    bundles = materialize_bundles(wrapped)
    waves = [
        bundles.filter(F.pmod(F.xxhash64("parcel"), F.lit(TASK_WAVES)) == wave)
        for wave in range(TASK_WAVES)
    ]
    responses = reduce(DataFrame.union, map(materialize_responses, waves))
    sorted_responses = F.sort_array(
        F.collect_list(F.struct("shard", "long_values", "short_values"))
    )
    joined = bundles.join(
        responses.groupBy("parcel")
        .agg(sorted_responses.alias("answers"))
        .hint("merge"),
        "parcel",
        "left",
    )
    schema = StructType(
        [
            *wrapped.schema,
            StructField("result", StructType.fromDDL(text_lookup.returns)),
        ]
    )
    results = joined.select(
        "rows", F.coalesce("answers", F.array()).alias("answers")
    ).mapInArrow(compute_results, schema)
    restored = results.withColumn(
        "row", F.col("row").withField(text_col, F.col("text"))
    )
    return restored.select("row.*", F.col("result").alias(name))


def _build_requests(
    parcel: int, keys: np.ndarray, n_shards: int, short_keys: ShortKeyCodec
) -> pa.RecordBatch:
    """Build one request row for each shard that covers any of the sorted keys."""
    is_short = short_keys.among(keys)
    shards, long_offsets, short_offsets = shard_ranges(keys, n_shards, is_short)
    return pa.record_batch(
        {
            "shard": shards,
            "parcel": np.full(len(shards), parcel),
            "long_keys": as_blobs(keys[~is_short], long_offsets),
            "short_keys": as_blobs(short_keys.shorten(keys[is_short]), short_offsets),
        }
    )


def _replica_count(bundles: DataFrame, n_shards: int) -> int:
    """Return the number of replicas per shard. Replication lets a small model serve a large corpus."""
    n_bundles, n_bytes = bundles.agg(F.count("*"), F.sum("n_bytes")).first()
    return (
        max(
            (n_bytes or 0) // (n_shards * TEXT_BYTES_PER_REPLICA),
            n_bundles // PARCELS_PER_LANE,
        )
        + 1
    )


def _serve_requests(
    requests: DataFrame, arrays: ShardedArrays, n_replicas: int
) -> DataFrame:
    """Look up the values for each request's keys. Requests to a missing shard return zeros."""
    read_shard = arrays.read
    decode_keys = arrays.short_keys.widen

    def serve_shard(shard: pa.Table, shard_requests: pa.Table) -> pa.Table:
        def lookup(keys: np.ndarray) -> np.ndarray:
            zeros = np.zeros(len(keys), np.int64)
            return read_shard(shard, zeros, keys) if len(shard) and len(keys) else zeros

        long_keys, long_offsets = flatten_blobs(shard_requests["long_keys"], np.uint64)
        short_keys, short_offsets = flatten_blobs(
            shard_requests["short_keys"], np.int32
        )
        return pa.table(
            {
                "shard": shard_requests["shard"],
                "parcel": shard_requests["parcel"],
                "long_values": as_blobs(
                    lookup(long_keys).astype(np.int64), long_offsets
                ),
                "short_values": as_blobs(
                    lookup(decode_keys(short_keys)).astype(np.uint8), short_offsets
                ),
            }
        )

    replicas = arrays.shards.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    salted = requests.withColumn("lane", F.pmod(F.hash("parcel"), F.lit(n_replicas)))
    return (
        replicas.groupBy("shard", "lane")
        .cogroup(salted.groupBy("shard", "lane"))
        .applyInArrow(serve_shard, RESPONSE_SCHEMA)
    )


def _make_response_lookup(
    requested_keys: np.ndarray, responses: pa.StructArray, short_keys: ShortKeyCodec
) -> LookupFn:
    """Build a lookup over the sorted requested keys. Shards are key ranges, so responses are already in key order."""
    values = np.zeros(len(requested_keys), np.int64)
    is_short = short_keys.among(requested_keys)
    values[~is_short] = flatten_blobs(responses.field("long_values"), np.int64)[0]
    values[is_short] = flatten_blobs(responses.field("short_values"), np.uint8)[0]

    def lookup(keys: np.ndarray) -> np.ndarray:
        # Sort the keys before the binary search for better CPU cache locality.
        order = np.argsort(keys)
        result = np.empty(len(keys), np.int64)
        result[order] = values[np.searchsorted(requested_keys, keys[order])]
        return result

    return lookup
