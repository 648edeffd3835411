"""Small NumPy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values with SplitMix64. Each seed gives a different permutation."""
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def scale(hashes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Map unsigned 64-bit hashes onto ``range(size)`` using their high bits, which preserves order."""
    return ((hashes >> 32) * np.asarray(sizes).astype(np.uint64) >> 32).view(np.int64)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than hashing when most values are unique."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def shard_ranges(
    keys: np.ndarray, n_shards: int, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-empty shards of the sorted keys, and their offsets into ``keys[~mask]`` and ``keys[mask]``."""
    shard_ids = scale(keys, n_shards)
    bounds = np.append(sorted_distinct(shard_ids), n_shards)
    return (
        bounds[:-1],
        np.searchsorted(shard_ids[~mask], bounds),
        np.searchsorted(shard_ids[mask], bounds),
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of numeric lists into a values array and the list offsets."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0) if lists.num_chunks == 1 else lists.combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def as_lists(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list for each of ``n_rows`` rows. The values must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode the values between consecutive offsets as binary blobs, which Spark transfers faster than lists."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode blobs into values and offsets; the inverse of ``as_blobs``."""
    parts = blobs.to_numpy(zero_copy_only=False)
    values = np.frombuffer(b"".join(parts), dtype)
    return values, sizes_to_offsets(list(map(len, parts))) // values.itemsize


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
