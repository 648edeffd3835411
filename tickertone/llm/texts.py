"""Pass whole texts to Python UDFs in size-bounded batches and split them into words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.llm.arrays import (
    expand_ranges,
    splitmix64,
    sizes_to_offsets,
    iter_batch_slices,
)
from tickertone.llm.frames import utf8_bytes

TEXT_BATCH_BYTES = 1 << 20
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


class WordSpans:
    """Word offsets for a batch of texts, indexed consecutively, without allocating a Python object per word.

    ``translation_table`` is a ``bytes.translate`` table that maps every word separator to a space.
    """

    def __init__(self, texts: list[bytes], translation_table: bytes) -> None:
        self.flat = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.flat, np.uint8) != 32
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first_of_text = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self._eight_bytes = np.ndarray(
            len(self.flat) - 7, "<u8", self.flat, strides=(1,)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.first_of_text, word_indices, "right") - 1

    def heads(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each span's prefix of up to eight bytes, packed into an integer."""
        return self._eight_bytes[starts] << 8 * (
            8 - np.minimum(lengths, 8).view(np.uint64)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing position-dependent hashes of its eight-byte blocks."""
        lengths = self.ends - self.starts
        hashes = splitmix64(
            splitmix64(self.heads(self.starts, lengths)) + lengths.view(np.uint64)
        )
        long_words = np.flatnonzero(lengths > 8)
        range_indices, block_indices = expand_ranges(
            np.ones_like(long_words), (lengths[long_words] + 7) // 8
        )
        word_indices = long_words[range_indices]
        blocks = self.heads(
            self.starts[word_indices] + 8 * block_indices,
            lengths[word_indices] - 8 * block_indices,
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(splitmix64(blocks) + block_indices.view(np.uint64)),
        )
        return hashes


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield consecutive whole texts in batches of about 1 MiB, each with its slice of the input array."""
    for row_slice in iter_batch_slices(
        pc.binary_length(texts).to_numpy(), TEXT_BATCH_BYTES
    ):
        yield row_slice, texts[row_slice].to_numpy(zero_copy_only=False).tolist()


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Split a text on ASCII whitespace and yield its words in batches of about 1 MiB."""
    start = 0
    while start < len(text):
        separator = WHITE_SPACE.search(text, start + TEXT_BATCH_BYTES)
        stop = separator.end() if separator else len(text)
        yield text[start:stop].split()
        start = stop


def map_texts(
    init_task: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Compute a column from each text with a batched Arrow UDF.

    ``init_task()`` runs once per task. It returns a function that takes a list of UTF-8 texts and one
    Arrow array for each of ``extra_cols``, and returns one value per text.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        compute = init_task()
        for batch in batches:
            texts, *extra_arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice, text_batch in iter_text_batches(texts):
                yield compute(text_batch, *(array[row_slice] for array in extra_arrays))

    return F.arrow_udf(apply, return_type)(utf8_bytes(text), *extra_cols)
