"""Broadcast pretrained vocabularies to the executors and encode texts with them. No tokenizer is trained."""

from __future__ import annotations

import base64
import json
import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickertone.llm.arrays import sizes_to_offsets

ID_BYTES = 4
MAX_CACHED_WORDS = 2_000_000

# Most words consist of ASCII and Latin-1 letters followed by at most one punctuation mark.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = ".,;:!?"

# The GPT-2 pre-tokenization pattern. The {256} group does not change the matches; it consumes long
# whitespace runs in chunks, where the original pattern would overflow the regex engine's stack.
BYTE_PAIR_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
# The CLIP pre-tokenization pattern. Its matches never contain whitespace.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers that never use context across whitespace, and initial pre-tokenizers that discard whitespace.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORDWISE_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]

SpanEncoder = Callable[[bytes], tuple[np.ndarray, np.ndarray]]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class IdEncoder:
    """Encode texts to the exact token ids of a ``tokenizers`` file, as little-endian uint32 without special tokens.

    If the tokenizer config guarantees that words are tokenized independently, each distinct word is
    encoded once and cached, and words of plain letters are passed directly to the tokenizer's model.
    """

    def __init__(self, settings: str) -> None:
        self.tokenizer = _build_full_text_tokenizer(settings)
        self.wordwise = is_wordwise(json.loads(settings))
        self.known_words = self.known_ids = pa.array([], pa.binary())

        # Probe the tokenizer for each character's pre-tokenized form and for the punctuation it splits off words.
        char_map = {char: "".join(self._pieces(char)) for char in LETTERS + PUNCTUATION}
        mapped_a = char_map["a"]
        letters = [
            char
            for char in LETTERS
            if self._pieces(f"a{char}a") == [mapped_a + char_map[char] + mapped_a]
        ]
        punctuation = [
            char
            for char in PUNCTUATION
            if self._pieces(f"a{char}") == [mapped_a, char_map[char]]
        ]
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        use_fast_path = (
            letters
            and punctuation
            and not any(set(content) <= set(char_map) for content in added_tokens)
        )
        self.plain = (
            f"^[{''.join(letters)}]+[{''.join(punctuation)}]?$"
            if use_fast_path
            else "$."
        )
        self.spelling = str.maketrans(char_map)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text."""
        if not self.wordwise:
            return self._by_tokenizer(texts)
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        unique_words = words.dictionary
        is_plain = pc.match_substring_regex(unique_words, self.plain)
        stems = pc.if_else(
            is_plain, pc.ascii_rtrim(unique_words, PUNCTUATION), unique_words
        ).view(pa.binary())
        punctuation = pc.if_else(
            pc.equal(stems, unique_words),
            b"",
            pc.binary_slice(unique_words.view(pa.binary()), -1),
        )
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        ids = self._remembered(parts.dictionary).take(parts.indices)
        ids = pc.binary_join_element_wise(ids[: len(stems)], ids[len(stems) :], b"")
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        )

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        if len(self.known_words) > MAX_CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newer entries.
            n_retained = MAX_CACHED_WORDS // 2
            self.known_words, self.known_ids = (
                self.known_words[:n_retained],
                self.known_ids[:n_retained],
            )
        word_idx = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses).view(pa.string()), self.plain
        ).to_numpy(zero_copy_only=False)
        ids = [
            self._by_model(words.take(misses[is_plain])),
            self._by_tokenizer(words.take(misses[~is_plain])),
        ]
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_idx[misses] = len(self.known_words) + np.arange(len(misses))
        self.known_words = pa.concat_arrays([self.known_words, words.take(misses)])
        self.known_ids = pa.concat_arrays([self.known_ids, *ids])
        return self.known_ids.take(cache_idx)

    def _by_tokenizer(self, texts: pa.Array) -> pa.Array:
        strings = (
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        )
        return _serialize_token_ids(
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings
        )

    def _by_model(self, words: pa.Array) -> pa.Array:
        pre_tokenized = (
            b" ".join(words.to_numpy(zero_copy_only=False))
            .decode()
            .translate(self.spelling)
            .split()
        )
        return _serialize_token_ids(
            [token.id for token in tokens]
            for tokens in map(self.tokenizer.model.tokenize, pre_tokenized)
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def make_id_encoder_loader(spark: SparkSession, path: str) -> Callable[[], IdEncoder]:
    """Return a function that tasks call to load the ``IdEncoder`` for a ``tokenizers`` file.

    Workers reuse their copy of a broadcast across tasks, so the encoder and its word cache are reused too.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"settings": Path(path).read_text(encoding="utf-8")}
    )

    def load_encoder() -> IdEncoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = IdEncoder(
                broadcast_state.value["settings"]
            )
        return broadcast_state.value["encoder"]

    return load_encoder


def make_span_encoder_loader(
    spark: SparkSession, path: str, pattern: str = BYTE_PAIR_PATTERN
) -> Callable[[], SpanEncoder]:
    """Return a function that tasks call to load an encoder mapping valid UTF-8 text to token character spans.

    ``path`` is a ``tokenizers`` file, or a ``.tiktoken`` file of BPE ranks to use with ``pattern``. A token
    that contains only some bytes of a character spans the whole character.
    """
    broadcast_vocab = spark.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )

    def load_tiktoken_encoder() -> SpanEncoder:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, broadcast_vocab.value.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        n_bytes = np.bincount(list(ranks.values()), list(map(len, ranks))).astype(
            np.int64
        )

        def encode_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
            byte_offsets = sizes_to_offsets(
                n_bytes[encoding.encode_to_numpy(text.decode(), disallowed_special=())]
            )
            if text.isascii():
                return byte_offsets[:-1], byte_offsets[1:]
            cumulative_chars = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
            return (
                cumulative_chars[byte_offsets[:-1]] - 1,
                cumulative_chars[byte_offsets[1:] - 1],
            )

        return encode_spans

    def load_huggingface_encoder() -> SpanEncoder:
        tokenizer = _build_full_text_tokenizer(broadcast_vocab.value)
        tokenizer.encode_special_tokens = True

        def encode_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
            offsets = tokenizer.encode(text.decode(), add_special_tokens=False).offsets
            return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)

        return encode_spans

    return (
        load_tiktoken_encoder
        if path.endswith(".tiktoken")
        else load_huggingface_encoder
    )


def is_wordwise(settings: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    normalizer = settings["normalizer"] or {"normalizers": []}
    pre_tokenizer = settings["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_step in WORDWISE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in settings["added_tokens"]
        )
        and not settings["model"].get("dropout")
    )


def _serialize_token_ids(encodings: Iterable[list[int]]) -> pa.Array:
    flat_ids, offsets = [], [0]
    for ids in encodings:
        flat_ids += ids
        offsets.append(ID_BYTES * len(flat_ids))
    buffers = [
        None,
        pa.py_buffer(np.array(offsets, np.int32)),
        pa.py_buffer(np.array(flat_ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_full_text_tokenizer(settings: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(settings)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
