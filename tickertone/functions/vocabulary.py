"""Match and look up entries of a large vocabulary, at a per-text cost that barely grows with its size."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LINEAR_BRANCHES = 4


class TrieBranch(NamedTuple):
    """Trie edges for the code points from ``low`` to ``high``, and the suffix pattern they share."""

    low: int
    high: int
    rest: str


def trie_pattern(entries: Iterable[str]) -> str:
    """Build a regex that matches the longest of the non-empty ``entries`` at a given position.

    The regex is structured as a trie, so a prefix shared by many entries is matched only once.
    Java tries alternatives sequentially, so nodes with many edges use lookaheads to binary search them.
    """
    branches: list[TrieBranch] = []
    for code_point, group in groupby(
        sorted(set(entries) - {""}), key=lambda entry: ord(entry[0])
    ):
        suffixes = [entry[1:] for entry in group]
        suffix_pattern = (
            "" if suffixes == [""] else trie_pattern(suffixes) + "?" * ("" in suffixes)
        )
        if branches and branches[-1][1:] == (code_point - 1, suffix_pattern):
            branches[-1] = branches[-1]._replace(high=code_point)
        else:
            branches.append(TrieBranch(code_point, code_point, suffix_pattern))
    return _build_alternation(branches) if branches else "(?!)"


def hashed_lookup(
    mapping: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a lookup function (null for missing keys). Spark scans maps linearly, so this uses small hash buckets."""
    buckets: list[dict] = [{} for _ in range(len(mapping) + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    buckets_col = F.from_json(
        F.lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
    )
    return lambda key: F.try_element_at(buckets_col[F.crc32(key) % len(buckets)], key)


def _build_alternation(branches: Sequence[TrieBranch]) -> str:
    if len(branches) <= MAX_LINEAR_BRANCHES:
        options = [
            _build_char_range(low, high) + suffix_pattern
            for low, high, suffix_pattern in branches
        ]
    else:
        halves = branches[: len(branches) // 2], branches[len(branches) // 2 :]
        options = [
            f"(?={_build_char_range(half[0].low, half[-1].high)}){_build_alternation(half)}"
            for half in halves
        ]
    return f"(?:{'|'.join(options)})"


def _build_char_range(low: int, high: int) -> str:
    first, last = (
        rf"\x{code_point:02x}" if code_point < 128 else chr(code_point)
        for code_point in (low, high)
    )
    return first if low == high else f"[{first}-{last}]"
