"""Compress vectors to one byte per subvector by product quantisation (Jégou et al., TPAMI 2011).

Each component x is quantised to ``floor(scale * x)``, and all further arithmetic is on integers, so codes and
codebooks do not depend on partitioning or row order.

Vectors that are null or contain a null or non-finite component are dropped. All others, including empty ones,
are zero-padded to the maximum length, rounded up to a multiple of the number of subvectors. Components large
enough to overflow a subvector's squared distance (a few million with typical settings) are clipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.arrays import (
    as_blobs,
    as_structs,
    expand_ranges,
    flatten_blobs,
    flatten_lists,
)
from tickertone.llm.frames import unique_column_name, aggregate_to_array
from tickertone.llm.gnat import Gnat
from tickertone.sources.tables import VersionedTable

MAX_CENTROIDS = 256
COMPONENTS_PER_BATCH = 1 << 20
LONG_MAX = 2**63 - 1
CODEBOOKS_SCHEMA = (
    "components array<long>, n_parts int, n_entries int, width int, scale long"
)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, indexed as ``entries[subvector, centroid]``. Their total size is ``n_entries`` vectors."""

    entries: np.ndarray
    scale: int

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Quantise the vectors to integers and split them into subvectors, indexed by subvector and row."""
        n_parts, _, subvector_dim = self.entries.shape
        (values, offsets), limit = (
            flatten_lists(vectors),
            math.isqrt(LONG_MAX // subvector_dim) // 2,
        )
        if np.diff(offsets).max(initial=0) > n_parts * subvector_dim:
            raise ValueError(
                f"The codebooks were trained on vectors of at most {n_parts * subvector_dim} components"
            )
        padded = np.zeros((len(vectors), n_parts * subvector_dim), np.int64)
        scaled = np.floor(values.clip(-limit, limit) * self.scale).clip(-limit, limit)
        padded[expand_ranges(np.zeros(len(vectors), np.int64), np.diff(offsets))] = (
            scaled
        )
        return (
            padded.reshape(len(vectors), n_parts, subvector_dim).swapaxes(0, 1).copy()
        )

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the subvectors, nearest centroid indices and squared distances for each batch of vectors."""
        if not self.entries.size:
            raise ValueError("The codebooks were trained on no vectors")
        trees = [Gnat(centroids) for centroids in self.entries]
        batch_size = COMPONENTS_PER_BATCH // self.entries[:, 0].size + 1
        for start in range(0, len(vectors), batch_size):
            subvectors = self.parts_of(vectors[start : start + batch_size])
            yield subvectors, *np.stack(
                [tree.nearest(queries) for tree, queries in zip(trees, subvectors)],
                axis=1,
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the codebooks as the latest version at ``path``. Decoding requires the codebooks used to encode."""
        row = self.entries.ravel().tolist(), *self.entries.shape, self.scale
        VersionedTable(spark, path, []).replace(
            spark.createDataFrame([row], CODEBOOKS_SCHEMA).coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load the latest fully written version of the codebooks."""
        components, *shape, scale = VersionedTable(spark, path, []).read().first()
        return cls(np.array(components, np.int64).reshape(shape), scale)


def train_codebooks(
    embeddings: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    n_rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Fit one k-means codebook per subvector on all valid vectors, seeded from those with the smallest ids.

    Each round assigns subvectors to their nearest centroid (lowest index on ties) and updates each centroid to the
    floored cluster mean; empty clusters are unchanged. Tasks pre-aggregate locally, so duplicate vectors cause no
    skew. Rows are not deduplicated. Null ids sort last, and equal ids are ordered by vector. With fewer vectors
    than ``n_entries`` there is one centroid per vector, so an empty table yields none.
    """
    if not 0 < n_entries <= MAX_CENTROIDS:
        raise ValueError(
            f"A code has one byte per part, so n_entries must be from 1 to {MAX_CENTROIDS}"
        )
    valid_vectors = (
        embeddings.filter(_is_valid_vector(vector_col))
        .select(id_col, _as_doubles(vector_col))
        .toDF("id", "vector")
    )
    subvector_dim = math.ceil(
        (valid_vectors.agg(F.max(F.size("vector"))).first()[0] or 1) / n_parts
    )
    seeds = [
        row.vector
        for row in valid_vectors.orderBy(F.asc_nulls_last("id"), "vector").take(
            n_entries
        )
    ]
    codebooks = Codebooks(np.zeros((n_parts, 0, subvector_dim), np.int64), scale)
    if not seeds:
        return codebooks
    codebooks = replace(
        codebooks, entries=codebooks.parts_of(pa.array(seeds, pa.list_(pa.float64())))
    )
    for _ in range(n_rounds):
        codebooks = _update_centroids(codebooks, valid_vectors.select("vector"))
    return codebooks


def encode_vectors(
    embeddings: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Keep rows with a valid vector and add its ``code`` (one byte per subvector) and squared ``error``.

    All columns are kept and nothing is shuffled. The error is in scaled integer units, or null if it overflows a long.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for _, centroid_idx, squared_distances in codebooks.assign(vectors):
                codes = centroid_idx.T.astype(np.uint8).ravel()
                cumulative_error = squared_distances.cumsum(0)
                yield as_structs(
                    code=as_blobs(
                        codes, np.arange(0, len(codes) + 1, len(centroid_idx))
                    ),
                    error=pa.array(
                        cumulative_error[-1], mask=(cumulative_error < 0).any(0)
                    ),
                )

    temp_col = unique_column_name(embeddings, "encoded")
    encode_udf = F.arrow_udf(encode, "code binary, error long")
    encoded = embeddings.filter(_is_valid_vector(vector_col)).withColumn(
        temp_col, encode_udf(_as_doubles(vector_col))
    )
    return encoded.withColumns(
        {field: F.col(temp_col)[field] for field in ("code", "error")}
    ).drop(temp_col)


def decode_vectors(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct vectors from codes, using the midpoint of each quantisation step. Null codes decode to null."""

    def decode(codes: pa.Array) -> pa.Array:
        n_parts, _, subvector_dim = codebooks.entries.shape
        centroid_idx, offsets = flatten_blobs(codes.fill_null(b""), np.uint8)
        values = (
            codebooks.entries[np.arange(len(centroid_idx)) % n_parts, centroid_idx]
            + 0.5
        ) / codebooks.scale
        return pa.ListArray.from_arrays(
            (offsets * subvector_dim).astype(np.int32),
            values.ravel(),
            mask=codes.is_null(),
        )

    return F.arrow_udf(decode, "array<double>")(code)


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    n_parts, n_entries, subvector_dim = codebooks.entries.shape

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for subvectors, centroid_idx, _ in codebooks.assign(batch["vector"]):
            np.add.at(
                totals,
                (np.arange(n_parts)[:, None], centroid_idx),
                np.dstack([subvectors, np.ones_like(centroid_idx)]),
            )

    sums, counts = np.split(
        aggregate_to_array(vectors, accumulate, n_parts, n_entries, subvector_dim + 1),
        [subvector_dim],
        axis=2,
    )
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )


def _as_doubles(vector_col: str) -> Column:
    return F.col(vector_col).cast("array<double>")


def _is_valid_vector(vector_col: str) -> Column:
    """Check that all components are finite. Nulls propagate; NaN fails because Spark orders it above infinity."""
    return F.forall(
        _as_doubles(vector_col), lambda component: F.abs(component) < float("inf")
    )
