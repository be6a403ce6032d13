"""Word vectors from random indexing (Kanerva, Kristoferson and Holst, 2000), with document-level pooling.

Every token has a fixed, sparse, random index vector, and its context vector is the sum of its neighbours' index
vectors over the whole corpus. Each word yields two tokens: the word itself and its word shape, which generalizes to
rare words. Tokens are hashed into a fixed number of slots, so the table takes 8 MiB for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionsift.functions.matrices import to_lists
from motionsift.llm.arrays import RaggedArray, mix64
from motionsift.llm.texts import (
    iter_chunk_slices,
    split_batches,
    span_hashes,
    word_spans,
)

SLOTS_PER_VIEW = 1 << 15
N_VIEWS = 2
N_DIMENSIONS = 32
N_FEATURES = N_VIEWS * (N_DIMENSIONS + 2) + 1

_N_SLOTS = N_VIEWS * SLOTS_PER_VIEW
_N_STRIPES = 256
_TREE_REDUCE_FAN_IN = 1024
_INDEX_VECTOR_SIGNS = (1, -1, 1, -1)


def _build_index_positions() -> np.ndarray:
    """Return the positions of ``_INDEX_VECTOR_SIGNS`` in each slot's index vector.

    The first two apply when the token is a left neighbour, and the last two when it is a right neighbour.
    """
    rng = np.random.default_rng(0)
    half = N_DIMENSIONS // 2
    positive_idx = rng.integers(half, size=(2, _N_SLOTS))
    negative_idx = (
        positive_idx + rng.integers(1, half, size=positive_idx.shape)
    ) % half
    return np.array(
        [
            positive_idx[0],
            negative_idx[0],
            half + positive_idx[1],
            half + negative_idx[1],
        ],
        np.uint8,
    )


def _build_byte_shape_table() -> np.ndarray:
    """Map bytes to shape classes: lowercase, uppercase, digit or non-ASCII. Any other byte maps to itself."""
    shapes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09", "\x80\xff"):
        shapes[ord(first) : ord(last) + 1] = ord(first)
    return shapes


def token_slots(texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Return the hash slots of each text's words and word shapes.

    A word's shape encodes its bucketed length and the shape classes of its first byte and last two bytes.
    """
    words, ends = word_spans(texts)
    starts = words.values
    shape_table = _build_byte_shape_table()
    shape = np.minimum((ends - starts) // 3, 4).astype(np.uint64)
    for pos in (starts, np.maximum(ends - 2, starts), ends - 1):
        shape = shape << 8 | shape_table[texts.values[pos]]
    word_hashes = span_hashes(texts.values, starts, ends)
    shape_hashes = mix64(shape)
    mask = SLOTS_PER_VIEW - 1
    return words.like((word_hashes & mask).view(np.int64)), words.like(
        (shape_hashes & mask).view(np.int64) + SLOTS_PER_VIEW
    )


def _compute_partial_context_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_N_SLOTS * N_DIMENSIONS, np.int64)
    positions = _build_index_positions()
    for batch in split_batches(batches):
        for slots in token_slots(RaggedArray.of_bytes(batch["text"])):
            right_idx = np.flatnonzero(~slots.first_in_row())
            left = slots.values[right_idx - 1]
            right = slots.values[right_idx]
            for sign, pos, (word, neighbour) in zip(
                _INDEX_VECTOR_SIGNS,
                positions,
                [(right, left)] * 2 + [(left, right)] * 2,
            ):
                np.add.at(sums, word * N_DIMENSIONS + pos[neighbour], sign)
    stripes = sums.reshape(_N_STRIPES, -1)
    nonzero_idx = np.flatnonzero(stripes.any(axis=1))
    yield pa.record_batch(
        {"stripe": nonzero_idx, "sums": to_lists(stripes[nonzero_idx])}
    )


def _sum_stripes(group: pa.Table) -> pa.Table:
    total = (
        RaggedArray.of_lists(group["sums"]).values.reshape(len(group), -1).sum(axis=0)
    )
    return pa.table({"stripe": group["stripe"][:1], "sums": [total]})


def compute_context_vectors(docs: DataFrame) -> np.ndarray:
    """Sum the index vectors of each slot's neighbours across all texts.

    The tasks' partial sums are combined per stripe in a two-level tree reduction.
    """
    schema = "stripe long, sums array<long>"
    partial_sums = docs.select(F.col("text").cast("string")).mapInArrow(
        _compute_partial_context_sums, schema
    )
    branches = partial_sums.withColumn(
        "branch", F.floor(F.spark_partition_id() / _TREE_REDUCE_FAN_IN)
    )
    branch_sums = branches.groupBy("stripe", "branch").applyInArrow(
        _sum_stripes, schema
    )
    total = branch_sums.groupBy("stripe").applyInArrow(_sum_stripes, schema).toArrow()
    stripes = np.zeros((_N_STRIPES, _N_SLOTS * N_DIMENSIONS // _N_STRIPES))
    stripes[total["stripe"].to_numpy()] = RaggedArray.of_lists(
        total["sums"]
    ).values.reshape(-1, stripes.shape[1])
    return stripes.reshape(_N_SLOTS, N_DIMENSIONS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per slot."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> WordVectors:
        """Fit word vectors, adding each token's own scaled index vector to distinguish tokens with the same context."""
        vectors = _l2_normalize(compute_context_vectors(docs))
        for sign, pos in zip(_INDEX_VECTOR_SIGNS, _build_index_positions()):
            vectors[np.arange(_N_SLOTS), pos] += sign / len(_INDEX_VECTOR_SIGNS)
        return cls(_l2_normalize(vectors).astype(np.float32))

    def _pool(self, texts: RaggedArray) -> np.ndarray:
        columns = []
        for slots in token_slots(texts):
            vectors = self.table.take(slots.values, axis=0)
            n_words = np.maximum(slots.sizes, 1)
            mean = slots.like(vectors).sums() / n_words[:, None]
            cosine_distances = np.zeros(len(vectors))
            cosine_distances[1:] = 1 - np.einsum("ij,ij->i", vectors[1:], vectors[:-1])
            cosine_distances[slots.first_in_row()] = 1
            columns += [
                mean,
                np.linalg.norm(mean, axis=1),
                slots.like(cosine_distances).sums() / n_words,
            ]
        return np.column_stack([*columns, n_words**-0.5])

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each full text into a vector of ``N_FEATURES`` features.

        For both words and shapes, the features are the mean vector, its norm, and the mean cosine distance between
        consecutive vectors, which detects repetition. The last feature is the inverse square root of the word count,
        which tracks the noise in those means.
        """
        pooled = [
            self._pool(RaggedArray.of_bytes(texts[chunk]))
            for chunk in iter_chunk_slices(texts, 1 << 18)
        ]
        return np.concatenate([np.empty((0, N_FEATURES)), *pooled])
