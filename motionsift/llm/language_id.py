"""Language identification with a bidirectional GRU that classifies every byte of a text.

Texts are split into segments that are processed in batches, so the cost per byte does not grow with text length.
A document's probabilities are the mean of its per-byte probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.functions.expressions import array_literal, index_of_max, seeded_uniform
from motionsift.functions.matrices import to_lists
from motionsift.llm.adam import minimize
from motionsift.llm.arrays import RaggedArray, ranges
from motionsift.llm.frames import select_id_and_text
from motionsift.llm.gru import PADDING, BidirectionalGRU
from motionsift.llm.texts import split_batches

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1000
SEGMENT_BYTES = 96
EXCERPT_BYTES = 2048

_SEGMENTS_PER_BATCH = 512
_BATCH_SEGMENTS, _RATE = 64, 0.05


def _has_letter() -> Column:
    return F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))


def _extract_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(SEGMENT_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted language classifier. Every row gets a prediction based only on its full text, regardless of its id."""

    languages: tuple[str, ...]
    network: BidirectionalGRU

    def _read(self, texts: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per batch, each segment's row index and probabilities with shape (language, position, segment)."""
        n_segments = -(-texts.sizes // SEGMENT_BYTES)
        row_indices = np.repeat(np.arange(len(texts)), n_segments)
        starts = texts.offsets[row_indices] + SEGMENT_BYTES * ranges(
            np.zeros_like(n_segments), n_segments
        )
        for batch_start in range(0, len(starts), _SEGMENTS_PER_BATCH):
            batch = slice(batch_start, batch_start + _SEGMENTS_PER_BATCH)
            segments = _extract_segments(
                texts.values, starts[batch], texts.offsets[row_indices[batch] + 1]
            )
            yield row_indices[batch], self.network.probabilities(segments)

    def _pooled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_batches(batches, 1 << 22):
            totals = np.zeros((len(rows), len(self.languages)))
            for row_indices, probs in self._read(RaggedArray.of_bytes(rows["text"])):
                np.add.at(totals, row_indices, probs.sum(axis=1).T)
            mean_probs = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
            yield rows.drop_columns("text").append_column(
                "shares", to_lists(mean_probs)
            )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the top language ``lang_pred``, its probability ``score``, and all ``probabilities``.

        A text that is null or has no letters gets ``und``, a score of 0 and null probabilities, as does every text if
        the model was trained on no languages. Ties resolve to the language that sorts first.
        """
        is_scorable = _has_letter() & F.lit(self.languages != (UNDETERMINED_LANGUAGE,))
        rows = select_id_and_text(docs, is_scorable.alias("readable"))
        pooled = rows.mapInArrow(
            self._pooled, "doc_id long, readable boolean, shares array<double>"
        )
        names = array_literal(self.languages, "string")
        is_scorable = F.col("readable")
        return pooled.select(
            "doc_id",
            F.when(is_scorable, names[index_of_max("shares")])
            .otherwise(UNDETERMINED_LANGUAGE)
            .alias("lang_pred"),
            F.when(is_scorable, F.array_max("shares")).otherwise(0.0).alias("score"),
            F.when(is_scorable, F.map_from_arrays(names, "shares")).alias(
                "probabilities"
            ),
        )

    def _runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_batches(batches):
            texts = RaggedArray.of_bytes(rows["text"])
            if not len(texts.values):
                continue
            labels = np.concatenate(
                [
                    probs.argmax(axis=0).T[probs.any(axis=0).T]
                    for _, probs in self._read(texts)
                ]
            )
            starts = np.flatnonzero(
                texts.first_in_row() | (labels != np.roll(labels, 1))
            )
            row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "start": starts - texts.offsets[row_indices],
                    "end": np.append(starts[1:], len(labels))
                    - texts.offsets[row_indices],
                    "lang": pa.array(self.languages).take(labels[starts]),
                }
            )

    def label_spans(self, docs: DataFrame) -> DataFrame:
        """Return byte spans of one predicted language: ``doc_id``, ``start``, ``end`` (exclusive) and ``lang``."""
        return select_id_and_text(docs).mapInArrow(
            self._runs, "doc_id long, start long, end long, lang string"
        )


def _sample_excerpts(labelled: DataFrame, max_examples: int, seed: int) -> pa.Table:
    """Draw a seeded sample of documents, roughly balanced by language, and excerpt each at a random offset."""
    valid = select_id_and_text(labelled, F.col("lang").cast("string"))
    valid = valid.where(F.col("lang").isNotNull() & _has_letter())
    counts = dict(valid.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    n_rows = F.map_from_arrays(
        array_literal(counts, "string"), array_literal(counts.values(), "long")
    )[F.col("lang")]
    rank = F.floor(seeded_uniform(seed, "doc_id", "text") * n_rows)
    max_offset = F.greatest(F.octet_length("text") - EXCERPT_BYTES, F.lit(0))
    start = (seeded_uniform(seed + 1, "doc_id", "text") * max_offset).cast("int") + 1
    excerpt = F.substring(F.col("text").cast("binary"), start, EXCERPT_BYTES)
    sample = valid.where(rank * len(counts) < max_examples).select(
        rank.alias("turn"), "lang", excerpt.alias("excerpt")
    )
    return sample.orderBy(sample.columns).limit(max_examples).toArrow()


def fit_language_id_model(
    labelled: DataFrame,
    max_examples: int = 8000,
    n_hidden: int = 8,
    n_steps: int = 250,
    seed: int = 0,
) -> LanguageIdModel:
    """Train a classifier for ``lang`` on at most ``max_examples`` excerpts of up to ``EXCERPT_BYTES`` bytes each.

    Every step samples segments uniformly across languages. Rows whose ``lang`` is null, or whose text is null or has
    no letters, are ignored; duplicate rows are not removed. With no valid rows, the model always predicts ``und``.
    The default ``n_hidden`` (units per direction) suits a few languages; increase it and ``n_steps`` for more.
    """
    examples = _sample_excerpts(labelled, max_examples, seed)
    rng = np.random.default_rng(seed)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    network = BidirectionalGRU(max(len(languages), 1), n_hidden, rng)
    texts = RaggedArray.of_bytes(examples["excerpt"])
    by_language = RaggedArray.of_owners(np.arange(len(texts)), labels, len(languages))

    def compute_batch_gradients() -> list[np.ndarray]:
        batch_labels = rng.integers(len(languages), size=_BATCH_SEGMENTS)
        rows = by_language.values[
            by_language.offsets[batch_labels]
            + rng.integers(by_language.sizes[batch_labels])
        ]
        text_starts = texts.offsets[rows]
        text_ends = texts.offsets[rows + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - SEGMENT_BYTES // 2, text_starts) + 1
        )
        return network.gradients(
            _extract_segments(texts.values, starts, text_ends), batch_labels
        )

    if len(languages) > 1:
        minimize(network.parameters, compute_batch_gradients, n_steps, _RATE)
    return LanguageIdModel(tuple(languages) or (UNDETERMINED_LANGUAGE,), network)
