"""Substring deduplication: remove repeated passages using Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionsift.llm.arrays import RaggedArray, ranges
from motionsift.llm.census import count_fingerprints
from motionsift.llm.frames import ROW_KEY_TYPE, select_id_and_text, row_key, store
from motionsift.llm.texts import split_batches, window_hashes, word_hashes, word_spans

_INTERVALS_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, span_starts array<long>, span_ends array<long>"
)
_CLEANED_SCHEMA = "doc_id long, text string, n_words long, n_removed long, span_starts array<long>, span_ends array<long>"


def _merge_windows(
    is_duplicate: RaggedArray, width: int
) -> tuple[RaggedArray, RaggedArray]:
    """Merge the flagged windows into maximal word intervals and return their starts and ends."""
    runs, run_ends = is_duplicate.runs()
    row_offsets = np.repeat(is_duplicate.offsets[:-1], runs.sizes)
    starts = runs.values - row_offsets
    ends = run_ends - row_offsets + width - 1
    is_new_interval = runs.first_in_row() | (starts > np.roll(ends, 1))
    return runs.like(starts).where(is_new_interval), runs.like(ends).where(
        np.roll(is_new_interval, -1)
    )


def _find_repeated_intervals(
    keyed_docs: DataFrame, width: int, group_size: int | None
) -> DataFrame:
    def fingerprint(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, RaggedArray]:
        return batch.select(["row_key"]), window_hashes(
            word_hashes(RaggedArray.of_bytes(batch["text"])), width
        )

    def build_intervals(row_keys: pa.Table, counts: RaggedArray, _) -> pa.Table:
        starts, ends = _merge_windows(counts.like(counts.values > 1), width)
        spans = row_keys.append_column("span_starts", starts.to_lists()).append_column(
            "span_ends", ends.to_lists()
        )
        return spans.filter(starts.sizes > 0)

    return count_fingerprints(
        keyed_docs,
        fingerprint,
        build_intervals,
        _INTERVALS_SCHEMA,
        group_size=group_size,
    ).distinct()


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = RaggedArray.of_bytes(batch["text"])
        word_starts, word_ends = word_spans(texts)
        starts = RaggedArray.of_lists(batch["span_starts"])
        ends = RaggedArray.of_lists(batch["span_ends"])
        row_offsets = word_starts.offsets[starts.owners()]
        byte_starts = word_starts.values[row_offsets + starts.values]
        n_bytes = word_ends[row_offsets + ends.values - 1] - byte_starts
        remaining_bytes = np.delete(texts.values, ranges(byte_starts, n_bytes))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": RaggedArray.of_sizes(
                    remaining_bytes, texts.sizes - starts.like(n_bytes).sums()
                )
                .to_binary()
                .view(pa.string()),
                "n_words": word_starts.sizes,
                "n_removed": ends.sums() - starts.sums(),
                "span_starts": starts.to_lists(),
                "span_ends": ends.to_lists(),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, width: int = 35, group_size: int | None = None
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single document, and duplicates are detected on the original
    input. Words are compared verbatim, ignoring the whitespace between them. Windows are matched by 64-bit hash, so
    with ``n`` windows each has a false positive probability of ``n / 2**64``.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with whitespace preserved, ``n_words``,
    ``n_removed``, and ``spans``, the maximal removed intervals as zero-based word positions with ``end`` exclusive.

    Null text is treated as empty, and texts with fewer than ``width`` words are unchanged. Long texts are not
    truncated. Ids may be null or duplicated; duplicate rows count as repeated passages. Empty input returns no rows.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = select_id_and_text(docs).select("*", row_key())
    intervals = store(
        _find_repeated_intervals(keyed_docs, width, group_size), "repeated-passages"
    )
    cleaned = (
        keyed_docs.join(intervals, "row_key", "left")
        .drop("row_key")
        .mapInArrow(_remove_spans, _CLEANED_SCHEMA)
    )
    spans = F.arrays_zip("span_starts", "span_ends").cast(
        "array<struct<start: long, end: long>>"
    )
    return cleaned.select(
        "doc_id", "text", "n_words", "n_removed", spans.alias("spans")
    )
