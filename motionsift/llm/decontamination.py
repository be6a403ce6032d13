"""Detect documents that contain benchmark items, to keep test data out of the training corpus.

The benchmark is indexed in size-limited shards. Each shard is broadcast and searched in one scan of the corpus, so
documents are not shuffled and a widely quoted item does not become a hot key. Each shard's matches are materialized
before the next shard is indexed, so memory use does not grow with the benchmark.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionsift.llm.arrays import RaggedArray
from motionsift.llm.containment import ContainmentIndex
from motionsift.llm.frames import (
    ROW_KEY_TYPE,
    rename_columns_by_position,
    row_key,
    store,
)
from motionsift.llm.texts import split_batches, shingle_hashes, word_hashes
from motionsift.operators.columns import stack

SHARD_BYTES = 1 << 26

# Upper bound on an item's size in the index: one signature, plus one shingle per two bytes of text.
_SIGNATURE_BYTES, _BYTES_PER_TEXT_BYTE = 2400, 4
_MATCH_SCHEMA = f"row_key {ROW_KEY_TYPE}, item_id long, containment double"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def _hash_normalized_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> RaggedArray:
    lowercased = RaggedArray.of_bytes(pc.utf8_lower(texts))
    # Fold sharp s to "ss" to match its uppercase spelling. Both are two bytes, so the offsets stay valid.
    normalized = (
        lowercased.values.tobytes()
        .translate(_PUNCTUATION_TO_SPACE)
        .replace("ß".encode(), b"ss")
    )
    return shingle_hashes(
        word_hashes(lowercased.like(np.frombuffer(normalized, np.uint8))), width
    )


def _iter_shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items in shards, checking shard sizes before collecting them to the driver."""
    text = F.make_valid_utf8(F.col("text").cast("string"))
    items = (
        benchmark.select(F.col("item_id").cast("long"), text.alias("text"))
        .where("text IS NOT NULL")
        .distinct()
    )
    items = store(items, "benchmark-items")
    item_bytes = _SIGNATURE_BYTES + _BYTES_PER_TEXT_BYTE * F.octet_length("text").cast(
        "long"
    )
    total_bytes, max_item_bytes = items.agg(
        F.sum(item_bytes), F.max(item_bytes)
    ).first()
    if total_bytes is None:
        return
    if max_item_bytes > shard_bytes:
        raise ValueError(
            f"a benchmark item needs {max_item_bytes} bytes, but a shard may have only {shard_bytes}"
        )
    n_shards = math.ceil(total_bytes / shard_bytes)
    while True:
        shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        if (
            items.groupBy(shard)
            .agg(F.sum(item_bytes).alias("weight"))
            .where(F.col("weight") > shard_bytes)
            .isEmpty()
        ):
            break
        n_shards += 1 + n_shards // 4
    for shard_id in range(n_shards):
        yield items.where(shard == shard_id).toArrow()


def _search_shard(
    keyed_docs: DataFrame, items: pa.Table, threshold: float, width: int
) -> DataFrame | None:
    shingle_sets = _hash_normalized_shingles(items["text"], width).distinct()
    non_empty_idx = np.flatnonzero(shingle_sets.sizes)
    if not len(non_empty_idx):
        return None
    item_ids = items["item_id"].take(non_empty_idx).combine_chunks()
    index = ContainmentIndex(shingle_sets.take(non_empty_idx), threshold)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 1 << 20):
            if matches := index.search(_hash_normalized_shingles(batch["text"], width)):
                doc_idx, item_idx, scores = map(np.array, zip(*matches))
                keys = batch["row_key"].take(doc_idx)
                yield pa.record_batch(
                    {
                        "row_key": keys,
                        "item_id": item_ids.take(item_idx),
                        "containment": scores,
                    }
                )

    return store(
        keyed_docs.mapInArrow(search_batches, _MATCH_SCHEMA), "benchmark-matches"
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    width: int,
    shard_bytes: int,
) -> DataFrame:
    if not 0.01 <= threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be from 0.01 to 1, and a shingle needs a word"
        )
    keyed_docs = docs.select(
        row_key(), F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )
    shard_matches = (
        _search_shard(keyed_docs, items, threshold, width)
        for items in _iter_shards(benchmark, shard_bytes)
    )
    empty_df = docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)
    return stack(
        [empty_df, *(matches for matches in shard_matches if matches is not None)]
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) contained in each document.

    An item matches if at least a ``threshold`` fraction of its distinct ``width``-word shingles occur anywhere in the
    document. Matching is case-insensitive and treats ASCII punctuation as a word separator. Reported matches are
    verified, and the false negative rate is one in a billion.

    Returns one row per input row, with ``doc_id``, ``contaminated``, the highest ``containment`` of any match (0 if
    none), and ``matches``, the id and containment of each matched item, sorted by id.

    A text with fewer than ``width`` words forms a single shingle, so such an item only matches documents consisting
    of exactly those words. Null texts and texts without words never match. Ids may be null or duplicated, and
    duplicate items count once. An empty benchmark flags no documents, and empty ``docs`` returns no rows.
    ``shard_bytes`` limits the size of each broadcast and does not affect the result.
    """
    matches = _find_matches(docs, benchmark, threshold, width, shard_bytes)
    sorted_matches = F.sort_array(F.collect_set(F.struct("item_id", "containment")))
    matches_by_row = matches.groupBy("row_key").agg(
        F.max("containment").alias("containment"), sorted_matches.alias("matches")
    )
    return (
        docs.select(row_key())
        .join(matches_by_row, "row_key", "left")
        .select(
            "row_key.doc_id",
            F.col("matches").isNotNull().alias("contaminated"),
            F.zeroifnull("containment").alias("containment"),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged."""
    matches = _find_matches(docs, benchmark, threshold, width, shard_bytes)
    return (
        rename_columns_by_position(docs)
        .join(matches, row_key() == F.col("row_key"), "left_anti")
        .toDF(*docs.columns)
    )
