"""Text scoring with a byte-level context-tree weighting model of the corpus and a word unigram baseline.

The first pass counts every word and every n-gram (a byte with its context). Spark converts these counts into a single
distributed table of log probabilities. The second pass sums them for each text: the most frequent keys, which would
skew a join, are looked up in a size-limited broadcast, and the remaining keys are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.functions.matrices import to_lists, to_matrix
from motionsift.llm.arrays import RaggedArray
from motionsift.llm.context_tree import (
    LevelWeights,
    extract_ngrams,
    compute_level_weights,
)
from motionsift.llm.frames import (
    select_id_and_text,
    filter_most_frequent,
    get_shuffle_partitions,
    store,
    preaggregate_by_key,
)
from motionsift.llm.texts import lower_ascii, split_batches, word_hashes

# Words and n-grams share one table. A word's key is its hash with the sign bit set; n-gram keys are non-negative.
_END_OF_TEXT = _SIGN_BIT = -(1 << 63)
_MAX_DEPTH = 6
_NGRAMS_PER_BUCKET = 1 << 15


def _keys(rows: pa.RecordBatch, depth: int) -> tuple[RaggedArray, RaggedArray]:
    """Return the word keys and n-gram keys of each text."""
    texts = lower_ascii(RaggedArray.of_bytes(rows["text"]))
    words = word_hashes(texts)
    tokens = np.insert(
        words.values.view(np.int64) | _SIGN_BIT, words.offsets[1:], _END_OF_TEXT
    )
    return RaggedArray.of_sizes(tokens, words.sizes + 1), extract_ngrams(texts, depth)


def _count_keys(docs: DataFrame, depth: int) -> DataFrame:
    """Count the occurrences of each ``key`` in all texts (``n_all``) and in the training texts (``n_learned``)."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for rows in split_batches(batches, 1 << 20):
            is_train = rows["learned"].to_numpy(zero_copy_only=False)
            for keys in _keys(rows, depth):
                codes, unique_keys = pd.factorize(keys.values, size_hint=1 << 16)
                n_train = np.bincount(
                    codes[np.repeat(is_train, keys.sizes)], minlength=len(unique_keys)
                )
                yield pa.table(
                    {
                        "key": unique_keys,
                        "n_all": np.bincount(codes),
                        "n_learned": n_train,
                    }
                )

    schema = "key long, n_all long, n_learned long"
    partial_counts = docs.mapInArrow(
        lambda batches: preaggregate_by_key(count_batches(batches), "key"), schema
    )
    return partial_counts.groupBy("key").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_learned").alias("n_learned")
    )


def _map_bit_positions(func: Callable[[int], Column]) -> Column:
    return F.array(*map(func, range(8)))


def _with_mixture_weights(counts: DataFrame, depth: int) -> DataFrame:
    """Add ``own`` and ``deeper`` weights to the n-grams at ``depth``, accumulated over this level and its ancestors.

    Evidence is aggregated up the tree and weights are joined back down, one level at a time. This limits every group
    and join key to 256 rows, however frequent its context is.
    """

    def add_context_weights(group: pa.Table) -> pa.Table:
        child_evidence = (
            to_matrix(group["below"].combine_chunks())
            if "below" in group.column_names
            else None
        )
        weights = compute_level_weights(
            group["key"].to_numpy(),
            group["n_learned"].to_numpy(),
            depth,
            child_evidence,
        )
        for name, values in weights._asdict().items():
            group = group.append_column(name, to_lists(values))
        return group.drop_columns("lot")

    n_buckets = max(
        2 * get_shuffle_partitions(counts), counts.count() // _NGRAMS_PER_BUCKET
    )
    buckets = counts.withColumn(
        "lot", F.pmod(F.xxhash64(F.col("key") % (1 << 8 * depth)), F.lit(n_buckets))
    ).groupBy("lot")
    schema = ", ".join(
        [
            counts.schema.toNullable().toDDL(),
            *(f"{name} array<double>" for name in LevelWeights._fields),
        ]
    )
    level = store(
        buckets.applyInArrow(add_context_weights, schema).drop("below"),
        "context-weights",
    )
    if depth == 0:
        return level

    parent_key = F.shiftright("key", 8)
    evidence = _map_bit_positions(lambda bit: F.sum(F.col("evidence")[bit]))
    parents = level.groupBy(parent_key.alias("key")).agg(
        F.sum("n_learned").alias("n_learned"), evidence.alias("below")
    )
    parent_weights = _with_mixture_weights(parents, depth - 1).selectExpr(
        "key AS parent", "own AS given", "deeper AS left"
    )
    own, deeper, parent_own, parent_deeper = map(
        F.col, ("own", "deeper", "given", "left")
    )
    return level.join(parent_weights, parent_key == F.col("parent")).withColumns(
        {
            "own": _map_bit_positions(
                lambda bit: parent_own[bit] + parent_deeper[bit] * own[bit]
            ),
            "deeper": _map_bit_positions(lambda bit: parent_deeper[bit] * deeper[bit]),
        }
    )


def _sum_values(
    docs: DataFrame, values: DataFrame, depth: int, max_broadcast_keys: int
) -> DataFrame:
    """For each row, count its words and n-grams, sum their values, and count its in-vocabulary words."""
    common = (
        filter_most_frequent(values, "n_all", max_broadcast_keys)
        .select("key", "value")
        .toArrow()
    )
    # Lookup misses (index -1) read the appended 0. Their actual values are added by the join below.
    common_keys = common["key"].to_numpy()
    common_values = np.append(common["value"], 0)

    def sum_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(common_keys)
        for rows in split_batches(batches):
            words, ngrams = _keys(rows, depth)
            word_indices = index.get_indexer(words.values)
            ngram_indices = index.get_indexer(ngrams.values)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "learned": rows["learned"],
                    "n_tokens": words.sizes,
                    "n_grams": ngrams.sizes,
                    "n_known": words.like(common_values[word_indices] > 0).sums(
                        np.int64
                    ),
                    "word_sum": words.like(common_values[word_indices]).sums(),
                    "gram_sum": ngrams.like(common_values[ngram_indices]).sums(),
                    "rare_words": words.where(word_indices < 0).to_lists(),
                    "rare_grams": ngrams.where(ngram_indices < 0).to_lists(),
                }
            )

    schema = (
        "doc_id long, learned boolean, n_tokens long, n_grams long, n_known long, word_sum double, gram_sum double, "
        "rare_words array<long>, rare_grams array<long>"
    )
    rows = store(
        docs.mapInArrow(sum_common, schema).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "text-sums",
    )
    rare = rows.select(
        "row", F.explode(F.concat("rare_words", "rare_grams")).alias("key")
    ).join(values, "key")
    is_word, value = F.col("key") < 0, F.col("value")
    rare_aggs = {
        "n_known": F.count_if(is_word & (value > 0)),
        "word_sum": F.sum(F.when(is_word, value)),
        "gram_sum": F.sum(F.when(~is_word, value)),
    }
    rare_sums = rare.groupBy("row").agg(
        *(total.alias(f"rare_{name}") for name, total in rare_aggs.items())
    )
    totals = {name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in rare_aggs}
    return rows.join(rare_sums, "row", "left").withColumns(totals)


def score_texts(
    docs: DataFrame,
    learn_from: Column | bool = True,
    depth: int = 4,
    max_broadcast_keys: int = 1 << 20,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true and score every text in full, after ASCII lowercasing.

    For each row, returns ``doc_id``, ``learned`` and:

    - ``score``: the log10 probability of the text's bytes and end marker, each conditioned on up to ``depth`` bytes of
      context. ``bits_per_byte`` expresses this as a code length, counting the end marker as a byte.
    - ``base_score``: the log10 unigram probability of its words and one end token, with add-one smoothing.
      ``n_tokens`` counts these tokens, ``n_known`` counts those seen in training, and ``train_tokens`` is the total
      number of training tokens. Words are identified by 63-bit hashes.

    A null text is treated as empty, so only its end marker is scored. A null ``learn_from`` is treated as false. Ids
    may be null or duplicated, and duplicate rows are each trained on and scored. With no training data, each byte
    costs 8 bits. An empty input returns no rows. ``max_broadcast_keys`` limits the broadcast size (16 bytes per key)
    and does not affect the result.
    """
    if not 1 <= depth <= _MAX_DEPTH:
        raise ValueError(f"the depth must be from 1 to {_MAX_DEPTH}")
    docs = select_id_and_text(
        docs, F.coalesce(F.lit(learn_from), F.lit(False)).alias("learned")
    )
    counts = store(_count_keys(docs, depth), "key-counts")
    words = counts.where("key < 0")
    n_train = F.col("n_learned")
    n_tokens, vocab_size = words.agg(
        F.zeroifnull(F.sum(n_train)), F.count_if(n_train > 0)
    ).first()
    word_values = words.select("key", "n_all", F.log10(n_train + 1).alias("value"))
    log_probability = sum(F.log10(F.col("own")[bit]) for bit in range(8)).alias("value")
    ngram_values = _with_mixture_weights(counts.where("key >= 0"), depth).select(
        "key", "n_all", log_probability
    )
    ngram_values = store(ngram_values, "gram-probabilities")

    sums = _sum_values(docs, word_values.union(ngram_values), depth, max_broadcast_keys)
    return sums.select(
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (
            F.col("word_sum")
            - F.col("n_tokens") * math.log10(n_tokens + vocab_size + 1)
        ).alias("base_score"),
        F.col("gram_sum").alias("score"),
        (-F.col("gram_sum") * math.log2(10) / F.col("n_grams")).alias("bits_per_byte"),
    )
