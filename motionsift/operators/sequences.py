"""Viterbi decoding of the most likely activity sequence from each subject's logged predictions.

The data is skewed: a shared account can put a third of all rows in one sequence, so no single task should process a
whole sequence. Each row is instead represented as a matrix of log scores between activities, which makes the Viterbi
recursion an associative max-plus matrix product. The first row of a sequence scores the same from every previous
state, so all sequences can be concatenated into one chain. Each chunk of the chain is reduced independently, the
chunk products are reduced in turn, and the optimal boundary states are propagated back down to decode each chunk.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionsift.functions.matrices import to_lists, to_matrix
from motionsift.operators.joins import salted_join
from motionsift.operators.metrics import filter_valid_probabilities
from motionsift.schema import WIDE_LABELS
from motionsift.sources.storage import materialize

MAX_GAP_SECONDS = 30
MIN_PROBABILITY = 0.001
CHUNK_BITS = 14

_N_STATES = len(WIDE_LABELS)
_SUBJECT_KEY = ("model_name", "subject_id")
# monotonically_increasing_id uses this many low bits for the row number within a partition.
_PARTITION_BITS = 33

StepMatrixBuilder = Callable[[pa.Table], np.ndarray]


def _multiply_step_pairs(
    steps: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's left matrix, right matrix and max-plus product, padding an odd count with the identity."""
    if len(steps) % 2:
        steps = np.concatenate([steps, np.where(np.eye(_N_STATES), 0, -np.inf)[None]])
    left, right = steps[::2], steps[1::2]
    return left, right, (left[:, :, :, None] + right[:, None]).max(axis=2)


def _max_plus_product(steps: np.ndarray) -> np.ndarray:
    """Return the max-plus product of the step matrices, normalized to a maximum of 0.

    The best path depends only on score differences, and normalizing preserves precision on chains of any length.
    """
    while len(steps) > 1:
        steps = _multiply_step_pairs(steps)[2]
    return steps - steps.max()


def _find_viterbi_path(
    steps: np.ndarray, start_state: int, end_state: int | None
) -> np.ndarray:
    """Return the state after each step on the best path from ``start_state`` to ``end_state``.

    If ``end_state`` is None, the highest-scoring final state is used.
    """
    if len(steps) == 1:
        return np.array(
            [steps[0, start_state].argmax() if end_state is None else end_state]
        )
    left, right, products = _multiply_step_pairs(steps)
    pair_ends = _find_viterbi_path(products, start_state, end_state)
    pair_idx = np.arange(len(products))
    mid_states = (
        left[pair_idx, np.r_[start_state, pair_ends[:-1]]]
        + right[pair_idx, :, pair_ends]
    ).argmax(axis=1)
    return np.column_stack([mid_states, pair_ends]).ravel()[: len(steps)]


def _decode_chain(
    steps: DataFrame,
    build_matrices: StepMatrixBuilder,
    keep_cols: Sequence[str],
    shifts: Sequence[int],
) -> DataFrame:
    """Decode steps in ``position`` order, returning ``keep_cols`` and the states ``before`` and after (``last``) each.

    Steps whose positions differ only in the lowest ``shifts[0]`` bits form a chunk. The remaining shifts group the
    chunks recursively.
    """

    def reduce_chunk(chunk: pa.Table) -> pa.Table:
        product = _max_plus_product(build_matrices(chunk.sort_by("position")))
        return pa.table(
            {"position": chunk["chunk"][:1], "matrix": to_lists(product.reshape(1, -1))}
        )

    def decode_chunk(
        chunk: pa.Table, start_state: int = 0, end_state: int | None = None
    ) -> pa.Table:
        chunk = chunk.sort_by("position")
        scores = build_matrices(chunk)
        states = _find_viterbi_path(scores, start_state, end_state)
        prev_states = np.r_[start_state, states[:-1]]
        path = {
            "before": prev_states,
            "last": states,
            "gain": scores[np.arange(len(scores)), prev_states, states],
        }
        return pa.table({name: chunk[name] for name in keep_cols} | path)

    def unpack_products(chunks: pa.Table) -> np.ndarray:
        return to_matrix(chunks["matrix"].combine_chunks()).reshape(
            -1, _N_STATES, _N_STATES
        )

    schema = f"{steps.select(*keep_cols).schema.toNullable().toDDL()}, before long, last long, gain double"
    chunks = steps.withColumn(
        "chunk", F.shiftright("position", shifts[0] if shifts else 63)
    ).groupBy("chunk")
    if not shifts:
        return chunks.applyInArrow(lambda chunk: decode_chunk(chunk), schema)
    products = materialize(
        chunks.applyInArrow(reduce_chunk, "position long, matrix array<double>"),
        "chunk-products",
    )
    boundaries = _decode_chain(
        products, unpack_products, ["position"], shifts[1:]
    ).withColumnRenamed("position", "chunk")
    return chunks.cogroup(boundaries.groupBy("chunk")).applyInArrow(
        lambda chunk, boundary: decode_chunk(
            chunk, boundary["before"][0].as_py(), boundary["last"][0].as_py()
        ),
        schema,
    )


def _with_latest_preceding(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add the maximum ``value`` over the subject's preceding rows. It must be a struct with the position first."""
    chunk_key = [*_SUBJECT_KEY, "chunk"]
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    chunk_maxima = df.groupBy(*chunk_key).agg(F.max(value).alias("own"))
    prefix_maxima = chunk_maxima.select(
        *chunk_key,
        F.max("own")
        .over(preceding.partitionBy(*_SUBJECT_KEY).orderBy("chunk"))
        .alias(output_col),
    )
    latest_in_chunk = F.max(value).over(
        preceding.partitionBy(*chunk_key).orderBy("position")
    )
    return df.join(prefix_maxima, chunk_key).withColumn(
        output_col, F.coalesce(latest_in_chunk, output_col)
    )


def _assign_sequences(
    score_log: DataFrame, train_filter: Column, chunk_bits: int
) -> DataFrame:
    """Deduplicate the valid rows and add each row's chain ``position``, sequence ID and previous label."""
    non_null = score_log.dropna(subset=[*_SUBJECT_KEY, "recorded_at"])
    valid = filter_valid_probabilities(
        non_null.where(F.size("probability") == _N_STATES + 1)
    )
    label = F.when(
        train_filter & F.col("activity").isin(*WIDE_LABELS), F.col("activity")
    ).alias("label")
    sort_cols = [*_SUBJECT_KEY, "instant", "reading_id"]
    df = (
        valid.withColumn("instant", F.unix_micros("recorded_at"))
        .select(*sort_cols, "probability", label)
        .distinct()
    )
    df = materialize(
        df.orderBy(sort_cols).withColumn("position", F.monotonically_increasing_id()),
        "ordered-log",
    )
    df = df.withColumn("chunk", F.shiftright("position", chunk_bits))

    same_sequence = (
        F.col("instant") - F.col("previous.instant") <= MAX_GAP_SECONDS * 1_000_000
    )
    sequence_cols = {
        "opens": ~same_sequence.eqNullSafe(True),
        "label_before": F.when(same_sequence, F.col("previous.label")),
    }
    df = (
        _with_latest_preceding(df, "previous", F.struct("position", "instant", "label"))
        .withColumns(sequence_cols)
        .drop("previous")
    )
    df = _with_latest_preceding(
        df, "opener", F.when(F.col("opens"), F.struct("position", "reading_id"))
    )
    first_reading_id = F.when(F.col("opens"), F.col("reading_id")).otherwise(
        F.col("opener.reading_id")
    )
    return materialize(
        df.withColumn("first_reading_id", first_reading_id).drop(
            "opener", "instant", "chunk"
        ),
        "sequences",
    )


def _estimate_transition_log_probs(df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the models with labelled transitions and their transition log-probability matrices.

    A uniform matrix is appended last as the fallback for all other models.
    """
    counts = defaultdict(lambda: np.ones((_N_STATES, _N_STATES)))
    for model, prev_label, label, n in (
        df.groupBy("model_name", "label_before", "label").count().dropna().collect()
    ):
        counts[model][prev_label - 1, label - 1] += n
    count_matrices = np.array([*counts.values(), np.ones((_N_STATES, _N_STATES))])
    return pa.array(list(counts), pa.string()), np.log(
        count_matrices / count_matrices.sum(axis=2, keepdims=True)
    )


def decode_activities(
    score_log: DataFrame, train_filter: Column, chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """Return the ``decoded_activity`` of each logged six-class reading, taken from its sequence's Viterbi path.

    A sequence is a run of readings for one subject and model with no gap above ``MAX_GAP_SECONDS``, identified by its
    ``first_reading_id``. Its ``path_score`` sums the log class and transition probabilities along the path. Transition
    probabilities are estimated per model, with add-one smoothing, from consecutive labelled rows that both satisfy
    ``train_filter``.
    """
    df = _assign_sequences(score_log, train_filter, chunk_bits)
    models, transitions = _estimate_transition_log_probs(df)

    def build_matrices(chunk: pa.Table) -> np.ndarray:
        steps = transitions[
            pc.index_in(chunk["model_name"], models).fill_null(-1).to_numpy()
        ]
        steps[chunk["opens"].to_numpy()] = 0
        probabilities = to_matrix(chunk["probability"].combine_chunks())[:, None, 1:]
        return steps + np.log(np.maximum(probabilities, MIN_PROBABILITY))

    keep_cols = ["model_name", "reading_id", "subject_id", "first_reading_id"]
    sequence_key = ["model_name", "first_reading_id"]
    path = materialize(
        _decode_chain(
            df, build_matrices, keep_cols, [chunk_bits, _PARTITION_BITS - chunk_bits]
        ),
        "best-paths",
    )
    scores = path.groupBy(*sequence_key).agg(
        F.sum("gain").alias("path_score"), F.count("*").alias("n_rows")
    )
    scored = salted_join(
        path, materialize(scores, "path-scores"), sequence_key, ["reading_id"], "n_rows"
    )
    decoded = (F.col("last") + 1).cast("int").alias("decoded_activity")
    return scored.select(*keep_cols, decoded, "path_score")
