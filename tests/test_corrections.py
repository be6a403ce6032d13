"""Tests for post-processing logged predictions: score recalibration and sequence decoding."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionsift.operators.calibration import recalibrate
from motionsift.operators.sequences import decode_activities
from motionsift.plans import evaluation
from motionsift.plans.evaluation import TRAINING_CUTOFF
from motionsift.session import configured
from motionsift.sources.tables import TABLE_SCHEMAS
from tests.support import assert_rows_equal, create_df, read_table_rows


def valid_rows_by_model(score_log, n_classes):
    """Return each model's deduplicated rows that have exactly `n_classes` probabilities, all in [0, 1]."""
    by_model = defaultdict(dict)
    for row in score_log:
        probabilities = row["probability"] or []
        if len(probabilities) == n_classes and all(
            p is not None and 0 <= p <= 1 for p in probabilities
        ):
            by_model[row["model_name"]][row["reading_id"]] = row
    return [list(rows.values()) for rows in by_model.values()]


def is_training_row(row, labels):
    return (
        row["activity"] in labels
        and row["recorded_at"] is not None
        and row["recorded_at"] < TRAINING_CUTOFF
    )


def expected_calibration(score_log):
    for rows in valid_rows_by_model(score_log, 2):
        training_rows = [row for row in rows if is_training_row(row, (0, 1))]
        scores, score_indices = np.unique(
            [row["probability"][1] for row in training_rows], return_inverse=True
        )
        cum_counts = np.r_[0, np.bincount(score_indices).cumsum()]
        cum_positives = np.r_[
            0,
            np.bincount(
                score_indices, [row["activity"] for row in training_rows]
            ).cumsum(),
        ]
        # The isotonic fit at k is the max over start <= k of the min over end >= k of the mean label in [start, end].
        fitted_values = np.zeros(len(scores))
        for start in range(len(scores)):
            means = (cum_positives[start + 1 :] - cum_positives[start]) / (
                cum_counts[start + 1 :] - cum_counts[start]
            )
            fitted_values[start:] = np.maximum(
                fitted_values[start:], np.minimum.accumulate(means[::-1])[::-1]
            )
        for row in rows:
            score = row["probability"][1]
            yield {
                name: row[name] for name in ("model_name", "reading_id", "activity")
            } | {
                "in_fit": is_training_row(row, (0, 1)),
                "score": score,
                "calibrated": (
                    float(np.interp(score, scores, fitted_values))
                    if training_rows
                    else None
                ),
            }


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_score_recalibration(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_rows_equal(
        evaluation.score_recalibration(spark, input_dir),
        list(expected_calibration(read_table_rows(input_dir, "score_log"))),
    )


def test_calibration_interpolates_unlabeled_ranges_and_is_null_without_training_rows(
    spark,
):
    before_cutoff = TRAINING_CUTOFF - timedelta(1)
    rows = [
        (n, "a", 1, before_cutoff, {100: 0, 800: 1}.get(n), [0.0, n / 1000], 0)
        for n in range(1001)
    ]
    score_log = [
        dict(zip(TABLE_SCHEMAS["score_log"], row))
        for row in [*rows, (0, "A", 1, None, 1, [0.5, 0.5], 0)]
    ]
    result_df = recalibrate(
        create_df(spark, TABLE_SCHEMAS["score_log"], score_log),
        F.col("recorded_at") < TRAINING_CUTOFF,
    )
    assert_rows_equal(result_df, list(expected_calibration(score_log)))


def sequences_of(rows):
    valid_rows = [
        row for row in rows if None not in (row["subject_id"], row["recorded_at"])
    ]
    sequences = []
    for row in sorted(
        valid_rows,
        key=lambda row: (row["subject_id"], row["recorded_at"], row["reading_id"]),
    ):
        prev_row = sequences[-1][-1] if sequences else None
        same_subject = prev_row and prev_row["subject_id"] == row["subject_id"]
        if same_subject and row["recorded_at"] - prev_row["recorded_at"] <= timedelta(
            seconds=30
        ):
            sequences[-1].append(row)
        else:
            sequences.append([row])
    return sequences


def assert_best_paths(result_df, score_log):
    decoded_by_key = {row[:2]: row for row in result_df.collect()}
    assert len(decoded_by_key) == result_df.count() > 0
    for sequences in map(sequences_of, valid_rows_by_model(score_log, 7)):
        transition_counts = np.ones((6, 6))
        for pair in (pair for sequence in sequences for pair in pairwise(sequence)):
            if all(is_training_row(row, range(1, 7)) for row in pair):
                transition_counts[pair[0]["activity"] - 1, pair[1]["activity"] - 1] += 1
        log_transitions = np.log(
            transition_counts / transition_counts.sum(axis=1, keepdims=True)
        )
        for sequence in sequences:
            log_emissions = np.log(
                np.maximum([row["probability"][1:] for row in sequence], 0.001)
            )
            viterbi_scores = log_emissions[0]
            for log_emission in log_emissions[1:]:
                viterbi_scores = (viterbi_scores[:, None] + log_transitions).max(
                    axis=0
                ) + log_emission
            decoded_rows = [
                decoded_by_key.pop((row["model_name"], row["reading_id"]))
                for row in sequence
            ]
            path = [row.decoded_activity - 1 for row in decoded_rows]
            path_score = log_emissions[range(len(path)), path].sum() + sum(
                log_transitions[pair] for pair in pairwise(path)
            )
            assert {row[2:4] for row in decoded_rows} == {
                (sequence[0]["subject_id"], sequence[0]["reading_id"])
            }
            assert all(
                math.isclose(score, viterbi_scores.max(), abs_tol=1e-7)
                for score in (path_score, *(row[5] for row in decoded_rows))
            )
    assert not decoded_by_key


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_activity_sequence_decode(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_best_paths(
        evaluation.activity_sequence_decode(spark, input_dir),
        read_table_rows(input_dir, "score_log"),
    )


def test_decodes_sequence_across_chunks_and_partitions(spark):
    rng = random.Random(4)
    recorded_at = TRAINING_CUTOFF - timedelta(hours=2)
    score_log = []
    for reading_id in rng.sample(range(900), 900):
        recorded_at += timedelta(
            seconds=31 if rng.random() < 0.005 else rng.choice([0, 2, 30])
        )
        probability = [0.0, *(rng.choice([0.0, 0.5, rng.random()]) for _ in range(6))]
        row = (
            reading_id,
            rng.choice("aaaaaaaaab"),
            1,
            recorded_at,
            len(score_log) // 20 % 6 + 1,
            probability,
            1,
        )
        score_log += [
            dict(zip(TABLE_SCHEMAS["score_log"], row)) | {"model_name": name}
            for name in {"a", row[1]}
        ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        score_log_df = create_df(spark, TABLE_SCHEMAS["score_log"], score_log)
        assert_best_paths(
            decode_activities(
                score_log_df, F.col("recorded_at") < TRAINING_CUTOFF, chunk_bits=3
            ),
            score_log,
        )
