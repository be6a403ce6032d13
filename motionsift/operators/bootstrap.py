"""Cluster bootstrap confidence intervals for accuracy.

Whole subjects are resampled because readings from the same subject are not independent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionsift.operators.metrics import EVALUABLE_CONDITION, is_correct
from motionsift.schema import SEED
from motionsift.sources.storage import materialize

# A model's n subjects are hash-partitioned into sqrt(n) / BLOCK_SCALE blocks, which keeps both the
# block count and block size small: a billion subjects give about 4,000 blocks of 250,000.
BLOCK_SCALE = 8
_BLOCK_KEYS = ("model_name", "block_no")


def _resample_block(
    subjects: pa.Table, layout: pa.Table, n_resamples: int, seed: int
) -> pa.Table:
    """Compute the partial counts that one block of subjects contributes to each resample.

    All blocks of a model derive the same multinomial allocation of draws from the seed. Each block
    then makes its allocated draws, which is equivalent to sampling all subjects with replacement.
    """
    block = layout.to_pylist()[0]
    block_ids = [entry["block_no"] for entry in block["blocks"]]
    sizes = np.array([entry["size"] for entry in block["blocks"]])
    block_idx = block_ids.index(block["block_no"])
    sorted_subjects = subjects.sort_by("subject_id")
    counts = np.array(
        [sorted_subjects["n_rows"].to_numpy(), sorted_subjects["n_correct"].to_numpy()]
    )

    allocation_rng = np.random.default_rng([seed, 0])
    block_rng = np.random.default_rng([seed, 1 + block_idx])
    totals = np.empty((2, n_resamples), np.int64)
    for resample_no in range(n_resamples):
        n_draws = allocation_rng.multinomial(sizes.sum(), sizes / sizes.sum())[
            block_idx
        ]
        totals[:, resample_no] = counts.take(
            block_rng.integers(sizes[block_idx], size=n_draws), axis=1
        ).sum(axis=1)
    return pa.table(
        {
            "model_name": [block["model_name"]] * n_resamples,
            "resample_no": np.arange(n_resamples),
            "n_rows": totals[0],
            "n_correct": totals[1],
        }
    )


def _compute_block_layouts(subject_blocks: DataFrame) -> DataFrame:
    """Return one row per block, with ``blocks`` listing the ID and size of every block of the same model."""
    return (
        subject_blocks.groupBy(*_BLOCK_KEYS)
        .agg(F.count("*").alias("size"))
        .groupBy("model_name")
        .agg(F.sort_array(F.collect_list(F.struct("block_no", "size"))).alias("blocks"))
        .withColumn("block_no", F.explode("blocks.block_no"))
        # Re-alias the columns to avoid ambiguous references when cogrouping with the input.
        .toDF("model_name", "blocks", "block_no")
    )


def bootstrap_accuracy_interval(
    predictions: DataFrame,
    level: float = 0.95,
    n_resamples: int = 2000,
    seed: int = SEED,
) -> DataFrame:
    """Compute each model's exact accuracy and a percentile bootstrap interval, resampling by subject."""
    per_subject = materialize(
        predictions.where(EVALUABLE_CONDITION)
        .where("subject_id IS NOT NULL")
        .groupBy("model_name", "subject_id")
        .agg(F.count("*").alias("n_rows"), F.count_if(is_correct()).alias("n_correct")),
        "subject-counts",
    )
    pooled_accuracy = (F.sum("n_correct") / F.sum("n_rows")).alias("accuracy")
    per_model = per_subject.groupBy("model_name").agg(
        F.count("*").alias("n_subjects"), pooled_accuracy
    )
    n_blocks = F.ceil(F.sqrt("n_subjects") / BLOCK_SCALE)
    subject_blocks = per_subject.join(per_model, "model_name").select(
        *per_subject.columns,
        F.pmod(F.xxhash64("subject_id"), n_blocks).alias("block_no"),
    )
    tail = (1 - level) / 2
    intervals = (
        subject_blocks.groupBy(*_BLOCK_KEYS)
        .cogroup(_compute_block_layouts(subject_blocks).groupBy(*_BLOCK_KEYS))
        .applyInArrow(
            lambda subjects, layout: _resample_block(
                subjects, layout, n_resamples, seed
            ),
            "model_name string, resample_no bigint, n_rows bigint, n_correct bigint",
        )
        .groupBy("model_name", "resample_no")
        .agg(pooled_accuracy)
        .groupBy("model_name")
        .agg(
            F.percentile("accuracy", tail).alias("ci_low"),
            F.percentile("accuracy", 1 - tail).alias("ci_high"),
        )
    )
    return per_model.join(intervals, "model_name")
