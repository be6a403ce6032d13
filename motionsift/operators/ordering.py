"""Exact running totals and quantiles without moving an entire group into a single task.

A window over a model's scores would sort all of them on one core. Instead, the ordering column is
split into range buckets of roughly equal size. Each bucket is summed independently and offset by
the totals of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionsift.functions.expressions import (
    array_literal,
    floor_div,
    sums,
    seeded_uniform,
)
from motionsift.schema import SEED
from motionsift.sources import storage

RANGE_BYTES = 1 << 20
MIN_RANGES, MAX_RANGES = 8, 16_384
SAMPLES_PER_RANGE = 64


def with_bin_index(
    rows: DataFrame, name: str, value_col: str, edges: Column, max_edges: int
) -> DataFrame:
    """Append column ``name`` with the number of entries in the sorted array ``edges`` strictly below ``value_col``.

    The binary search is unrolled into projections so that it stays within whole-stage codegen.
    """
    rows = rows.withColumn(name, F.lit(0))
    n_below = F.col(name)
    for power in reversed(range(max_edges.bit_length())):
        step = 1 << power
        is_above_edge = F.get(edges, n_below + (step - 1)) < F.col(value_col)
        rows = rows.withColumn(name, n_below + F.when(is_above_edge, step).otherwise(0))
    return rows


def with_range_bucket(counts: DataFrame, order_col: str) -> DataFrame:
    """Append ``range_no``, a bucket index that increases with the numeric column ``order_col``.

    Bucket boundaries only balance the load and never affect results, so they come from a seeded sample
    of at most about a million values, regardless of row or task count. They are embedded in the plan
    as literals, so bucket assignment is deterministic across task retries.
    """
    spark = counts.sparkSession
    path = storage.new_temp_path(spark, "ordered")
    materialized_df = storage.write_table(counts, path)
    n_ranges = min(
        MIN_RANGES + storage.size(spark, path).n_bytes // RANGE_BYTES, MAX_RANGES
    )
    sampled_df = materialized_df.where(
        seeded_uniform(SEED, *materialized_df.columns) * materialized_df.count()
        < SAMPLES_PER_RANGE * n_ranges
    )
    sample = np.sort(
        sampled_df.select(F.col(order_col).cast("double"))
        .dropna()
        .toArrow()[0]
        .to_numpy()
    )
    step = max(len(sample) // n_ranges, 1)
    boundaries = np.unique(sample[step::step][: n_ranges - 1]).tolist() or [0.0]
    return with_bin_index(
        materialized_df,
        "range_no",
        order_col,
        array_literal(boundaries),
        len(boundaries),
    )


def sum_preceding_rows(
    amount: str, group_cols: Sequence[str], order_col: str
) -> Column:
    """Sum ``amount`` over the preceding rows in each group. Groups must be of bounded size."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(amount).over(preceding_window), F.lit(0))


def with_running_totals(
    counts: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Append each group's exclusive running total ``<col>_below`` and overall total ``<col>_total`` for ``sum_cols``.

    ``counts`` must have one row per group and ``order_col`` value, with no nulls in those keys.
    """
    bucketed_df = with_range_bucket(counts, order_col)
    bucket_keys = [*group_cols, "range_no"]
    group_window = Window.partitionBy(*group_cols)
    bucket_totals = bucketed_df.groupBy(*bucket_keys).agg(*sums(sum_cols))
    offsets = bucket_totals.select(
        *bucket_keys,
        *(
            sum_preceding_rows(name, group_cols, "range_no").alias(f"{name}_offset")
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols),
    )
    return bucketed_df.join(offsets, bucket_keys).select(
        *counts.columns,
        *(
            (
                F.col(f"{name}_offset")
                + sum_preceding_rows(name, bucket_keys, order_col)
            ).alias(f"{name}_below")
            for name in sum_cols
        ),
        *(f"{name}_total" for name in sum_cols),
    )


def compute_exact_quantiles(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, n_bins: int
) -> DataFrame:
    """Compute the exact quantiles that split each group into ``n_bins`` equal-frequency bins.

    For each ``edge_no``, ``edge`` is the ceil(edge_no * n_total / n_bins)-th smallest of the group's
    ``n_total`` values, and ``n_at_most`` counts the values less than or equal to it.
    """

    def count_edges_up_to(rank_col: str) -> Column:
        return F.least(
            floor_div(F.col(rank_col) * n_bins, F.col("n_total")), F.lit(n_bins - 1)
        ).cast("int")

    counts = rows.groupBy(*group_cols, value_col).agg(F.count("*").alias("n"))
    first_edge = count_edges_up_to("n_below") + 1
    last_edge = count_edges_up_to("n_at_most")
    return (
        with_running_totals(counts, group_cols, value_col, ["n"])
        .withColumn("n_at_most", F.col("n_below") + F.col("n"))
        .where(first_edge <= last_edge)
        .withColumn("edge_no", F.explode(F.sequence(first_edge, last_edge)))
        .select(
            *group_cols,
            F.col(value_col).alias("edge"),
            "n_at_most",
            "n_total",
            "edge_no",
        )
    )
