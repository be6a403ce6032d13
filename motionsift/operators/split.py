"""Deterministic random splits that depend only on row keys and a seed.

``randomSplit`` samples by position within a partition, so its splits change with the file layout and
can overlap when a partition is recomputed. Hashing the key avoids both problems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionsift.functions.expressions import seeded_hash, seeded_uniform
from motionsift.operators.ordering import compute_exact_quantiles
from motionsift.schema import SEED

HOLDOUT_FRACTION = 0.15


def with_holdout(
    df: DataFrame, key: str, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add an ``in_holdout`` flag that is true with probability ``share`` for each value of ``key``."""
    if not 0 <= share <= 1:
        raise ValueError(f"the holdout share must lie in 0..1, not {share}")
    return df.withColumn("in_holdout", seeded_uniform(seed, key) < share)


def split(
    df: DataFrame, key: str, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split into disjoint training and holdout sets that together contain every row."""
    flagged = with_holdout(df, key, share, seed)
    return flagged.where("NOT in_holdout").drop("in_holdout"), flagged.where(
        "in_holdout"
    ).drop("in_holdout")


def with_folds(
    df: DataFrame, group_col: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add ``fold_no`` for a group k-fold split in which the folds' group counts differ by at most one.

    Groups are ordered by hash, and each fold is a contiguous hash range. The range boundaries are
    inlined as literals, so no join is needed, however skewed the group sizes are.
    """
    group_hash = seeded_hash(seed, group_col)
    edges = compute_exact_quantiles(
        df.select(group_hash.alias("place")).distinct(), [], "place", n_folds
    )
    above_edge_flags = [(group_hash > row.edge).cast("int") for row in edges.collect()]
    return df.withColumn("fold_no", sum(above_edge_flags, F.lit(0)))
