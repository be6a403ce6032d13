"""Salted joins between skewed data and a lookup table, where one join key may account for a third of all rows.

Adaptive query execution (AQE) splits skewed partitions only if it is enabled and no downstream operator relies on the
join's partitioning. Salting has neither requirement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SALTED_KEYS = 100_000
_MIN_ROWS_PER_SALT = 16


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id: Sequence[str],
    size: str | None = None,
) -> DataFrame:
    """Inner join on ``join_keys``, distributing the rows of each hot key across tasks by a hash of ``row_id``.

    Each key gets salts in proportion to its row count, and its ``lookup_df`` row is replicated once per salt. Only
    keys with more than ``1 / MAX_SALTED_KEYS`` of all rows get multiple salts, so the broadcast table of hot keys has
    fewer than ``MAX_SALTED_KEYS`` entries.

    ``size`` names the ``lookup_df`` column that holds each key's row count. If omitted, the counts are computed with
    two extra scans of ``rows``. Inaccurate counts affect only load balancing, never the result. ``lookup_df`` should
    be a materialised table.
    """
    join_keys = list(join_keys)
    if size is None:
        key_counts = rows.groupBy(join_keys).count()
        n_rows = rows.count()
    else:
        key_counts = lookup_df.select(*join_keys, F.col(size).alias("count"))
        n_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = max(n_rows / MAX_SALTED_KEYS, _MIN_ROWS_PER_SALT)
    hot_keys = key_counts.select(
        *join_keys, F.ceil(F.col("count") / rows_per_salt).alias("n_salts")
    ).where("n_salts > 1")

    rows, lookup_df = (
        df.join(F.broadcast(hot_keys), join_keys, "left") for df in (rows, lookup_df)
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted_df = rows.withColumn("salt", F.pmod(F.xxhash64(*row_id), n_salts))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("n_salts")
        .join(replicated_df.drop("n_salts"), [*join_keys, "salt"])
        .drop("salt")
    )
