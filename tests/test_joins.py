"""Tests that salted joins match plain joins and spread the hot key across tasks."""

import pytest
from pyspark.sql import functions as F

from motionsift.operators import joins
from motionsift.operators.joins import salted_join
from motionsift.session import configured
from tests.support import (
    SHUFFLE_JOIN_CONF,
    assert_rows_equal,
    create_df,
    max_partition_rows,
    collect_rows,
    inject_task_failures,
)


@pytest.fixture(scope="module")
def rows(spark):
    return create_df(
        spark,
        "id long, key long",
        [(i, i // 2 if i % 3 else 0) for i in range(9000)] + [(1, None)] * 40,
    )


@pytest.mark.parametrize("size", [None, "count", "wrong", "unknown"])
def test_salted_join_matches_plain_join(rows, size):
    invalid_size_cols = {
        "wrong": F.col("key") % 50 - 5,
        "unknown": F.lit(None).cast("long"),
    }
    lookup_df = (
        rows.where("key IS NULL OR key % 7 != 1")
        .groupBy("key")
        .count()
        .withColumns(invalid_size_cols)
    )
    assert_rows_equal(
        salted_join(inject_task_failures(rows), lookup_df, ["key"], ["id"], size),
        collect_rows(rows.join(lookup_df, "key")),
    )
    assert salted_join(
        rows.limit(0), lookup_df.limit(0), ["key"], ["id"], size
    ).isEmpty()


@pytest.mark.parametrize(
    ("size", "max_keys"), [(None, joins.MAX_SALTED_KEYS), ("count", 300)]
)
def test_salted_join_spreads_hot_key_across_partitions(
    spark, rows, monkeypatch, size, max_keys
):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", max_keys)
    lookup_df = rows.groupBy("key").count()
    with configured(spark, SHUFFLE_JOIN_CONF):
        assert max_partition_rows(rows.join(lookup_df, "key")) > 3000
        assert (
            max_partition_rows(salted_join(rows, lookup_df, ["key"], ["id"], size))
            < 1.5 * 9000 / 16
        )
