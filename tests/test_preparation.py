import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from motionsift.operators.columns import flatten, expand_array_column
from motionsift.operators.features import (
    count_and_preview,
    count_skipped,
    assemble_features,
    filter_scorable,
    filter_usable,
)
from motionsift.operators.split import split, with_folds, with_holdout
from motionsift.plans.preparation import holdout_split
from tests.support import create_df, collect_rows, read_table_rows


@pytest.fixture
def readings(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    rows = [(row_id, 1, [1.0, value]) for row_id, value in enumerate(values)] + [
        (6, None, [1.0, 1.0]),
        (7, 0, None),
    ]
    return create_df(spark, "id bigint, activity int, features array<double>", rows)


def test_only_finite_readings_are_scorable(readings, caplog):
    assert [row.id for row in filter_scorable(readings).collect()] == [0, 1, 6]
    assert [row.id for row in filter_usable(readings, (0, 1)).collect()] == [0, 1]
    assert count_skipped(readings, "windows") == (8, 5)
    assert count_skipped(readings, "windows", (0, 1)) == (8, 6)
    assert "windows: 5 of 8 rows are unusable" in caplog.text


def test_strict_mode_fails_on_invalid_row(readings):
    assert filter_scorable(readings.limit(2), "error").count() == 2
    with pytest.raises(PySparkException, match="null, NaN or infinite"):
        filter_scorable(readings, "error").collect()


def test_features_are_cast_and_assembled_in_given_order(spark):
    df = create_df(
        spark,
        "id int, `a.b` string, `C,(` int, d double",
        [(1, "0.1", 2, 0.0), (2, "n/a", None, 3.0)],
    )
    assembled_df = assemble_features(df, ["d", "a.b", "c,("])
    assert assembled_df.collect() == [(1, [0.0, 0.1, 2.0]), (2, [3.0, None, None])]
    assert expand_array_column(assembled_df, "features", ["x.1", "y", "z"]).columns == [
        "id",
        "x.1",
        "y",
        "z",
    ]
    assert assemble_features(df, []).first().features == []
    with pytest.raises(ValueError, match="lacks 1 of the features"):
        assemble_features(df, ["d", "e"])


def test_flatten_preserves_types_and_null_struct_rows(spark):
    df = create_df(
        spark,
        "id int, record struct<n: int, text: string>",
        [(1, {"n": 2, "text": "a, {b}"}), (2, None)],
    )
    assert flatten(df, "record", drop=["record"]).collect() == [
        (1, 2, "a, {b}"),
        (2, None, None),
    ]


def test_preview_returns_all_rows_of_small_table(spark):
    assert count_and_preview(spark.range(2), "id").collect() == [(0, 2), (1, 2)]


def test_holdout_split(spark, data_dir):
    rows = collect_rows(holdout_split(spark, data_dir))
    labels = {
        row["window_id"]: row["activity"]
        for row in read_table_rows(data_dir, "accel_windows")
    }
    assert len(rows) == len(labels)
    assert {row["window_id"]: row["activity"] for row in rows} == labels
    n_test = sum(row["side"] == "test" for row in rows)
    assert abs(n_test - 0.15 * len(rows)) <= 5 * math.sqrt(0.1275 * len(rows))


def test_split_depends_only_on_key_and_seed(spark):
    def collect_ids(split_df):
        return {row.id for row in split_df.collect()}

    df = spark.range(2000)
    train_ids, holdout_ids = map(collect_ids, split(df, "id"))
    assert train_ids ^ holdout_ids == set(range(2000))
    assert (
        collect_ids(split(df.orderBy("id", ascending=False).repartition(7), "id")[1])
        == holdout_ids
    )
    assert collect_ids(split(df, "id", seed=1)[1]) != holdout_ids
    with pytest.raises(ValueError, match="0..1"):
        with_holdout(df, "id", share=15)


@pytest.mark.parametrize("n_subjects", [1, 3, 103])
def test_folds_are_grouped_and_balanced_by_subject(spark, n_subjects):
    df = spark.range(3000).selectExpr(
        f"if(id < 1000, 0, id % {n_subjects}) AS subject_id"
    )
    assignments = with_folds(df, "subject_id", 5).distinct().collect()
    fold_sizes = [
        Counter(row.fold_no for row in assignments)[fold_no] for fold_no in range(5)
    ]
    assert sum(fold_sizes) == n_subjects
    assert max(fold_sizes) - min(fold_sizes) <= 1
