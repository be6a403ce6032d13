import math
import random
from datetime import date

import numpy as np
import pytest

from motionsift.jobs.scoring import DailyPredictions
from motionsift.operators import explain, forests
from motionsift.operators.forests import Forest, compare_forests
from motionsift.plans import scoring, streams
from motionsift.plans.inputs import load_deployed_forest, load_narrow_readings
from motionsift.schema import NARROW_FEATURES, NARROW_LABELS
from motionsift.sources.tables import TABLE_SCHEMAS, read_table
from motionsift.streaming.scoring import is_timely, score_narrow_messages
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_df,
    to_matrix,
    get_physical_plan,
    collect_rows,
    read_table_rows,
    read_valid_rows,
)

READINGS_SCHEMA = "id bigint, activity int, features array<double>"

# Two trees: a decision stump that splits on feature 2 <= 0.1, and a single leaf.
NODES = [
    ("stump", 0, 9, 0, 0.0, -1, -1, 5, [0.0, 1.0]),
    ("stump", 0, 0, 2, 0.1, 4, 9, 10, [0.25, 0.75]),
    ("stump", 0, 4, 0, 0.0, -1, -1, 5, [0.5, 0.5]),
    ("stump", 1, 0, 0, 0.0, -1, -1, 10, [0.5, 0.5]),
]


def load(spark, nodes, name="stump"):
    return Forest.from_nodes(
        create_df(spark, TABLE_SCHEMAS["forest_nodes"], nodes), name
    )


def test_values_at_threshold_go_left_and_ties_predict_lower_class(spark):
    feature_vectors = [
        [9.0, 0.1],
        [9.0, math.nextafter(0.1, 1)],
        [None, 0.0],
        [math.inf, 0.0],
        [0.0, math.nan],
    ]
    readings_df = create_df(
        spark,
        READINGS_SCHEMA,
        [(i, None, features) for i, features in enumerate(feature_vectors)],
    )
    assert load(spark, NODES).score(readings_df).orderBy("id").drop(
        "id", "activity"
    ).collect() == [
        ([1.0, 1.0], [0.5, 0.5], 0),
        ([0.5, 1.5], [0.25, 0.75], 1),
        *[(None, None, None)] * 3,
    ]


def test_rejects_invalid_forest_exports(spark, monkeypatch):
    with pytest.raises(ValueError, match="no stored forest"):
        load(spark, NODES, "other")
    with pytest.raises(ValueError, match="lacks"):
        load(spark, NODES[1:])
    with pytest.raises(ValueError, match="cycle"):
        load(spark, [("stump", 0, 9, 1, 0.0, 0, 4, 5, [0.0, 1.0]), *NODES[1:]])
    monkeypatch.setattr(forests, "MAX_NODES", 3)
    with pytest.raises(ValueError, match="more than 3 nodes"):
        load(spark, NODES)


@pytest.mark.parametrize(
    "plan",
    [
        scoring.deployed_model_batch_score,
        scoring.deployed_wide_batch_score,
        scoring.rescore_backfill,
        streams.stream_activity_per_minute,
    ],
)
def test_plans_reject_forest_exceeding_max_nodes(spark, tiny_dir, monkeypatch, plan):
    monkeypatch.setattr(forests, "MAX_NODES", 500)
    with pytest.raises(forests.ForestTooLarge):
        plan(spark, tiny_dir)


def test_decoding_and_scoring_parse_once_and_never_shuffle(spark, tiny_dir):
    messages_df = read_table(spark, tiny_dir, "accel_messages")
    forest = load_deployed_forest(spark, tiny_dir)
    plan_lines = get_physical_plan(
        score_narrow_messages(messages_df, forest, is_timely())
    ).splitlines()
    assert sum("from_json" in line for line in plan_lines) == 1
    assert sum("ArrowEvalPython" in line for line in plan_lines) == 1
    assert not any("Exchange" in line for line in plan_lines)


def test_forest_metrics_on_empty_input(spark):
    forest = load(spark, NODES)
    empty_df = create_df(spark, READINGS_SCHEMA, [])
    assert [
        row[1:] for row in compare_forests(empty_df, [forest, forest]).collect()
    ] == [
        (0, None, None, True),
        (0, None, None, False),
    ]
    assert explain.compute_accuracy_by_tree_count(empty_df, forest).collect() == [
        (1, 0, 0, None, 0),
        (2, 0, 0, None, 0),
    ]
    assert explain.compute_permutation_importance(empty_df, forest, "id", 2).isEmpty()


def test_unused_feature_has_zero_permutation_importance(spark):
    readings_df = spark.range(4000).selectExpr(
        "id", "int(id % 4 = 0) AS activity", "array(id, activity + 0.1D) AS features"
    )
    unused_feature, used_feature = explain.compute_permutation_importance(
        readings_df, load(spark, NODES), "id", 2
    ).collect()
    assert unused_feature == (1, 4000, 1.0, 1.0, 0.0)
    assert used_feature.scrambled_accuracy == pytest.approx(
        0.25**2 + 0.75**2, abs=1.5 / math.sqrt(4000)
    )


def test_permutation_importance(spark, tiny_dir):
    windows = read_valid_rows(tiny_dir, "accel_windows", NARROW_FEATURES, NARROW_LABELS)
    feature_vectors = to_matrix(windows, NARROW_FEATURES).tolist()
    labels = [row["activity"] for row in windows]
    compute_votes = brute_force.forest(
        read_table_rows(tiny_dir, "forest_nodes"), "narrow_v1"
    )
    rng = random.Random(5)

    def compute_accuracy(rows):
        return np.mean(
            [compute_votes(row).argmax() == label for row, label in zip(rows, labels)]
        )

    result = scoring.permutation_importance(spark, tiny_dir).collect()
    assert [row[:3] for row in result] == [
        (n, len(windows), pytest.approx(compute_accuracy(feature_vectors)))
        for n in range(1, 13)
    ]
    for i, row in enumerate(result):
        accuracies = [
            compute_accuracy(
                [*vec[:i], rng.choice(feature_vectors)[i], *vec[i + 1 :]]
                for vec in feature_vectors
            )
            for _ in range(5)
        ]
        assert row.scrambled_accuracy == pytest.approx(
            np.mean(accuracies), abs=1 / math.sqrt(len(windows))
        )


def test_backfill_updates_only_its_date_range_and_is_idempotent(
    spark, rough_dir, tmp_path
):
    def get_file_mtimes():
        return {(file, file.stat().st_mtime_ns) for file in tmp_path.rglob("*.parquet")}

    readings_df = load_narrow_readings(spark, rough_dir)
    table = DailyPredictions(spark, str(tmp_path))
    table.score(readings_df, load_deployed_forest(spark, rough_dir))
    out_of_range_filter = "recorded_day IS NULL OR recorded_day < DATE'2025-03-10'"
    n_rows = table.read().count()
    out_of_range_rows = collect_rows(table.read().where(out_of_range_filter))
    initial_mtimes = get_file_mtimes()

    backfill_args = (
        readings_df,
        load_deployed_forest(spark, rough_dir, "narrow_v2"),
        date(2025, 3, 10),
        date(2025, 3, 19),
    )
    table.backfill(*backfill_args)
    first_run_rows = collect_rows(table.read())
    assert len(first_run_rows) == n_rows
    assert (
        sum(row["model_name"] == "narrow_v2" for row in first_run_rows)
        == n_rows - len(out_of_range_rows)
        > 0
    )
    table.backfill(*backfill_args)
    assert_rows_equal(table.read(), first_run_rows)
    assert_rows_equal(table.read().where(out_of_range_filter), out_of_range_rows)
    assert initial_mtimes and initial_mtimes <= get_file_mtimes()
