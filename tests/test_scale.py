"""Test behaviour needed at cluster scale: scan pruning, minimal shuffles, skew handling and idempotent retries."""

import re

import pytest
from pyspark.sql import functions as F

from motionsift.jobs.training import LabelledDataset, fit_and_evaluate_binary
from motionsift.operators import ordering, roc
from motionsift.operators.classifiers import ForestSettings
from motionsift.operators.ordering import with_range_bucket
from motionsift.operators.samples import FRAME_OVERLAP, TILE_SIZE, Tiles
from motionsift.operators.uploads import get_latest_header
from motionsift.plans.catalog import discover_plans
from motionsift.plans.inputs import load_deployed_forest, load_narrow_readings
from motionsift.plans.sql import load_statement
from motionsift.schema import NARROW_LABELS
from motionsift.session import configured
from motionsift.sources.tables import REPARTITION_CONF_KEY, read_table, stream_table
from motionsift.streaming import monitors, routing, timelines
from motionsift.streaming.sample_windows import WindowPredictions
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    query,
    collect_rows,
    inject_task_failures,
)


def capture_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "confusion_matrix",
            "model_name activity prediction",
            "GreaterThanOrEqual(activity,0)",
        ),
        (
            "calibration_bins",
            "model_name activity probability prediction",
            "IsNotNull(prediction)",
        ),
        (
            "gravity_body_signals",
            "recording_id sample_no acc_x acc_y acc_z",
            "IsNotNull(acc_x)",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, tiny_dir, capsys, name, columns, pushed
):
    plan = capture_explain_output(discover_plans()[name](spark, tiny_dir), capsys)
    [read_schema] = re.findall("ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert pushed in plan


def test_preview_pushes_down_key_filter(spark, tiny_dir, capsys):
    assert "PushedFilters: [In(window_id" in capture_explain_output(
        discover_plans()["dataset_count_preview"](spark, tiny_dir), capsys
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("accel_message_decode", 0),
        ("assemble_feature_vectors", 0),
        ("prediction_contributions", 0),
        ("gravity_body_signals", 1),
        ("frame_time_statistics", 1),
    ],
)
def test_shuffle_count_is_independent_of_input_size(
    spark, tiny_dir, large_dir, name, n_shuffles
):
    for input_dir in (tiny_dir, large_dir):
        assert (
            get_physical_plan(discover_plans()[name](spark, input_dir)).count(
                "Exchange"
            )
            == n_shuffles
        )


def test_repartitions_only_when_set_in_session_config(spark, rough_dir):
    with configured(spark, {REPARTITION_CONF_KEY: "3"}):
        decoded_df = discover_plans()["accel_message_decode"](spark, rough_dir)
    assert spark.conf.get(REPARTITION_CONF_KEY, None) is None
    assert get_physical_plan(decoded_df).count("Exchange") == 1
    assert_rows_equal(
        decoded_df, query(rough_dir, load_statement("accel_message_decode"))
    )


def test_wide_feature_sketches_do_not_fall_back_to_sort_aggregation(spark, tiny_dir):
    def walk_plan(plan):
        yield plan
        for idx in range(plan.children().size()):
            yield from walk_plan(plan.children().apply(idx))

    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        edges_df = discover_plans()["wide_feature_bin_edges"](spark, tiny_dir)
        edges_df.collect()
    aggregate_nodes = [
        node
        for node in walk_plan(edges_df._jdf.queryExecution().executedPlan())
        if "ObjectHash" in node.nodeName()
    ]
    assert {
        node.metrics().apply("numTasksFallBacked").value() for node in aggregate_nodes
    } == {0}


def spy_on_dataframe_method(method_name, monkeypatch, df_cls):
    """Patch a DataFrame method and return a list that records (df, return value) for each subsequent call."""
    calls = []
    original_method = getattr(df_cls, method_name)

    def spy(df):
        calls.append((df, original_method(df)))
        return calls[-1][1]

    monkeypatch.setattr(df_cls, method_name, spy)
    return calls


def test_header_lookup_pushes_down_key_filter(spark, tiny_dir, monkeypatch, capsys):
    uploads_df = read_table(spark, tiny_dir, "wide_uploads")
    calls = spy_on_dataframe_method("collect", monkeypatch, type(uploads_df))
    assert get_latest_header(uploads_df)
    csv_text_plans = [
        plan
        for df, _ in calls
        if "csv_text" in (plan := capture_explain_output(df, capsys))
    ]
    assert csv_text_plans and all(
        re.search(r"PushedFilters: .*(EqualTo|In)\(upload_id", plan)
        for plan in csv_text_plans
    )


def test_range_boundary_sample_size_is_independent_of_input_size(spark, monkeypatch):
    calls = spy_on_dataframe_method("toArrow", monkeypatch, type(spark.range(1)))
    for n_partitions in (2, 40):
        with_range_bucket(
            spark.range(2000 * n_partitions, numPartitions=n_partitions), "id"
        )
    expected_size = ordering.MIN_RANGES * ordering.SAMPLES_PER_RANGE
    assert [len(sample) for _, sample in calls] == pytest.approx(
        [expected_size, expected_size], rel=0.2
    )
    assert not any("Exchange" in get_physical_plan(df) for df, _ in calls)


def test_window_state_uses_rocksdb_without_changing_session_config(
    spark, tiny_dir, tmp_path
):
    table = WindowPredictions(
        spark, str(tmp_path), load_deployed_forest(spark, tiny_dir)
    )
    job = table.start(stream_table(spark, tiny_dir, "sensor_samples"))
    job.wait()
    assert "rocksdbPutCount" in job.query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_tile_size_is_bounded_for_long_recording_with_many_duplicates(spark):
    n_samples = 50 * TILE_SIZE
    samples_df = spark.range(3 * n_samples).select(
        F.lit(1).alias("recording_id"),
        F.least("id", F.lit(n_samples - 1)).alias("sample_no"),
        F.lit(0.5).alias("x"),
    )
    tiles = Tiles.of(samples_df, ["x"], after=FRAME_OVERLAP)
    assert tiles.rows.select(F.max(F.size("x"))).first()[0] == TILE_SIZE + FRAME_OVERLAP
    assert tiles.samples(["x"]).count() == n_samples


def test_skewed_scores_are_distributed_across_range_buckets(spark):
    scores_df = spark.range(8000).selectExpr(
        "if(id < 7000, 0.5 + id * 1e-13, id) AS score"
    )
    bucket_sizes = [
        row["count"]
        for row in with_range_bucket(scores_df, "score")
        .groupBy("range_no")
        .count()
        .collect()
    ]
    assert max(bucket_sizes) < 8000 / 4


def test_task_retries_do_not_change_model_or_counts(spark, rough_dir):
    readings_df = load_narrow_readings(spark, rough_dir)
    baseline, retried = (
        fit_and_evaluate_binary(
            LabelledDataset.store(df, "history", NARROW_LABELS), ForestSettings(3, 3)
        )
        for df in (readings_df, inject_task_failures(readings_df))
    )
    assert (retried.quality, retried.counts) == (baseline.quality, baseline.counts)
    assert_rows_equal(retried.predictions, collect_rows(baseline.predictions))


def test_task_retries_do_not_change_threshold_curve(spark, rough_dir):
    scores_df = roc.extract_binary_scores(
        inject_task_failures(read_table(spark, rough_dir, "score_log"))
    )
    assert_rows_equal(
        roc.threshold_curve(scores_df, ["model_name"]),
        query(rough_dir, load_statement("threshold_curve")),
    )


def test_task_retries_write_each_message_exactly_once(spark, rough_dir, tmp_path):
    forest = load_deployed_forest(spark, rough_dir)
    tables = {
        "stream_quarantine": routing.Quarantine(spark, f"{tmp_path}/quarantine"),
        "stream_current_activity": monitors.CurrentActivity(
            spark, f"{tmp_path}/current", forest
        ),
        "stream_activity_bouts": timelines.ActivityBouts(
            spark, f"{tmp_path}/bouts", forest
        ),
    }
    for name, table in tables.items():
        result = table.catch_up(
            inject_task_failures(stream_table(spark, rough_dir, "accel_messages"))
        )
        expected = query(rough_dir, load_statement(name))
        assert_rows_equal(result.select(*expected[0]), expected)
