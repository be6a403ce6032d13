from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation
from pyspark.sql import functions as F

from motionsift.jobs.training import read_labelled_csv, train_binary, train_multiclass
from motionsift.operators.classifiers import ForestSettings, NoTrainingRows, TrainingSet
from motionsift.operators.features import assemble_features
from motionsift.operators.forests import Forest
from motionsift.plans import preparation, training
from motionsift.plans.inputs import load_usable_narrow
from motionsift.schema import NARROW_FEATURES, NARROW_LABELS
from motionsift.sources.csv_files import write_csv
from motionsift.sources.model_store import export_nodes, load_model, save_model
from motionsift.sources.tables import TABLE_SCHEMAS, read_table
from tests import brute_force
from tests.support import assert_rows_equal, to_matrix, collect_rows, read_valid_rows

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=3, max_depth=2)


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("binary")
    write_csv(read_table(spark, data_dir, "accel_windows"), f"{tmp_dir}/history")
    return (
        train_binary(spark, f"{tmp_dir}/history", f"{tmp_dir}/model"),
        f"{tmp_dir}/model",
    )


def test_binary_training_scores_every_valid_row(trained, data_dir):
    report, _ = trained
    rows = collect_rows(report.predictions)
    expected = read_valid_rows(
        data_dir, "accel_windows", NARROW_FEATURES, NARROW_LABELS
    )
    assert sorted(row["window_id"] for row in rows) == sorted(
        row["window_id"] for row in expected
    )
    assert report.counts["history"].n_rows - report.counts["history"].n_skipped == len(
        expected
    )
    assert all(sum(row["probability"]) == pytest.approx(1) for row in rows)
    assert all(row["prediction"] == np.argmax(row["probability"]) for row in rows)
    auc = brute_force.roc_area(
        (row["probability"][1], row["activity"]) for row in rows if row["in_holdout"]
    )
    assert report.quality == pytest.approx(auc)
    assert auc >= 0.88


def test_saved_and_exported_models_match_evaluated_model(spark, trained, tiny_dir):
    report, path = trained
    readings = load_usable_narrow(spark, tiny_dir)
    expected = collect_rows(report.model.score(readings))
    loaded = load_model(spark, path)
    assert (
        loaded.model.getNumTrees,
        loaded.model.getMaxDepth(),
        loaded.model.getSeed(),
    ) == (20, 5, 100)
    assert_rows_equal(loaded.score(readings), expected)

    nodes = export_nodes(spark, path, "fresh", NARROW_FEATURES[::-1])
    assert dict(nodes.dtypes) == TABLE_SCHEMAS["forest_nodes"]
    reversed_features_df = readings.withColumn("features", F.reverse("features"))
    assert_rows_equal(
        Forest.from_nodes(nodes, "fresh").score(reversed_features_df), expected
    )


def test_trees_with_empty_bootstrap_samples_are_not_exported(spark, tmp_path):
    single_row_df = spark.range(1).selectExpr(
        "id", "1 AS activity", "array(0.5D) AS features"
    )
    model = TrainingSet.of(single_row_df, ["x"], "id").fit_forest(ForestSettings(20, 2))
    save_model(spark, model, f"{tmp_path}/model")
    exported = Forest.from_nodes(
        export_nodes(spark, f"{tmp_path}/model", "lone", ["x"]), "lone"
    )
    assert exported.n_trees < 20
    assert_rows_equal(
        exported.score(single_row_df), collect_rows(model.score(single_row_df))
    )


def test_training_rejects_existing_model_path_before_reading_input(spark, trained):
    with pytest.raises(FileExistsError):
        train_binary(spark, "no/such/files", trained[1])


def test_save_model_requires_explicit_overwrite(spark, tiny_dir, tmp_path):
    training_set = TrainingSet.of(
        load_usable_narrow(spark, tiny_dir), NARROW_FEATURES, "window_id"
    )
    path = f"{tmp_path}/model"
    first_model = training_set.fit_forest(SMALL_FOREST_SETTINGS)
    second_model = training_set.keep_features([3, 1]).fit_forest(SMALL_FOREST_SETTINGS)
    save_model(spark, first_model, path)
    files = sorted(Path(path).rglob("*"))
    with pytest.raises(FileExistsError):
        save_model(spark, second_model, path)
    assert sorted(Path(path).rglob("*")) == files
    save_model(spark, second_model, path, overwrite=True)
    assert PipelineModel.load(path).stages[0].getInputCols() == ["ax4", "ax2"]
    [backup_path] = tmp_path.glob("model.*")
    assert load_model(spark, str(backup_path)).feature_names == NARROW_FEATURES
    with pytest.raises(FileExistsError, match="holds no model"):
        save_model(spark, second_model, str(tmp_path), overwrite=True)


def test_forest_is_independent_of_row_order_and_partitioning(spark, tiny_dir):
    readings = load_usable_narrow(spark, tiny_dir)
    input_dfs = (readings, readings.orderBy("features").repartition(5))
    first_model, second_model = (
        TrainingSet.of(df, NARROW_FEATURES, "window_id").fit_forest(
            SMALL_FOREST_SETTINGS
        )
        for df in input_dfs
    )
    assert_rows_equal(
        first_model.score(readings), collect_rows(second_model.score(readings))
    )


def test_single_class_model_returns_two_probabilities_in_session_with_observation(
    spark,
):
    readings = (
        spark.newSession()
        .range(2)
        .selectExpr("id", "0 AS activity", "array(double(id)) AS features")
    )
    readings.observe(Observation(), F.count("*")).collect()
    model = TrainingSet.of(readings, ["x"], "id").fit_forest(SMALL_FOREST_SETTINGS)
    assert (
        model.score(readings).select("probability", "prediction").collect()
        == [([1.0, 0.0], 0)] * 2
    )
    with pytest.raises(NoTrainingRows):
        TrainingSet.of(readings.limit(0), ["x"], "id")


def test_read_labelled_csv_generates_keys_and_nulls_invalid_labels(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        "note,X,ACTIVITY\na,1,1.0\na,1,1.0\nb,x,0\nc,2,0.5\nd,3,moving\n"
    )
    rows = collect_rows(
        read_labelled_csv(spark, str(tmp_path), ["x"], "activity", "id").orderBy(
            "id", ascending=False
        )
    )
    assert len({row["id"] for row in rows}) == 5
    assert [row["activity"] for row in rows] == [1, 1, 0, None, None]
    assert [row["features"] for row in rows] == [[1], [1], [None], [2], [3]]


def test_surrogate_keys_are_not_generated_when_key_column_exists(spark, tmp_path):
    (tmp_path / "table.csv").write_text("id,x,activity\n7,1,1\n,2,0\n")
    assert [
        row.id
        for row in read_labelled_csv(
            spark, str(tmp_path), ["x"], "activity", "id"
        ).collect()
    ] == [7, None]


def test_multiclass_training_supports_special_characters_in_feature_header(
    spark, tmp_path
):
    feature_names = ("tilt(a),b)", "band()-1,8.1")
    df = spark.range(120).selectExpr(
        "id AS row_id",
        "if(id = 0, double('nan'), id % 6 + id / 1000) AS `band()-1,8.1`",
        "double(id % 6) AS `tilt(a),b)`",
        "if(id = 1, -1, id % 6 + 1) AS Activity",
    )
    write_csv(df.where("row_id < 90"), f"{tmp_path}/train")
    write_csv(df.where("row_id >= 90"), f"{tmp_path}/test")
    (tmp_path / "header").write_text('"tilt(a),b)","band()-1,8.1"\n')
    train_path, test_path, header_path, model_path = (
        f"{tmp_path}/{name}" for name in ("train", "test", "header", "model")
    )

    with pytest.raises(ValueError, match="among the features"):
        train_multiclass(spark, train_path, test_path, train_path, model_path)
    report = train_multiclass(spark, train_path, test_path, header_path, model_path)
    assert (report.quality, report.counts) == (1.0, {"train": (90, 2), "test": (30, 0)})
    assert len(report.predictions.first().probability) == 7
    loaded = load_model(spark, model_path)
    assert (
        loaded.feature_names,
        loaded.model.getNumTrees,
        loaded.model.getMaxDepth(),
    ) == (feature_names, 90, 13)
    mllib_predictions = PipelineModel.load(model_path).transform(
        df.where("row_id >= 90")
    )
    assert mllib_predictions.where("prediction = Activity").count() == 30


def test_load_model_supports_mllib_pipeline(spark, tmp_path):
    df = spark.range(40).selectExpr(
        "double(id) AS a", "0D AS b", "int(id >= 20) AS label"
    )
    stages = [
        VectorAssembler(inputCols=["b", "a"], outputCol="v"),
        RandomForestClassifier(featuresCol="v", numTrees=3),
    ]
    pipeline = Pipeline(stages=stages).fit(df)
    pipeline.save(f"{tmp_path}/model")
    model = load_model(spark, f"{tmp_path}/model")
    predictions = model.score(assemble_features(df, model.feature_names)).select(
        "prediction"
    )
    assert (
        predictions.collect() == pipeline.transform(df).select("prediction").collect()
    )


def test_holdout_score_preview(spark, trained, data_dir, capsys):
    rows = training.holdout_score_preview(spark, data_dir).collect()
    valid_rows_by_id = {
        row["window_id"]: row
        for row in read_valid_rows(
            data_dir, "accel_windows", NARROW_FEATURES, NARROW_LABELS
        )
    }
    test_ids = {
        row.window_id
        for row in preparation.holdout_split(spark, data_dir)
        .where("side = 'test'")
        .collect()
    }
    holdout_ids = sorted(test_ids & set(valid_rows_by_id))
    stdout = capsys.readouterr().out
    scores = dict(trained[0].predictions.select("window_id", "probability").collect())
    assert [row.window_id for row in rows] == holdout_ids[:3]
    for row in rows:
        assert row.features == [
            valid_rows_by_id[row.window_id][name] for name in NARROW_FEATURES
        ]
        assert (
            row.probability
            == scores[row.window_id]
            == pytest.approx([votes / 20 for votes in row.raw_score])
        )
        assert row[6:] == (
            len(valid_rows_by_id),
            len(holdout_ids),
            pytest.approx(trained[0].quality),
        )
        assert f"|{row.window_id}" in stdout and "..." not in stdout


def test_saved_model_handoff(spark, data_dir, tmp_path):
    rules = training.saved_model_handoff(spark, data_dir, f"{tmp_path}/model").collect()
    windows = read_valid_rows(data_dir, "accel_windows", NARROW_FEATURES, NARROW_LABELS)
    features = to_matrix(windows, NARROW_FEATURES)
    labels = to_matrix(windows, ["activity"])[:, 0]
    n_leaves_reached = np.zeros((20, len(windows)))
    scores = np.zeros(len(windows))
    for rule in rules:
        out_of_bounds = (features <= np.array(rule.lower_bounds, float)) | (
            features > np.array(rule.upper_bounds, float)
        )
        leaf_mask = ~out_of_bounds.any(axis=1)
        assert (rule.n_rows, rule.n_moving) == (
            leaf_mask.sum(),
            labels[leaf_mask].sum(),
        ) and rule.depth <= 5
        n_leaves_reached[rule.tree_no] += leaf_mask
        scores += leaf_mask * rule.probability_1 / 20
    assert (n_leaves_reached == 1).all()
    assert brute_force.roc_area(zip(scores, labels)) >= 0.88

    valid_df = read_table(spark, data_dir, "accel_windows").join(
        load_usable_narrow(spark, data_dir), "window_id", "left_semi"
    )
    pipeline = PipelineModel.load(f"{tmp_path}/model")
    mllib_probabilities = dict(
        pipeline.transform(valid_df).select("window_id", "probability").collect()
    )
    assert [
        mllib_probabilities[row["window_id"]][1] for row in windows
    ] == pytest.approx(scores)


def test_model_save_reload(spark, rough_dir):
    rows = training.model_save_reload(spark, rough_dir).collect()
    assert len(rows) == len(
        read_valid_rows(rough_dir, "accel_windows", NARROW_FEATURES, NARROW_LABELS)
    )
    assert all(row.probability_before == row.probability_after for row in rows)
    assert all(row[4:] == (12, 2, 20, list(NARROW_FEATURES)) for row in rows)


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_logistic_baseline_converges_to_optimum(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows = read_valid_rows(input_dir, "accel_windows", NARROW_FEATURES, NARROW_LABELS)
    x = np.column_stack([np.ones(len(rows)), to_matrix(rows, NARROW_FEATURES)])
    y = to_matrix(rows, ["activity"])[:, 0]
    ridge = np.diag([0] + [0.01] * 12)
    weights = np.zeros(13)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(y) + ridge,
            x.T @ (p - y) / len(y) + ridge @ weights,
        )
    objective = (
        np.mean(np.logaddexp(0, x @ weights) - y * (x @ weights))
        + weights @ ridge @ weights / 2
    )

    result = training.logistic_baseline(spark, input_dir).collect()
    assert [row.term for row in result] == ["intercept", *NARROW_FEATURES]
    assert [row.coefficient for row in result] == pytest.approx(weights, abs=1e-5)
    assert all(
        row[2:] == (pytest.approx(objective, abs=1e-10), len(rows)) for row in result
    )
