"""Tests that large forests use flat arrays for scoring and match MLlib's output."""

from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from motionsift.jobs.training import train_multiclass
from motionsift.operators import model_selection
from motionsift.operators.classifiers import ForestSettings, TrainingSet
from motionsift.operators.features import assemble_features
from motionsift.sources import model_store
from motionsift.sources.csv_files import write_csv
from motionsift.sources.model_store import load_model, save_model
from tests.support import get_physical_plan

FEATURE_NAMES = ("a", "b", "c")
SMALL_FOREST_SETTINGS = ForestSettings(n_trees=11, max_depth=4)


@pytest.fixture(autouse=True)
def every_forest_is_large(monkeypatch):
    monkeypatch.setattr(model_store, "MIN_FLAT_NODES", 0)


@pytest.fixture
def table(spark):
    return spark.range(300).selectExpr(
        "id AS row_id",
        "int(id % 6 + 1) AS activity",
        "id % 6 + sin(id) AS a",
        "cos(id) AS b",
        "double(id % 4) AS c",
    )


@pytest.mark.parametrize("n_learned", [1, 300])
def test_loaded_forest_scores_match_mllib_exactly(spark, table, tmp_path, n_learned):
    readings_df = assemble_features(table, FEATURE_NAMES)
    fitted_model = TrainingSet.of(
        readings_df.where(f"row_id < {n_learned}"), FEATURE_NAMES, "row_id"
    ).fit_forest(SMALL_FOREST_SETTINGS)
    save_model(spark, fitted_model, f"{tmp_path}/model")
    scored_df = load_model(spark, f"{tmp_path}/model").score(readings_df)
    expected_df = fitted_model.score(readings_df)
    assert get_physical_plan(scored_df).count("forest_votes") == 1
    assert (scored_df.dtypes, scored_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )


def test_forest_exceeding_max_nodes_falls_back_to_mllib(
    spark, table, tmp_path, monkeypatch
):
    readings_df = assemble_features(table, FEATURE_NAMES)
    save_model(
        spark,
        TrainingSet.of(readings_df, FEATURE_NAMES, "row_id").fit_forest(
            SMALL_FOREST_SETTINGS
        ),
        f"{tmp_path}/model",
    )
    monkeypatch.setattr(model_store, "MAX_NODES", 10)
    loaded_model = load_model(spark, f"{tmp_path}/model")
    assert loaded_model.flat_trees is None
    assert (
        loaded_model.score(readings_df).where("prediction BETWEEN 1 AND 6").count()
        == 300
    )


def test_categorical_splits_are_not_treated_as_thresholds(spark, tmp_path):
    df = spark.range(90).selectExpr(
        "double(id % 3) AS kind", "int(id % 3 = 1) AS label"
    )
    df = df.withMetadata("kind", {"ml_attr": {"type": "nominal", "num_vals": 3}})
    stages = [
        VectorAssembler(inputCols=["kind"], outputCol="features"),
        RandomForestClassifier(numTrees=3),
    ]
    Pipeline(stages=stages).fit(df).save(f"{tmp_path}/model")
    scored_df = load_model(spark, f"{tmp_path}/model").score(
        assemble_features(df, ["kind"])
    )
    assert scored_df.where("prediction = label").count() == 90


def test_feature_reduction_uses_flat_arrays_for_both_forests(table, monkeypatch):
    readings_df = assemble_features(table, FEATURE_NAMES)
    training_set = TrainingSet.of(readings_df, FEATURE_NAMES, "row_id")
    results_df = model_selection.reduce_features(
        training_set, readings_df, 2, SMALL_FOREST_SETTINGS
    ).results
    assert get_physical_plan(results_df).count("forest_votes") == 2
    monkeypatch.setattr(model_store, "MAX_NODES", 0)
    assert (
        results_df.collect()
        == model_selection.reduce_features(
            training_set, readings_df, 2, SMALL_FOREST_SETTINGS
        ).results.collect()
    )


def test_multiclass_training_scores_test_set_with_flat_arrays(spark, table, tmp_path):
    table_path, header_path, model_path = (
        f"{tmp_path}/{name}" for name in ("rows", "header", "model")
    )
    write_csv(table, table_path)
    (tmp_path / "header").write_text("a,b,c\n")
    report = train_multiclass(
        spark,
        table_path,
        table_path,
        header_path,
        model_path,
        settings=SMALL_FOREST_SETTINGS,
    )
    assert report.model.flat_trees.n_trees == SMALL_FOREST_SETTINGS.n_trees
    mllib_predictions_df = replace(report.model, flat_trees=None).score(report.unseen)
    assert sorted(report.predictions.collect()) == sorted(
        mllib_predictions_df.collect()
    )
