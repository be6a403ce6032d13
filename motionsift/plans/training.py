"""Plans for training, saving and comparing classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.jobs.training import (
    LabelledDataset,
    fit_and_evaluate_binary,
    show_holdout,
)
from motionsift.operators import model_selection
from motionsift.operators.classifiers import BINARY_FOREST_SETTINGS, TrainingSet
from motionsift.operators.forests import Forest, compare_forests
from motionsift.operators.linear import fit_binary_logistic_regression
from motionsift.operators.rules import extract_leaf_rules
from motionsift.operators.split import split
from motionsift.plans.inputs import (
    NARROW_MODEL,
    NEWER_NARROW_MODEL,
    load_deployed_forest,
    load_narrow_readings,
    requires_training_rows,
    load_usable_narrow,
    load_usable_wide,
    wide_schema,
)
from motionsift.schema import NARROW_FEATURES, NARROW_LABELS, WIDE_FEATURES
from motionsift.sources.model_store import export_nodes, load_model, save_model
from motionsift.sources.storage import new_temp_path, write_table


@requires_training_rows(
    window_id="bigint",
    activity="int",
    probability_before="double",
    probability_after="double",
    n_features="int",
    n_classes="int",
    n_trees="int",
    feature_names="array<string>",
)
def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and score every usable window before and after a save/load round trip."""
    readings_df = load_usable_narrow(spark, data_dir)
    fitted = TrainingSet.of(readings_df, NARROW_FEATURES, "window_id").fit_forest(
        BINARY_FOREST_SETTINGS
    )
    model_path = new_temp_path(spark, "model")
    save_model(spark, fitted, model_path)
    reloaded = load_model(spark, model_path)

    scored_df = fitted.score(
        readings_df.selectExpr("*", "features AS inputs")
    ).selectExpr(
        "window_id",
        "activity",
        "probability[1] AS probability_before",
        "inputs AS features",
    )
    return reloaded.score(scored_df).withColumns(
        {
            "probability_after": F.expr("probability[1]"),
            "n_features": F.lit(reloaded.model.numFeatures),
            "n_classes": F.lit(reloaded.model.numClasses),
            "n_trees": F.lit(reloaded.model.getNumTrees),
            "feature_names": F.lit(list(reloaded.feature_names)),
        }
    )


@requires_training_rows(
    window_id="bigint",
    features="array<double>",
    activity="int",
    raw_score="array<double>",
    probability="array<double>",
    prediction="int",
    n_usable="bigint",
    n_holdout="bigint",
    roc_auc="double",
)
def holdout_score_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and return three scored holdout windows with the ROC AUC of the full holdout set."""
    dataset = LabelledDataset.store(
        load_narrow_readings(spark, data_dir), "accel_windows", NARROW_LABELS
    )
    return show_holdout(fit_and_evaluate_binary(dataset), 3)


@requires_training_rows(
    tree_no="int",
    leaf_no="int",
    depth="int",
    lower_bounds="array<double>",
    upper_bounds="array<double>",
    probability_1="double",
    n_rows="bigint",
    n_moving="bigint",
)
def saved_model_handoff(
    spark: SparkSession, data_dir: str, path: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Save a narrow forest to ``path`` as a plain MLlib pipeline and return the saved model's decision rules."""
    readings_df = load_usable_narrow(spark, data_dir)
    path = path or new_temp_path(spark, "model")
    save_model(
        spark,
        TrainingSet.of(readings_df, NARROW_FEATURES, "window_id").fit_forest(
            BINARY_FOREST_SETTINGS
        ),
        path,
        overwrite,
    )
    saved_forest = Forest.from_nodes(
        export_nodes(spark, path, "saved", NARROW_FEATURES, empty_trees=True), "saved"
    )
    return extract_leaf_rules(readings_df, saved_forest, len(NARROW_FEATURES))


@requires_training_rows(
    model_name="string",
    n_rows="bigint",
    accuracy="double",
    roc_auc="double",
    is_best="boolean",
)
def candidate_release_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a narrow forest, export it for deployment and compare it with the deployed forests on its holdout set."""
    work_dir = new_temp_path(spark, "candidate")
    train_df, holdout_df = split(load_usable_narrow(spark, data_dir), "window_id")
    model = TrainingSet.of(train_df, NARROW_FEATURES, "window_id").fit_forest(
        BINARY_FOREST_SETTINGS
    )
    save_model(spark, model, f"{work_dir}/model")
    nodes_df = write_table(
        export_nodes(spark, f"{work_dir}/model", "candidate", NARROW_FEATURES),
        f"{work_dir}/nodes",
    )
    deployed_forests = [
        load_deployed_forest(spark, data_dir, name)
        for name in (NARROW_MODEL, NEWER_NARROW_MODEL)
    ]
    return compare_forests(
        holdout_df, [*deployed_forests, Forest.from_nodes(nodes_df, "candidate")]
    )


@requires_training_rows(
    term="string", coefficient="double", objective="double", n_rows="bigint"
)
def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a binary (moving/still) logistic regression to convergence and return its coefficients."""
    return fit_binary_logistic_regression(
        TrainingSet.of(
            load_usable_narrow(spark, data_dir), NARROW_FEATURES, "window_id"
        )
    )


@requires_training_rows(
    window_id="bigint",
    subject_id="bigint",
    activity="int",
    fold_no="int",
    probability_1="double",
    fold_auc="double",
)
def subject_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the binary forest on unseen subjects using 5-fold cross-validation grouped by subject."""
    return model_selection.cross_validate_by_subject(
        load_usable_narrow(spark, data_dir), NARROW_FEATURES, "window_id"
    )


@requires_training_rows(
    window_id="bigint",
    recorded_day="date",
    activity="int",
    n_train="bigint",
    probability_1="double",
    prediction="int",
)
def daily_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining by scoring each day with a forest trained on the preceding days."""
    scored_df = model_selection.backtest_daily_retraining(
        load_usable_narrow(spark, data_dir), NARROW_FEATURES, "window_id"
    )
    moving_probability = F.get("probability", 1)
    return scored_df.withColumns(
        {
            "probability_1": moving_probability,
            "prediction": (moving_probability > 0.5).cast("int"),
        }
    )


def forest_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search six wide forest sizes, save the best model and return each size's validation accuracy."""
    feature_names = wide_schema(spark, data_dir).features
    search = model_selection.run_grid_search(
        load_usable_wide(spark, data_dir, "wide_train"), feature_names, "row_id"
    )
    if search.model is not None:
        save_model(spark, search.model, new_temp_path(spark, "model"))
    return search.results


def wide_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the wide features by their importance in the six-class forest."""
    feature_names = wide_schema(spark, data_dir).features
    return model_selection.rank_features(
        load_usable_wide(spark, data_dir, "wide_train"), feature_names, "row_id"
    )


@requires_training_rows(
    row_id="bigint",
    activity="int",
    full_prediction="int",
    reduced_prediction="int",
    kept_fields="array<int>",
)
def reduced_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest on the top 50 wide features and return test predictions from it and the full forest."""
    feature_names = wide_schema(spark, data_dir).features
    training_set = TrainingSet.of(
        load_usable_wide(spark, data_dir, "wide_train"), feature_names, "row_id"
    )
    reduction = model_selection.reduce_features(
        training_set, load_usable_wide(spark, data_dir, "wide_test")
    )
    save_model(spark, reduction.model, new_temp_path(spark, "model"))
    return reduction.results


@requires_training_rows(
    family="string",
    row_id="bigint",
    activity="int",
    prediction="int",
    accuracy="double",
)
def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test predictions from the wide forest, a single decision tree and a linear model."""
    training_set = TrainingSet.of(
        load_usable_wide(spark, data_dir, "wide_train"), WIDE_FEATURES, "row_id"
    )
    return model_selection.compare_model_families(
        training_set, load_usable_wide(spark, data_dir, "wide_test")
    )
