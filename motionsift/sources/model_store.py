"""Model persistence. Each model directory is a plain MLlib pipeline of a VectorAssembler and a tree model."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.functions.expressions import array_literal
from motionsift.functions.sql import quoted
from motionsift.operators.classifiers import Classifier
from motionsift.operators.forests import MAX_NODES, Forest
from motionsift.sources import storage

# Forests with fewer nodes than this are scored by MLlib, which needs no Python workers.
MIN_FLAT_NODES = 50_000


def validate_save_path(spark: SparkSession, path: str, overwrite: bool = False) -> None:
    """Raise if saving to ``path`` would be rejected. Jobs call this before training to fail fast."""
    if storage.exists(spark, path):
        if not overwrite:
            raise FileExistsError(
                f"the model folder {path} exists; ask to overwrite it"
            )
        if (
            storage.names_in(spark, path)
            and not _model_exists(spark, path)
            or storage.is_file(spark, path)
        ):
            raise FileExistsError(
                f"{path} exists and holds no model, so it is not overwritten"
            )


def _model_exists(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/metadata")


def save_model(
    spark: SparkSession, classifier: Classifier, path: str, overwrite: bool = False
) -> None:
    """Save the feature order, parameters and trees as a pipeline loadable with ``PipelineModel.load(path)``.

    The model is written to a staging directory next to ``path`` and renamed once complete. An overwritten model is
    moved to ``<path>.superseded-<id>`` rather than deleted.
    """
    validate_save_path(spark, path, overwrite)
    input_cols = [
        quoted(name) if "." in name or "`" in name else name
        for name in classifier.feature_names
    ]
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol=classifier.model.getFeaturesCol()
    )
    path = path.rstrip("/")
    attempt_id = uuid.uuid4().hex[:12]
    PipelineModel([assembler, classifier.model]).save(f"{path}.saving-{attempt_id}")
    if overwrite and storage.exists(spark, path):
        storage.move_folder(spark, path, f"{path}.superseded-{attempt_id}")
    if not storage.move_folder(spark, f"{path}.saving-{attempt_id}", path):
        raise FileExistsError(f"another writer has meanwhile made {path}")


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load a pipeline saved at ``path`` by ``save_model`` or directly by MLlib."""
    return with_flat_trees(spark, _load_pipeline(spark, path), path)


def _load_pipeline(spark: SparkSession, path: str) -> Classifier:
    if not _model_exists(spark, path):
        raise FileNotFoundError(f"there is no saved model at {path}")
    stages = PipelineModel.load(path).stages
    if len(stages) != 2 or not isinstance(stages[0], VectorAssembler):
        raise ValueError(f"{path} holds no pipeline of an assembler and a classifier")
    assembler, model = stages
    return Classifier(tuple(map(_unquote_identifier, assembler.getInputCols())), model)


def with_flat_trees(
    spark: SparkSession, classifier: Classifier, path: str | None = None
) -> Classifier:
    """Return the classifier with flat-array scoring enabled if it is a large forest with only continuous splits.

    MLlib serializes a forest as several objects per node, which every task deserializes and traverses row by row.
    It exposes the nodes only in a saved model, so a temporary copy is saved if ``path`` is not given.
    """
    model = classifier.model
    if (
        not isinstance(model, RandomForestClassificationModel)
        or not MIN_FLAT_NODES <= model.totalNumNodes <= MAX_NODES
    ):
        return classifier
    if path is None:
        path = storage.new_temp_path(spark, "forest")
        save_model(spark, classifier, path)
    saved_nodes_df = _read_saved_nodes(spark, path)
    if not saved_nodes_df.where("split.numCategories > 0").isEmpty():
        return classifier
    nodes_df = _to_forest_nodes(
        saved_nodes_df, model.uid, range(model.numFeatures), empty_trees=True
    )
    return replace(classifier, flat_trees=Forest.from_nodes(nodes_df, model.uid))


def export_nodes(
    spark: SparkSession,
    path: str,
    name: str,
    feature_names: Sequence[str],
    empty_trees: bool = False,
) -> DataFrame:
    """Export a saved forest as model ``name`` in the ``forest_nodes`` schema, for deployment or explanation.

    ``feature_no`` is the 1-based position in ``feature_names``, regardless of the model's input order. Trees
    with an empty bootstrap sample are omitted, as they do not affect MLlib's predictions either. If
    ``empty_trees`` is set, each is included as a single leaf whose class shares are all 0.
    """
    feature_indices = _load_pipeline(spark, path).places_in(feature_names)
    return _to_forest_nodes(
        _read_saved_nodes(spark, path), name, feature_indices, empty_trees
    )


def _read_saved_nodes(spark: SparkSession, path: str) -> DataFrame:
    [tree_data_path] = storage.glob_paths(spark, f"{path}/stages/1_*/data")
    return spark.read.parquet(tree_data_path).select("treeID", "nodeData.*")


def _to_forest_nodes(
    saved_nodes_df: DataFrame,
    name: str,
    feature_indices: Iterable[int],
    empty_trees: bool,
) -> DataFrame:
    feature_numbers = array_literal((index + 1 for index in feature_indices), "bigint")
    nodes_df = (
        saved_nodes_df.withColumn("model_name", F.lit(name))
        .withColumn(
            "feature_no",
            F.zeroifnull(F.get(feature_numbers, F.col("split.featureIndex"))),
        )
        .withColumn(
            "weight", F.aggregate("impurityStats", F.lit(0.0), lambda acc, x: acc + x)
        )
    )
    return nodes_df.where((F.col("weight") > 0) | empty_trees).selectExpr(
        "model_name",
        "bigint(treeID) AS tree_no",
        "bigint(id) AS node_no",
        "feature_no",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS split_value",
        "bigint(leftChild) AS left_no",
        "bigint(rightChild) AS right_no",
        "rawCount AS train_rows",
        "transform(impurityStats, n -> if(weight > 0, n / weight, 0)) AS class_shares",
    )


def _unquote_identifier(name: str) -> str:
    return name[1:-1].replace("``", "`") if name.startswith("`") else name
