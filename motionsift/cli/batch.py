"""CLI commands for batch jobs."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from motionsift.cli.commands import (
    DATA_ARG,
    DEPLOYED_FOREST_ARG,
    HISTORY_ARG,
    MODEL_ARG,
    NAMES_ARG,
    ON_INVALID_ARG,
    REGISTRY_ARG,
    RESULT_OUTPUT_ARG,
    Argument,
    CommandRegistry,
    write_or_show,
    build_forest_arguments,
    parse_forest_settings,
)
from motionsift.jobs import ingest, scoring, training
from motionsift.operators.classifiers import (
    BINARY_FOREST_SETTINGS,
    MULTICLASS_FOREST_SETTINGS,
)
from motionsift.operators.recordings import compute_activity_durations
from motionsift.plans.catalog import discover_plans
from motionsift.plans.inputs import load_deployed_forest, load_narrow_readings
from motionsift.schema import NARROW_FEATURES, WIDE_LABELS
from motionsift.sources.csv_files import read_csv, write_csv
from motionsift.sources.model_store import export_nodes
from motionsift.sources.tables import (
    is_parquet,
    read_with_table_schema,
    read_wide_schema,
)
from motionsift.streaming.rollout import ModelRegistry

commands = CommandRegistry()

FOLDER_ARG = Argument("folder", "a new folder for the output")
LABEL_ARG = Argument("--label", "name of the label column", default="Activity")
OVERWRITE_ARG = Argument(
    "--overwrite", "supersede the model in an existing folder", action="store_true"
)
SAMPLES_ARG = Argument("samples", "Parquet files like sensor_samples")
SPANS_ARG = Argument("spans", "Parquet files like activity_spans")
UPLOADS_ARG = Argument(
    "uploads", "Parquet files like accel_uploads, with a whole CSV file in each row"
)


def instant(iso_text: str) -> datetime:
    parsed = datetime.fromisoformat(iso_text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


@commands.taking(
    HISTORY_ARG,
    MODEL_ARG,
    OVERWRITE_ARG,
    *build_forest_arguments(BINARY_FOREST_SETTINGS),
)
def train_binary(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the binary (moving or still) classifier."""
    training.train_binary(
        spark, args.history, args.model, args.overwrite, parse_forest_settings(args)
    )


@commands.taking(
    Argument("train", "CSV files to learn from"),
    Argument("test", "CSV files to measure on"),
    Argument("header", "a CSV file whose header lists the features"),
    MODEL_ARG,
    LABEL_ARG,
    Argument(
        "--labels",
        "the valid labels; 1 to 6 by default",
        type=int,
        nargs="+",
        default=WIDE_LABELS,
    ),
    OVERWRITE_ARG,
    *build_forest_arguments(MULTICLASS_FOREST_SETTINGS),
)
def train_multiclass(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the six-activity classifier."""
    paths = (args.train, args.test, args.header, args.model)
    report = training.train_multiclass(
        spark,
        *paths,
        args.label,
        args.overwrite,
        parse_forest_settings(args),
        args.labels,
    )
    print(f"Test accuracy: {report.quality}")


@commands.taking(
    SAMPLES_ARG,
    SPANS_ARG,
    MODEL_ARG,
    OVERWRITE_ARG,
    *build_forest_arguments(MULTICLASS_FOREST_SETTINGS),
)
def train_from_samples(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save a six-activity classifier from annotated recordings."""
    samples = read_with_table_schema(spark, args.samples, "sensor_samples")
    spans = read_with_table_schema(spark, args.spans, "activity_spans")
    report = training.train_from_samples(
        samples, spans, args.model, args.overwrite, parse_forest_settings(args)
    )
    print(f"Holdout accuracy: {report.quality}")


@commands.taking(
    MODEL_ARG,
    Argument(
        "table", "CSV files with the model's features, or a path that ends in .parquet"
    ),
    FOLDER_ARG,
    ON_INVALID_ARG,
)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Score a stored table with a saved model."""
    df = (
        spark.read.parquet(args.table)
        if is_parquet(args.table)
        else read_csv(spark, args.table, types={})
    )
    scoring.score_table(df, args.model, args.folder, args.on_invalid).groupBy(
        "prediction"
    ).count().show()


@commands.taking(MODEL_ARG, SAMPLES_ARG, FOLDER_ARG)
def classify_recordings(spark: SparkSession, args: Namespace) -> None:
    """Tell the activity in every frame of raw recordings, with a model that train-from-samples saved."""
    samples = read_with_table_schema(spark, args.samples, "sensor_samples")
    compute_activity_durations(
        scoring.classify_recordings(samples, args.model, args.folder)
    ).show()


@commands.taking(
    MODEL_ARG,
    Argument("table", "labelled CSV files with the model's features"),
    LABEL_ARG,
)
def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a saved model on a labelled table."""
    training.evaluate_saved_model(spark, args.model, args.table, args.label).show(
        truncate=False
    )


@commands.taking(
    MODEL_ARG,
    REGISTRY_ARG,
    Argument("name", "the name that its predictions will carry"),
    Argument(
        "--valid-from",
        "ISO instant of broker time, in UTC unless it has an offset",
        type=instant,
    ),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a saved narrow model to a model registry for serving."""
    nodes = export_nodes(spark, args.model, args.name, NARROW_FEATURES)
    ModelRegistry(spark, args.registry).publish(nodes, args.name, args.valid_from)


@commands.taking(
    UPLOADS_ARG, FOLDER_ARG, Argument("--names", "the name list, if the files are wide")
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load uploaded CSV files into a typed table and quarantine invalid rows."""
    uploads = read_with_table_schema(spark, args.uploads, "accel_uploads")
    if args.names:
        load_result = ingest.load_wide_uploads(
            uploads, read_wide_schema(spark, args.names), args.folder
        )
    else:
        load_result = ingest.load_narrow_uploads(uploads, args.folder)
    load_result.lines.groupBy("status").count().show()


@commands.taking(
    UPLOADS_ARG,
    Argument("table", "the versioned table of labelled windows"),
    Argument(
        "--start-from", "Parquet files like accel_windows to store as the table first"
    ),
    Argument(
        "--compact",
        "afterwards rewrite the table with all merges applied",
        action="store_true",
    ),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and corrected windows from uploaded CSV files into the labelled table."""
    history = ingest.HistoryTable(spark, args.table)
    if args.start_from:
        history.store(read_with_table_schema(spark, args.start_from, "accel_windows"))
    history.merge(
        read_with_table_schema(spark, args.uploads, "accel_uploads")
    ).lines.groupBy("status").count().show()
    history.read().groupBy("outcome").count().show()
    if args.compact:
        history.compact()


@commands.taking(
    Argument("table", "the versioned table of labelled windows"), FOLDER_ARG
)
def export_history(spark: SparkSession, args: Namespace) -> None:
    """Write the labelled table, with all merges applied, as CSV files that train-binary can read."""
    write_csv(
        ingest.HistoryTable(spark, args.table).read().drop("outcome"), args.folder
    )


@commands.taking(SAMPLES_ARG, SPANS_ARG, FOLDER_ARG)
def export_windows(spark: SparkSession, args: Namespace) -> None:
    """Cut annotated recordings into CSV files that train-binary can read."""
    samples = read_with_table_schema(spark, args.samples, "sensor_samples")
    spans = read_with_table_schema(spark, args.spans, "activity_spans")
    print(f"Windows: {ingest.export_windows(samples, spans, args.folder).count()}")


@commands.taking(
    SAMPLES_ARG,
    NAMES_ARG,
    FOLDER_ARG,
    Argument("--ranges", "scale by the ranges folder of an earlier export"),
)
def export_wide(spark: SparkSession, args: Namespace) -> None:
    """Compute the 561 wide features for each frame of the recordings."""
    samples = read_with_table_schema(spark, args.samples, "sensor_samples")
    schema = read_wide_schema(spark, args.names)
    ranges = spark.read.parquet(args.ranges) if args.ranges else None
    print(
        f"Frames: {ingest.export_wide_rows(samples, schema, args.folder, ranges).count()}"
    )


@commands.taking(
    DEPLOYED_FOREST_ARG,
    DATA_ARG,
    Argument("table", "the table of daily predictions"),
    Argument(
        "--days",
        "score only these days again",
        nargs=2,
        metavar=("FIRST", "LAST"),
        type=date.fromisoformat,
    ),
)
def score_history(spark: SparkSession, args: Namespace) -> None:
    """Score the stored windows into a daily predictions table, or backfill a date range."""
    table = scoring.DailyPredictions(spark, args.table)
    readings = load_narrow_readings(spark, args.data, spread=True)
    forest = load_deployed_forest(spark, args.data, args.forest)
    if args.days:
        table.backfill(readings, forest, *args.days)
    else:
        table.score(readings, forest)
    table.read().groupBy("model_name").count().show()


@commands.taking(
    Argument(
        "plan", "one of: %(choices)s", choices=sorted(discover_plans()), metavar="plan"
    ),
    DATA_ARG,
    RESULT_OUTPUT_ARG,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on a directory of tables."""
    write_or_show(discover_plans()[args.plan](spark, args.data), args.output)
