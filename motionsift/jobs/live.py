"""Streaming jobs that classify or decode messages from a topic into a table.

Each returns a running job. ``every`` sets the trigger interval for a job that runs until stopped; without it,
the job stops once it has caught up. Restarting with the same ``output_dir`` resumes from the checkpoint.
Jobs with console output print ``n_printed`` rows per micro-batch, or all rows if it is ``None``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from motionsift.jobs.training import (
    TrainingReport,
    fit_and_evaluate_binary,
    read_history_csv,
    show_holdout,
)
from motionsift.operators.classifiers import (
    BINARY_FOREST_SETTINGS,
    Classifier,
    ForestSettings,
)
from motionsift.operators.columns import with_literal_column
from motionsift.operators.decode import decode_json, decode_narrow, decode_wide
from motionsift.operators.features import (
    OnInvalid,
    filter_scorable,
    skip_count_aggregates,
)
from motionsift.operators.forests import Forest
from motionsift.schema import NARROW_FEATURES, WideSchema
from motionsift.sources.model_store import load_model
from motionsift.streaming.rollout import ModelRegistry, ServedPredictions
from motionsift.streaming.scoring import PredictionTable
from motionsift.streaming.sinks import PRINTED_ROWS, AppendTable, FileSink, RunningJob

PRINTED_COLUMNS = ("activity", "probability", "prediction")


def _decode_narrow_readings(messages: DataFrame) -> DataFrame:
    return decode_narrow(messages).drop("payload", "is_object")


def _score_and_print(
    readings: DataFrame,
    model: Classifier,
    output_dir: str,
    on_invalid: OnInvalid,
    every: str | None,
    n_printed: int | None,
) -> RunningJob:
    table = PredictionTable(
        readings.sparkSession,
        output_dir,
        model.score,
        on_invalid,
        PRINTED_COLUMNS,
        n_printed,
    )
    return table.start(readings, every=every)


def score_narrow_stream(
    messages: DataFrame,
    model_path: str,
    output_dir: str,
    on_invalid: OnInvalid = "skip",
    every: str | None = None,
    n_printed: int | None = PRINTED_ROWS,
) -> RunningJob:
    """Score and print narrow messages with a saved model. Fails before reading any if the model is missing."""
    model = load_model(messages.sparkSession, model_path)
    readings = model.inputs_of(_decode_narrow_readings(messages), NARROW_FEATURES)
    return _score_and_print(readings, model, output_dir, on_invalid, every, n_printed)


def score_wide_stream(
    messages: DataFrame,
    schema: WideSchema,
    model_path: str,
    output_dir: str,
    on_invalid: OnInvalid = "skip",
    every: str | None = None,
    n_printed: int | None = PRINTED_ROWS,
) -> RunningJob:
    """Score and print wide messages with a saved model, which may use any subset of the schema's features."""
    model = load_model(messages.sparkSession, model_path)
    readings = model.inputs_of(
        decode_wide(messages, schema).drop("payload"), schema.features
    )
    return _score_and_print(readings, model, output_dir, on_invalid, every, n_printed)


def train_then_score_stream(
    csv_path: str,
    messages: DataFrame,
    output_dir: str,
    on_invalid: OnInvalid = "skip",
    every: str | None = None,
    settings: ForestSettings = BINARY_FOREST_SETTINGS,
    n_printed: int | None = PRINTED_ROWS,
) -> tuple[TrainingReport, RunningJob]:
    """Fit and evaluate the binary (moving/still) forest on a history CSV, then score and print narrow messages."""
    history = read_history_csv(messages.sparkSession, csv_path)
    with_literal_column(history.rows, "n_rows", history.count.n_rows, "bigint").show(
        3, truncate=False
    )
    report = fit_and_evaluate_binary(history, settings)
    show_holdout(report, 3)
    return report, _score_and_print(
        _decode_narrow_readings(messages),
        report.model,
        output_dir,
        on_invalid,
        every,
        n_printed,
    )


def score_deployed_stream(
    messages: DataFrame,
    forest: Forest,
    output_dir: str,
    run_no: int = 1,
    on_invalid: OnInvalid = "skip",
    every: str | None = None,
) -> RunningJob:
    """Score narrow messages with a deployed forest in a single stage from source to file sink.

    Rows are tagged with ``run_no`` to identify which run wrote them after a restart. Each micro-batch's
    progress report includes skipped message counts in the observed metrics named ``readings``.
    """
    readings = _decode_narrow_readings(messages).observe(
        "readings", *skip_count_aggregates()
    )
    predictions = forest.score(filter_scorable(readings, on_invalid)).drop("raw_score")
    tagged_predictions = with_literal_column(predictions, "run_no", run_no, "int")
    return FileSink(messages.sparkSession, output_dir).start(
        tagged_predictions, every=every
    )


def serve_stream(
    messages: DataFrame,
    registry: ModelRegistry,
    output_dir: str,
    on_invalid: OnInvalid = "skip",
    every: str | None = None,
) -> RunningJob:
    """Score narrow messages with the forest selected by the model registry. Fails fast if the registry is empty."""
    registry.releases()
    table = ServedPredictions(messages.sparkSession, output_dir, registry, on_invalid)
    return table.start(_decode_narrow_readings(messages), every=every)


def ingest_wide_stream(
    messages: DataFrame,
    schema: WideSchema,
    output_dir: str,
    every: str | None = None,
    n_printed: int | None = PRINTED_ROWS,
) -> RunningJob:
    """Decode wide messages into a table with one typed column per schema field, and print each micro-batch."""
    decoded = decode_json(messages, schema.payload_types()).drop("payload")
    return AppendTable(
        messages.sparkSession, output_dir, decoded.columns, n_printed
    ).start(decoded, every=every)
