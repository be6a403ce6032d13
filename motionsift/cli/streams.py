"""CLI commands for streaming jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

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
from motionsift.jobs import live
from motionsift.jobs.training import read_history_csv
from motionsift.operators.classifiers import BINARY_FOREST_SETTINGS
from motionsift.operators.decode import decode_json
from motionsift.operators.forests import Forest
from motionsift.plans import inputs
from motionsift.schema import NARROW_PAYLOAD_SCHEMA, SAMPLE_SCHEMA
from motionsift.sources.storage import new_temp_path
from motionsift.sources.tables import read_wide_schema
from motionsift.sources.topics import open_topic, read_parquet_stream
from motionsift.streaming import monitors, routing, timelines
from motionsift.streaming.drift import FeatureDrift
from motionsift.streaming.retraining import MAX_EXAMPLES, REFIT_AFTER, RetrainingScorer
from motionsift.streaming.rollout import ModelRegistry
from motionsift.streaming.sample_windows import WindowPredictions
from motionsift.streaming.sinks import (
    PRINTED_ROWS,
    IMMEDIATE_TRIGGER_INTERVAL,
    KeyedTable,
    Sink,
    open_output,
    write_console,
)

commands = CommandRegistry()

_FOREST_TABLE_SINKS = {
    "activity-per-minute": monitors.ActivityPerMinute,
    "current-activity": monitors.CurrentActivity,
    "smoothed-predictions": timelines.SmoothedPredictions,
    "activity-bouts": timelines.ActivityBouts,
    "window-predictions": WindowPredictions,
}
_OTHER_TABLES = (
    "sliding-accuracy",
    "delays",
    "drift",
    "field-audit",
    "agreement",
    "quarantine",
    "archive",
)
_TABLES = (*_FOREST_TABLE_SINKS, *_OTHER_TABLES)


def number_or_all(given: str) -> int | None:
    return None if given == "all" else int(given)


PRINT_ROWS_ARG = Argument(
    "--print-rows",
    "rows printed of each batch, or 'all'",
    type=number_or_all,
    default=PRINTED_ROWS,
)
SOURCE_ARGS = (
    Argument(
        "source", "kafka://host:port/topic, or a Parquet file or folder of messages"
    ),
    Argument(
        "--once", "stop when caught up instead of waiting for more", action="store_true"
    ),
    Argument(
        "--every",
        "time between batches, such as '1 minute', for fewer and larger files",
        default=IMMEDIATE_TRIGGER_INTERVAL,
    ),
    Argument(
        "--batch-size", "most records (Kafka) or files (Parquet) in a batch", type=int
    ),
)
OUTPUT_ARG = Argument(
    "--output", "folder for results and progress; give it again to resume"
)
TABLE_ARGS = (
    Argument("folder", "folder of the table and its progress"),
    Argument(
        "--data", "folder with forest_nodes, wide_fields and accel_windows", default="."
    ),
    Argument(
        "--forest", "name of the deployed narrow forest", default=inputs.NARROW_MODEL
    ),
    Argument(
        "--wide-forest", "name of the deployed wide forest", default=inputs.WIDE_MODEL
    ),
    Argument(
        "--watermark",
        "how far out of arrival order the source can be, such as '1 hour'",
    ),
)


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args.source, args.batch_size)


def _get_trigger_interval(args: Namespace) -> str | None:
    return None if args.once else args.every


def _resolve_output_dir(spark: SparkSession, args: Namespace) -> str:
    return args.output or new_temp_path(spark, args.command)


@commands.taking(
    HISTORY_ARG,
    *SOURCE_ARGS,
    OUTPUT_ARG,
    ON_INVALID_ARG,
    PRINT_ROWS_ARG,
    *build_forest_arguments(BINARY_FOREST_SETTINGS),
)
def train_and_score(spark: SparkSession, args: Namespace) -> None:
    """Train the binary (moving or still) classifier, then classify a narrow topic."""
    messages = _read_messages(spark, args)
    output_dir = _resolve_output_dir(spark, args)
    settings = parse_forest_settings(args)
    _, job = live.train_then_score_stream(
        args.history,
        messages,
        output_dir,
        args.on_invalid,
        _get_trigger_interval(args),
        settings,
        args.print_rows,
    )
    job.wait()


@commands.taking(MODEL_ARG, *SOURCE_ARGS, OUTPUT_ARG, ON_INVALID_ARG, PRINT_ROWS_ARG)
def score(spark: SparkSession, args: Namespace) -> None:
    """Classify a narrow topic with a saved model."""
    messages = _read_messages(spark, args)
    output_dir = _resolve_output_dir(spark, args)
    live.score_narrow_stream(
        messages,
        args.model,
        output_dir,
        args.on_invalid,
        _get_trigger_interval(args),
        args.print_rows,
    ).wait()


@commands.taking(
    MODEL_ARG, NAMES_ARG, *SOURCE_ARGS, OUTPUT_ARG, ON_INVALID_ARG, PRINT_ROWS_ARG
)
def score_wide(spark: SparkSession, args: Namespace) -> None:
    """Classify a wide topic with a saved model."""
    messages = _read_messages(spark, args)
    schema = read_wide_schema(spark, args.names)
    output_dir = _resolve_output_dir(spark, args)
    live.score_wide_stream(
        messages,
        schema,
        args.model,
        output_dir,
        args.on_invalid,
        _get_trigger_interval(args),
        args.print_rows,
    ).wait()


@commands.taking(NAMES_ARG, *SOURCE_ARGS, OUTPUT_ARG, PRINT_ROWS_ARG)
def ingest_wide(spark: SparkSession, args: Namespace) -> None:
    """Decode a wide topic into typed columns."""
    messages = _read_messages(spark, args)
    schema = read_wide_schema(spark, args.names)
    live.ingest_wide_stream(
        messages,
        schema,
        _resolve_output_dir(spark, args),
        _get_trigger_interval(args),
        args.print_rows,
    ).wait()


@commands.taking(
    *SOURCE_ARGS,
    PRINT_ROWS_ARG,
    Argument("--names", "the name list, if the topic is wide"),
)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Print a topic's decoded messages without storing them."""
    field_types = (
        read_wide_schema(spark, args.names).payload_types()
        if args.names
        else NARROW_PAYLOAD_SCHEMA
    )
    decoded = decode_json(_read_messages(spark, args), field_types).drop("payload")
    write_console(
        decoded, _get_trigger_interval(args), args.print_rows
    ).awaitTermination()


@commands.taking(
    DEPLOYED_FOREST_ARG,
    DATA_ARG,
    *SOURCE_ARGS,
    OUTPUT_ARG,
    ON_INVALID_ARG,
    Argument("--run-no", "stamped on the rows", type=int, default=1),
)
def score_deployed(spark: SparkSession, args: Namespace) -> None:
    """Classify a narrow topic with a forest from the forest_nodes table."""
    messages = _read_messages(spark, args)
    forest = inputs.load_deployed_forest(spark, args.data, args.forest)
    output_dir = _resolve_output_dir(spark, args)
    live.score_deployed_stream(
        messages,
        forest,
        output_dir,
        args.run_no,
        args.on_invalid,
        _get_trigger_interval(args),
    ).wait()


@commands.taking(REGISTRY_ARG, *SOURCE_ARGS, OUTPUT_ARG, ON_INVALID_ARG)
def serve(spark: SparkSession, args: Namespace) -> None:
    """Classify a narrow topic with forests from a model registry, loading new ones as they are published."""
    messages = _read_messages(spark, args)
    registry = ModelRegistry(spark, args.registry)
    output_dir = _resolve_output_dir(spark, args)
    live.serve_stream(
        messages,
        registry,
        output_dir,
        args.on_invalid,
        every=_get_trigger_interval(args),
    ).wait()


@commands.taking(
    HISTORY_ARG,
    *SOURCE_ARGS,
    OUTPUT_ARG,
    Argument("--refit-after", "new labels between fits", type=int, default=REFIT_AFTER),
    Argument(
        "--min-gain",
        "ROC area by which a challenger must beat the champion",
        type=float,
        default=0.0,
    ),
    Argument(
        "--max-examples",
        "about how many labelled rows a fit takes at most",
        type=int,
        default=MAX_EXAMPLES,
    ),
    *build_forest_arguments(BINARY_FOREST_SETTINGS),
)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Classify a narrow topic while retraining on its labels, promoting challengers that outperform the champion."""
    history = read_history_csv(spark, args.history).rows
    output_dir = _resolve_output_dir(spark, args)
    options = (
        args.refit_after,
        args.min_gain,
        parse_forest_settings(args),
        args.max_examples,
    )
    with RetrainingScorer(spark, output_dir, history, *options) as scorer:
        scorer.start(
            _read_messages(spark, args), every=_get_trigger_interval(args)
        ).wait()
        scorer.finish()


def _create_table_sink(spark: SparkSession, args: Namespace) -> Sink:
    def load_forest(name: str = args.forest) -> Forest:
        return inputs.load_deployed_forest(spark, args.data, name)

    match args.table:
        case "sliding-accuracy":
            return monitors.SlidingAccuracy(
                spark, args.folder, load_forest(), args.watermark
            )
        case "delays":
            return monitors.DelayPercentiles(spark, args.folder, args.watermark)
        case "drift":
            return FeatureDrift(
                spark,
                args.folder,
                inputs.load_narrow_readings(spark, args.data),
                args.watermark,
            )
        case "field-audit":
            return monitors.FieldAudit(
                spark, args.folder, inputs.wide_schema(spark, args.data).names
            )
        case "agreement":
            schema = inputs.wide_schema(spark, args.data)
            return timelines.ClassifierAgreement(
                spark, args.folder, load_forest(), load_forest(args.wide_forest), schema
            )
        case "quarantine":
            return routing.Quarantine(spark, args.folder)
        case "archive":
            return routing.Archive(spark, args.folder)
        case "output":
            return open_output(spark, args.folder)
    return _FOREST_TABLE_SINKS[args.table](spark, args.folder, load_forest())


@commands.taking(
    Argument("table", "one of: %(choices)s", choices=_TABLES, metavar="table"),
    *TABLE_ARGS,
    *SOURCE_ARGS,
    Argument("--wide-source", "the wide topic, for the agreement table"),
)
def keep(spark: SparkSession, args: Namespace) -> None:
    """Keep a streaming table up to date. For window-predictions, the source is Parquet files of raw samples."""
    if args.table == "window-predictions":
        sources = [
            read_parquet_stream(spark, args.source, SAMPLE_SCHEMA, args.batch_size)
        ]
    elif args.table == "agreement":
        if not args.wide_source:
            raise ValueError("the agreement table also needs --wide-source")
        sources = [
            _read_messages(spark, args),
            open_topic(spark, args.wide_source, args.batch_size),
        ]
    else:
        sources = [_read_messages(spark, args)]
    _create_table_sink(spark, args).start(
        *sources, every=_get_trigger_interval(args)
    ).wait()


@commands.taking(
    Argument(
        "table", "one of: %(choices)s", choices=(*_TABLES, "output"), metavar="table"
    ),
    *TABLE_ARGS,
    RESULT_OUTPUT_ARG,
    Argument(
        "--compact",
        "first merge the table's batches for later readers",
        action="store_true",
    ),
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show the current contents of a streaming table, or the output of any other streaming command."""
    table = _create_table_sink(spark, args)
    if args.compact and isinstance(table, KeyedTable):
        table.compact()
    write_or_show(table.read(), args.output)
