"""Command registration and arguments shared by the batch and streaming commands."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from motionsift.operators.classifiers import ForestSettings

CommandHandler = Callable[[SparkSession, Namespace], None]


class Argument:
    def __init__(self, name: str, help_text: str, **options: object) -> None:
        self.name = name
        self.options = {"help": help_text, **options}


class Command(NamedTuple):
    name: str
    summary: str
    arguments: tuple[Argument, ...]
    run: CommandHandler


class CommandRegistry(list[Command]):
    def taking(
        self, *arguments: Argument
    ) -> Callable[[CommandHandler], CommandHandler]:
        """Register the decorated function as a command named after it, with its docstring as the help text."""

        def register(handler: CommandHandler) -> CommandHandler:
            self.append(
                Command(
                    handler.__name__.replace("_", "-"),
                    handler.__doc__,
                    arguments,
                    handler,
                )
            )
            return handler

        return register


DATA_ARG = Argument("data", "folder of <table>.parquet files")
DEPLOYED_FOREST_ARG = Argument("forest", "name of a deployed narrow forest")
HISTORY_ARG = Argument("history", "CSV files with ax1 to ax12 and activity")
MODEL_ARG = Argument("model", "the model folder")
NAMES_ARG = Argument(
    "names",
    "the wide name list: a text file with one name on each line, or a .parquet table",
)
ON_INVALID_ARG = Argument(
    "--on-invalid",
    "what an unscorable reading does",
    choices=("skip", "error"),
    default="skip",
)
REGISTRY_ARG = Argument("registry", "the folder of published forests")
RESULT_OUTPUT_ARG = Argument(
    "--output", "write the result to this new Parquet folder instead of printing it"
)


def build_forest_arguments(defaults: ForestSettings) -> tuple[Argument, ...]:
    return (
        Argument(
            "--trees",
            "number of trees; %(default)s by default",
            type=int,
            default=defaults.n_trees,
        ),
        Argument(
            "--depth",
            "greatest depth of a tree; %(default)s by default",
            type=int,
            default=defaults.max_depth,
        ),
        Argument(
            "--seed",
            "fixes the holdout and the forest; %(default)s by default",
            type=int,
            default=defaults.seed,
        ),
    )


def parse_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(args.trees, args.depth, seed=args.seed)


def write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=False)
