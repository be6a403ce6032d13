"""Command-line entry point: ``python -m motionsift <command>``."""

from __future__ import annotations

import logging
import signal
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from motionsift.cli import batch, streams
from motionsift.session import ROCKSDB_STATE_STORE_CONF, build_session


def setting(pair: str) -> tuple[str, str]:
    key, value = pair.split("=", 1)
    return key, value


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = ArgumentParser(
        prog="motionsift", description="Classify activity from motion sensors."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=setting,
        metavar="KEY=VALUE",
        help="a Spark setting; may repeat",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in (*batch.commands, *streams.commands):
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(run=command.run)
        for argument in command.arguments:
            subparser.add_argument(argument.name, **argument.options)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("motionsift").setLevel(logging.INFO)
    if spark is None:
        spark = build_session(settings=ROCKSDB_STATE_STORE_CONF | dict(args.conf))
        # PySpark's SIGINT handler calls into the JVM, which fails while another call is blocked on a streaming query.
        signal.signal(signal.SIGINT, signal.SIG_DFL)
    try:
        args.run(spark, args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"motionsift: {error}", file=sys.stderr)
        return 1
    return 0
