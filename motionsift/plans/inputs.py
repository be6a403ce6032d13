"""The inputs that many plans share."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from motionsift.operators.classifiers import NoTrainingRows
from motionsift.operators.features import assemble_features, filter_usable
from motionsift.operators.forests import Forest
from motionsift.schema import (
    NARROW_FEATURES,
    NARROW_LABELS,
    WIDE_FEATURES,
    WIDE_LABELS,
    WideSchema,
)
from motionsift.sources.tables import read_table, read_wide_schema, table_path

logger = logging.getLogger(__name__)

Plan = Callable[[SparkSession, str], DataFrame]

NARROW_MODEL = "narrow_v1"
NEWER_NARROW_MODEL = "narrow_v2"
WIDE_MODEL = "wide_v1"


def load_narrow_readings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return assemble_features(
        read_table(spark, data_dir, "accel_windows", spread), NARROW_FEATURES
    )


def load_usable_narrow(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return filter_usable(load_narrow_readings(spark, data_dir, spread), NARROW_LABELS)


def load_wide_readings(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    return assemble_features(read_table(spark, data_dir, table, spread), WIDE_FEATURES)


def load_usable_wide(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    readings = load_wide_readings(spark, data_dir, table, spread)
    return filter_usable(readings.select("row_id", "activity", "features"), WIDE_LABELS)


def wide_schema(spark: SparkSession, data_dir: str) -> WideSchema:
    return read_wide_schema(spark, table_path(data_dir, "wide_fields"))


def load_deployed_forest(
    spark: SparkSession, data_dir: str, name: str = NARROW_MODEL
) -> Forest:
    return Forest.from_nodes(read_table(spark, data_dir, "forest_nodes"), name)


def requires_training_rows(**columns: str) -> Callable[[Plan], Plan]:
    """Give a plan's result these columns, and no rows but a warning if there is nothing to learn from."""

    def decorate(plan: Plan) -> Plan:
        @wraps(plan)
        def run(
            spark: SparkSession, data_dir: str, *args: object, **options: object
        ) -> DataFrame:
            try:
                return plan(spark, data_dir, *args, **options).select(*columns)
            except NoTrainingRows as reason:
                logger.warning("%s has no result: %s", plan.__name__, reason)
                nulls = [
                    f"cast(NULL AS {kind}) AS {name}" for name, kind in columns.items()
                ]
                return spark.range(0).selectExpr(*nulls)

        return run

    return decorate
