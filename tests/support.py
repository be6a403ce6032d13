"""Helpers for building inputs and comparing results."""

import math
import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motionsift.functions.sql import to_ddl
from motionsift.session import configured
from motionsift.sources.tables import TABLE_SCHEMAS

# Use shuffle joins, as on large tables, so that automatic broadcasts cannot hide a hot key.
SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def create_df(spark, schema, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. The schema is a DDL string or a mapping of column names to types."""
    struct_type = StructType.fromDDL(
        schema if isinstance(schema, str) else to_ddl(schema)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_field_names(data_dir: str) -> list[str]:
    return [
        row["field_name"]
        for row in sorted(
            read_table_rows(data_dir, "wide_fields"), key=lambda row: row["field_no"]
        )
    ]


def query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def read_valid_rows(data_dir: str, table: str, features, labels=None) -> list[dict]:
    return [
        row
        for row in read_table_rows(data_dir, table)
        if all(is_finite(row[name]) for name in features)
        and (labels is None or row["activity"] in labels)
    ]


def to_matrix(rows, columns) -> np.ndarray:
    return np.array([[row[name] for name in columns] for row in rows], float)


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(df: DataFrame, expected: list[dict]) -> None:
    """Assert that rows match in any order, with the same columns in the same order and a float tolerance of 1e-9."""
    exact_columns = [name for name, dtype in df.dtypes if "double" not in dtype]
    sort_columns = exact_columns + [
        name for name, dtype in df.dtypes if dtype == "double"
    ]

    def sort_key(row):
        return [(row[name] is None, row[name]) for name in sort_columns]

    actual = collect_rows(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row) and _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row}\n!=\n{expected_row}"


def generate_mutations(text: str, insertions: list[str], count: int) -> list[str]:
    """Generate variants of a text, each with up to three random insertions, deletions or replacements."""
    rng, mutations = random.Random(11), []
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(["", *insertions])
                + mutated[pos + rng.choice([0, 0, 1, 3]) :]
            )
        mutations.append(mutated)
    return mutations


def split_table_randomly(data_dir: str, table: str, n_parts: int) -> list[pa.Table]:
    """Split a table's rows randomly so that every part spans the full time range."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    shuffled_indices = random.Random(3).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [
        arrow_table.take(shuffled_indices[part::n_parts]) for part in range(n_parts)
    ]


def write_stream_input(table: pa.Table, input_dir: Path) -> None:
    """Atomically add a Parquet file to a streaming source directory, keeping it hidden until fully written."""
    input_dir.mkdir(exist_ok=True)
    name = f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(table, input_dir / f".{name}")
    (input_dir / f".{name}").rename(input_dir / name)


def delete_last_commit(stream_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last micro-batch was written."""
    commits_dir = stream_dir / "progress" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdecimal()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it emits half a batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("made-up loss of an executor")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def max_partition_rows(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute a DataFrame's plan and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    with configured(df.sparkSession, SHUFFLE_JOIN_CONF):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return sum_shuffle_bytes(plan)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
