"""Check that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from motionsift.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows


@pytest.fixture(scope="module")
def corpus_dir(data_dir, tmp_path_factory):
    """Write the stored documents plus edge-case texts to a temporary directory and return its path."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = [
        {"doc_id": -i, "text": text}
        for i, (_, text) in enumerate(EDGE_CASE_ROWS, 1)
        if len(text or "") < 100_000
    ]
    pq.write_table(
        pa.Table.from_pylist(read_table_rows(data_dir, "documents") + edge_cases),
        output_dir / "documents.parquet",
    )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.exact_copies, queries.EXACT_COPIES_SQL, id="exact copies"),
        pytest.param(
            queries.jaccard_components,
            queries.JACCARD_COMPONENTS_SQL,
            id="Jaccard components",
        ),
        pytest.param(
            queries.repeated_passages,
            queries.REPEATED_PASSAGES_SQL,
            id="repeated passages",
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table().to_pylist()
    result = query(spark, corpus_dir)
    assert_rows_equal(result, expected)
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)
