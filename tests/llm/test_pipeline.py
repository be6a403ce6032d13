"""Pipeline tests on a synthetic corpus with low-quality documents, duplicates and benchmark contamination."""

import pytest

import corpus_pipeline
from motionsift.llm.queries import build_codec
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df

QUESTION = prose("question", 30)
CLEAN_ROWS = [(100 + i, prose(i, 120)) for i in range(60)]
LOW_QUALITY_ROWS = [
    (200 + i, prose(f"junk {i}", 120).upper().replace(" ", "!! ")) for i in range(60)
]
COPY = (300, CLEAN_ROWS[0][1])
NEAR_COPY = (301, apply_random_edits(CLEAN_ROWS[1][1], 0, 2))
LEAK = (302, f"{prose('leak', 300)} {QUESTION}")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("planted")
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in CLEAN_ROWS[:40] + LOW_QUALITY_ROWS[:40]
    ]
    tables = {
        "documents": create_documents(
            spark, [*CLEAN_ROWS, *LOW_QUALITY_ROWS, COPY, NEAR_COPY, LEAK]
        ),
        "labels": create_df(spark, "doc_id long, quality int", labels),
        "benchmark": create_df(spark, "item_id long, text string", [(1, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_only_clean_documents_are_encoded(spark, folder):
    encoded = corpus_pipeline.run(spark, folder)
    assert sorted(
        build_codec(create_documents(spark, [])).decode(encoded).collect()
    ) == [*CLEAN_ROWS[1:], COPY]


@pytest.mark.parametrize(
    ("stage_no", "gone"),
    list(enumerate([LOW_QUALITY_ROWS[50], CLEAN_ROWS[0], NEAR_COPY, LEAK])),
)
def test_filter_stage_drops_expected_rows_and_preserves_the_rest(
    spark, folder, stage_no, gone
):
    stage = corpus_pipeline.STAGES[stage_no][1]
    input_rows = {
        *CLEAN_ROWS,
        *LOW_QUALITY_ROWS[:40],
        LOW_QUALITY_ROWS[50],
        COPY,
        NEAR_COPY,
        LEAK,
    }
    docs = with_conflicting_columns(
        create_documents(spark, [*input_rows, *EDGE_CASE_ROWS])
    )
    result = stage(spark, docs, folder)
    output_rows = set(result.collect())
    assert result.dtypes == docs.dtypes and output_rows <= set(docs.collect())
    also_dropped = [{*LOW_QUALITY_ROWS[:40]}, set(), {COPY}, set()][stage_no]
    assert input_rows - {row[:2] for row in output_rows} == {gone, *also_dropped}


def test_all_stages_handle_empty_input(spark, folder):
    docs = create_documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert (docs.columns, docs.collect()) == (["doc_id", "n_tokens", "ids"], [])
