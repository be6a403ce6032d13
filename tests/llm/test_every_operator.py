"""Tests shared by all operators: empty input, edge-case rows, column name collisions and task retries."""

import pytest
from pyspark.sql import functions as F

from motionsift.llm.decontamination import find_contamination
from motionsift.llm.exact_dedup import exact_duplicates
from motionsift.llm.jaccard import JaccardJoin
from motionsift.llm.language_id import fit_language_id_model
from motionsift.llm.lm_scoring import score_texts
from motionsift.llm.quality import fit_quality_model
from motionsift.llm.queries import build_codec
from motionsift.llm.substring_dedup import remove_repeated_passages
from motionsift.llm.surrogates import replace_personal_data
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    inject_task_failures,
)

# The email address is fictitious.
ROWS = [*EDGE_CASE_ROWS[:6], *EDGE_CASE_ROWS[8:], (20, "write to jo@example.org")]


def quality(docs):
    return fit_quality_model(
        docs, create_df(docs.sparkSession, "doc_id long, quality int", [(4, 0), (9, 1)])
    ).score(docs)


def language(docs):
    model = fit_language_id_model(
        docs.withColumn("lang", F.expr("if(doc_id > 5, 'aa', 'bb')")), n_steps=3
    )
    return (
        model.predict(docs)
        .drop("probabilities")
        .withColumn("score", F.round("score", 4))
    )


def contamination(docs):
    return find_contamination(
        docs,
        create_df(
            docs.sparkSession, "item_id long, text string", [(1, prose("twice", 20))]
        ),
    )


OPERATORS = {
    "quality": quality,
    "language": language,
    "contamination": contamination,
    "scoring": score_texts,
    "surrogates": lambda docs: replace_personal_data(docs, b"test key"),
    "jaccard": lambda docs: JaccardJoin(docs).components(),
    "exact": exact_duplicates,
    "passages": remove_repeated_passages,
    "bpe": lambda docs: build_codec(docs).encode(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_conflicting_columns_task_retries_and_empty_input(spark, name):
    baseline_df = OPERATORS[name](create_documents(spark, ROWS, 1))
    expected = collect_rows(baseline_df)
    assert len(expected) == len(ROWS)
    assert_rows_equal(
        OPERATORS[name](
            with_conflicting_columns(
                inject_task_failures(create_documents(spark, ROWS))
            )
        ),
        expected,
    )
    empty_df = OPERATORS[name](create_documents(spark, []))
    assert (empty_df.collect(), empty_df.dtypes) == ([], baseline_df.dtypes)
