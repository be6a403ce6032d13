import numpy as np
import pytest

from motionsift.llm import queries
from motionsift.llm.quality import MLP, fit_quality_model, fit_temperature
from motionsift.llm.word_vectors import compute_context_vectors
from tests.brute_force import roc_area
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, prose, assign_fold
from tests.support import create_df, read_table_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_context_vectors_are_additive_regardless_of_partitioning(spark):
    corpus_vectors = compute_context_vectors(create_documents(spark, EDGE_CASE_ROWS, 5))
    subset_vectors = [
        compute_context_vectors(create_documents(spark, rows, 1))
        for rows in (EDGE_CASE_ROWS[:7], EDGE_CASE_ROWS[7:])
    ]
    assert all(vectors.any() for vectors in subset_vectors)
    assert np.array_equal(corpus_vectors, sum(subset_vectors))


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(600, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    assert (
        np.mean(
            (MLP(features[:400], labels[:400], seed=0).logits(features[400:]) > 0)
            == labels[400:]
        )
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_held_out_scores_meet_metric_thresholds(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(large_dir, "labels")
    }
    rows = queries.quality_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    scores, y_true = np.array([(row.score, labels[row.doc_id]) for row in eval_rows]).T
    assert roc_area(zip(scores, y_true)) > 0.98
    assert np.mean(scores[y_true == 1] >= 0.3) > 0.99
    assert np.mean(scores[y_true == 0] < 0.3) > 0.9
    assert np.mean((scores - y_true) ** 2) < 0.02


def test_trains_on_bounded_sample_and_scores_full_text(spark):
    def generate_spam(seed, n_words):
        return prose(seed, n_words).replace(" ", "$$$ ")

    rows = [(100 + i, (generate_spam, prose)[i % 2](i, 80)) for i in range(300)]
    labels = [(100 + i, i % 2) for i in range(300)] + [
        (None, 1),
        (1, None),
        (100, 1),
        (9, 1),
        (5000, 0),
    ]
    model = fit_quality_model(
        create_documents(spark, rows + EDGE_CASE_ROWS),
        create_df(spark, LABEL_SCHEMA, labels),
        max_examples=100,
    )
    assert 70 < model.n_examples <= 100
    eval_rows = [
        (1, None),
        (2, ""),
        (3, prose(0, 50_000)),
        (4, f"{prose(0, 50_000)} {generate_spam(1, 400_000)}"),
    ]
    scores = dict(
        model.score(create_documents(spark, eval_rows))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] == pytest.approx(scores[2]) and 0 <= scores[1] <= 1
    assert scores[4] < 0.3 < scores[3]


@pytest.mark.parametrize(
    ("labels", "share"), [([], 1 / 2), ([(4, 1), (5, 1), (9, 1), (9, 1)], 4 / 5)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs = create_documents(spark, EDGE_CASE_ROWS)
    scores = [
        row.score
        for row in fit_quality_model(docs, create_df(spark, LABEL_SCHEMA, labels))
        .score(docs)
        .collect()
    ]
    assert scores == pytest.approx([share] * len(EDGE_CASE_ROWS))
