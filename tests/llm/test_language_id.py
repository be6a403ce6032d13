import random

import numpy as np
import pytest

from motionsift.llm import queries
from motionsift.llm.gru import PADDING, BidirectionalGRU
from motionsift.llm.language_id import fit_language_id_model
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, assign_fold
from tests.support import create_df, read_table_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_synthetic_text(language, seed, n_words):
    """Generate text in one of two synthetic languages that differ only in character order."""
    text = " ".join(
        random.Random(seed).choices(["abc", "bcd", "abcd", "cda"], k=n_words)
    )
    return text if language == "up" else text[::-1]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_synthetic_text(language, i, 40), language)
        for i, language in enumerate(["up", "up", "up", "down"] * 30)
    ]
    rows += [(None, None, "unwritten"), (1, "123", "letterless"), (2, "abc", None)]
    return fit_language_id_model(
        create_df(spark, LABELLED_SCHEMA, rows), max_examples=40, n_steps=120
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(3)
    network = BidirectionalGRU(3, 4, rng, np.float64)
    segments = rng.integers(5, size=(7, 6))
    labels = np.arange(6) % 3
    segments[4:, :2] = PADDING

    def compute_loss():
        return -np.log(
            network.probabilities(segments)[labels, :, np.arange(6)][
                segments.T != PADDING
            ]
        ).mean()

    for param, gradient in zip(network.parameters, network.gradients(segments, labels)):
        step = 1e-7 * rng.normal(size=param.shape)
        initial_loss = compute_loss()
        param += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        )
        param -= step


def test_gru_ignores_padding_and_uses_bidirectional_context():
    network = BidirectionalGRU(2, 4, np.random.default_rng(4))

    def predict_middle(*symbols):
        return network.probabilities(np.array(symbols)[:, None])[0, 1, 0]

    assert predict_middle(1, 2, 3, PADDING, PADDING) == pytest.approx(
        predict_middle(1, 2, 3)
    )
    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)


def test_labels_and_pools_every_byte_of_long_text(spark, model):
    prefix = generate_synthetic_text("up", 0, 30_000)
    text = f"{prefix} {generate_synthetic_text('down', 1, 90_000)}"
    docs = create_documents(spark, [(1, text), (2, None), (3, "")])
    [row] = model.predict(docs).where("doc_id = 1").collect()
    assert row.lang_pred == "down"
    assert row.probabilities == pytest.approx({"down": 0.75, "up": 0.25}, abs=0.03)
    spans = model.label_spans(docs).orderBy("start").collect()
    assert [span.start for span in spans] + [len(text)] == [0] + [
        span.end for span in spans
    ]
    correct_bytes = sum(
        end - start
        for _, start, end, lang in spans
        if (lang == "up") == (start + end < 2 * len(prefix))
    )
    assert correct_bytes > 0.98 * len(text)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = model.predict(
        create_documents(spark, [*EDGE_CASE_ROWS, (20, "12 + ½ = ?"), (21, "漢")])
    ).collect()
    assert model.languages == ("down", "up")
    assert sorted(
        (str(row.doc_id), row.score) for row in rows if row.lang_pred == "und"
    ) == [(doc_id, 0) for doc_id in ("1", "2", "20", "3", "None")]
    assert all(0.5 <= row.score <= 1 for row in rows if row.lang_pred != "und")


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([(1, "text", "en")], ("en", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, answer):
    model = fit_language_id_model(create_df(spark, LABELLED_SCHEMA, rows))
    assert model.predict(create_documents(spark, [(1, "word")])).select(
        "lang_pred", "score"
    ).collect() == [answer]


def test_identifies_language_of_held_out_documents(spark, large_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(large_dir, "documents")
        if assign_fold(row["doc_id"], 5) == 0
    }
    predictions = dict(
        queries.languages(spark, large_dir)
        .where("held_out")
        .select("doc_id", "lang_pred")
        .collect()
    )
    assert predictions.keys() == labels.keys()
    for language in set(labels.values()):
        assert (
            np.mean(
                [
                    predictions[doc_id] == language
                    for doc_id in labels
                    if labels[doc_id] == language
                ]
            )
            > 0.96
        )
