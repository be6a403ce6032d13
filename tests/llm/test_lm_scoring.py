import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from motionsift.llm import queries
from motionsift.llm.lm_scoring import score_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    lowercase_ascii,
    assign_fold,
    tokenize,
)
from tests.support import assert_rows_equal, read_table_rows


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the text and its terminator."""
    data = b"\xff" * depth + lowercase_ascii(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:i], data[pos - depth : pos][::-1], int(bits[i])) for i in range(8)
        )


def ctw_probability(events, level, depth):
    """Compute the reference context-tree weighting (CTW) probability using exact fractions."""
    estimate = Fraction(1)
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return estimate
    return (
        estimate
        + math.prod(
            ctw_probability(child_events, level + 1, depth)
            for child_events in children.values()
        )
    ) / 2


@pytest.mark.parametrize(("depth", "max_broadcast_keys"), [(2, 0), (4, 20), (6, 1000)])
def test_scores_match_reference_ctw(spark, depth, max_broadcast_keys):
    train_texts = ["abab abab abba", "The cab, the Cab", "ababé", "", "abab abab abba"]
    rows = list(enumerate([*train_texts, "abab cab", "zq\n", None]))
    trees = defaultdict(list)
    for bit_prefix, *event in (
        bit_context
        for text in train_texts
        for bit_context in get_bit_contexts(text, depth)
    ):
        trees[bit_prefix].append(event)
    expected = []
    for doc_id, text in rows:
        events = list(get_bit_contexts(text, depth))
        probs = [
            ctw_probability([*trees[bits], new_event], 0, depth)
            / ctw_probability(trees[bits], 0, depth)
            for bits, *new_event in events
        ]
        code_length = -sum(map(math.log2, probs))
        expected.append(
            {
                "doc_id": doc_id,
                "score": -code_length * math.log10(2),
                "bits_per_byte": 8 * code_length / len(events),
            }
        )
    result = score_texts(
        create_documents(spark, rows),
        F.col("doc_id") < len(train_texts),
        depth,
        max_broadcast_keys,
    )
    assert_rows_equal(result.select(*expected[0]), expected)


def expected_baseline(rows, is_train):
    tokenized_docs = [
        (doc_id, [*tokenize(lowercase_ascii(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_train(doc_id)
        for token in tokens
    )
    n_train_tokens = counts.total()
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": n_train_tokens,
            "base_score": math.fsum(
                math.log10((counts[token] + 1) / (n_train_tokens + len(counts) + 1))
                for token in tokens
            ),
        }
        for doc_id, tokens in tokenized_docs
    ]


def test_baseline_handles_edge_cases_when_most_words_are_joined(spark):
    expected = expected_baseline(
        EDGE_CASE_ROWS, lambda doc_id: doc_id is not None and doc_id > 4
    )
    result = score_texts(
        create_documents(spark, EDGE_CASE_ROWS),
        F.col("doc_id") > 4,
        max_broadcast_keys=60_000,
    )
    assert_rows_equal(result.select(*expected[0]), expected)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    result = score_texts(create_documents(spark, EDGE_CASE_ROWS[:6]), learn_from=False)
    metrics = result.select(
        "train_tokens", "n_known", "base_score", F.round("bits_per_byte", 9)
    )
    assert metrics.collect() == [(0, 0, 0, 8)] * 6


def test_held_out_documents_compress_well(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = expected_baseline(rows, lambda doc_id: assign_fold(doc_id, 7) != 2)
    result = queries.text_probabilities(spark, data_dir)
    assert_rows_equal(result.select(*expected[0]), expected)
    held_out = result.where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id, _ in rows if assign_fold(doc_id, 7) == 2
    }
    assert sum(row.bits_per_byte for row in held_out) / len(held_out) < 2.6
