import random
from collections import Counter
from itertools import groupby

import pytest

from motionsift.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, prose, tokenize


def expected_substring_dedup(rows, width):
    def get_ngrams(words):
        return [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(tokenize(text)))
    for doc_id, text in rows:
        words = tokenize(text)
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), len(removed_positions), [
            (run[0], run[-1] + 1) for run in runs
        ]


def assert_substring_dedup(result, rows, width):
    actual = [
        (row.doc_id, tokenize(row.text), *row[2:4], list(map(tuple, row.spans)))
        for row in result.collect()
    ]
    assert sorted(actual, key=str) == sorted(
        expected_substring_dedup(rows, width), key=str
    )


def test_handles_edge_cases_and_minimum_length_passages(spark):
    long_text_suffix = " ".join(tokenize(EDGE_CASE_ROWS[6][1])[-35:])
    rows = EDGE_CASE_ROWS + [
        (20, f"before {long_text_suffix} after"),
        (21, prose(0, 34)),
        (22, prose(0, 34)),
        (23, "again " * 36),
    ]
    assert_substring_dedup(
        remove_repeated_passages(create_documents(spark, rows)), rows, 35
    )


@pytest.mark.parametrize(("width", "group_size"), [(1, 1 << 20), (7, 300)])
def test_removes_overlapping_duplicates_across_blocks(spark, width, group_size):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices(["a", "b", "c", "A", str(i)], k=rng.randrange(60))))
        for i in range(200)
    ]
    assert_substring_dedup(
        remove_repeated_passages(create_documents(spark, rows), width, group_size),
        rows,
        width,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    result = remove_repeated_passages(
        create_documents(spark, [(1, "x\ty a  b\nz\n"), (2, "a b")]), width=2
    )
    assert dict(result.select("doc_id", "text").collect()) == {1: "x\ty \nz\n", 2: ""}
