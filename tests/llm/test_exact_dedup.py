import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from motionsift.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents
from tests.support import assert_rows_equal, create_df

ROWS = EDGE_CASE_ROWS + [
    (100 + i, ("hot", "hot", "Hot", f"rare {i % 50}")[i % 4]) for i in range(400)
]
ROWS += [(999, "hot")] * 30


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for rank, doc_id in enumerate(ids):
            yield dict(
                doc_id=doc_id,
                keep_id=ids[0],
                group_size=len(ids),
                kept=not rank,
                text_sha256=digest,
            )


@pytest.mark.parametrize(
    "digest", [F.xxhash64, F.length, lambda text: F.length(text) % 2]
)
def test_groups_are_exact_despite_hash_collisions(spark, digest):
    assert_rows_equal(
        exact_duplicates(create_documents(spark, ROWS, 7), digest),
        list(expected_groups(ROWS)),
    )


def test_deduplication_preserves_all_columns(spark):
    rows = [
        (1, "", "a"),
        (2, None, "b"),
        (3, "x", "c"),
        (4, "x", None),
        (4, "x", None),
        (None, "y", "d"),
    ]
    deduplicated_df = drop_exact_duplicates(
        create_df(spark, "doc_id long, text string, note string", rows)
    )
    assert sorted(deduplicated_df.collect(), key=str) == [
        (2, None, "b"),
        (4, "x", None),
        (None, "y", "d"),
    ]


def test_deduplication_matches_duplicate_report(spark):
    expected = [
        {"doc_id": row["doc_id"]} for row in expected_groups(ROWS) if row["kept"]
    ]
    assert_rows_equal(
        drop_exact_duplicates(create_documents(spark, ROWS, 7)).select("doc_id"),
        expected,
    )
