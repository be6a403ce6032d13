import random
import string

import pyarrow as pa
import pytest

from motionsift.llm.arrays import RaggedArray
from motionsift.llm.containment import ContainmentIndex
from motionsift.llm.decontamination import drop_contaminated, find_contamination
from motionsift.llm.texts import shingle_hashes, word_hashes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    apply_random_edits,
    prose,
    build_shingles,
    tokenize,
)
from tests.support import assert_rows_equal, create_df

ITEM_SCHEMA = "item_id long, text string"
ITEMS = [
    (i, prose(f"item {i}", n_words))
    for i, n_words in enumerate([5, 6, 8, 12, 20, 24, 44, 100, 700] * 4)
]
EDGE_CASE_ITEMS = [
    (90, None),
    (91, " ?! "),
    (92, "One."),
    (None, EDGE_CASE_ROWS[6][1][-200:]),
    (93, "große Straße " + prose(1, 5)),
]


def normalized_shingles(text):
    normalized = (
        (text or "")
        .casefold()
        .translate(dict.fromkeys(map(ord, string.punctuation), " "))
    )
    return build_shingles(tokenize(normalized))


def make_contaminated_rows():
    """Build documents containing benchmark items verbatim, edited, uppercased, truncated or split into distant halves."""
    rng = random.Random(6)
    rows = [*EDGE_CASE_ROWS, (50, EDGE_CASE_ITEMS[-1][1].upper())]
    for item_id, text in ITEMS:
        words = text.split(" ")
        split_text = " ".join(
            [*words[: len(words) // 2], prose(item_id, 900), *words[len(words) // 2 :]]
        )
        uppercased = "!! ".join(words).upper()
        truncated = " ".join(words[: len(words) * 3 // 4 + rng.randrange(2)])
        for variant in (
            text,
            apply_random_edits(text, item_id, 1),
            uppercased,
            truncated,
            split_text,
        ):
            rows.append(
                (
                    100 + len(rows),
                    f"{prose(len(rows), rng.randrange(400))} {variant} {prose(-len(rows), 9)}",
                )
            )
    return rows


def expected_report(rows, items):
    item_shingles = [
        (item_id, shingles)
        for item_id, text in items
        if (shingles := normalized_shingles(text))
    ]
    for doc_id, text in rows:
        doc_shingles = normalized_shingles(text)
        scores = [
            {
                "item_id": item_id,
                "containment": len(shingles & doc_shingles) / len(shingles),
            }
            for item_id, shingles in item_shingles
        ]
        matches = [score for score in scores if score["containment"] >= 0.75]
        max_containment = max((match["containment"] for match in matches), default=0.0)
        yield {
            "doc_id": doc_id,
            "contaminated": bool(matches),
            "containment": max_containment,
            "matches": matches,
        }


@pytest.mark.parametrize("shard_bytes", [1 << 26, 60_000])
def test_contamination_matches_brute_force(spark, shard_bytes):
    rows = make_contaminated_rows()
    benchmark = create_df(spark, ITEM_SCHEMA, ITEMS + EDGE_CASE_ITEMS + ITEMS[:3])
    expected = list(expected_report(rows, ITEMS + EDGE_CASE_ITEMS))
    assert 0.75 in {row["containment"] for row in expected}
    assert_rows_equal(
        find_contamination(
            create_documents(spark, rows), benchmark, shard_bytes=shard_bytes
        ),
        expected,
    )
    clean_rows = [
        {"doc_id": row["doc_id"]} for row in expected if not row["contaminated"]
    ]
    assert_rows_equal(
        drop_contaminated(
            create_documents(spark, rows), benchmark, shard_bytes=shard_bytes
        ).select("doc_id"),
        clean_rows,
    )


def test_common_phrase_produces_few_candidates():
    def hash_shingles(texts):
        return shingle_hashes(word_hashes(RaggedArray.of_bytes(pa.array(texts))), 5)

    phrase = "which of the following is"
    index = ContainmentIndex(
        hash_shingles([f"{phrase} {prose(i, 40)}" for i in range(200)]).distinct(), 0.75
    )
    candidate_docs, _ = index.candidates(
        hash_shingles([f"{prose(-i, 200)} {phrase} true" for i in range(1000, 1050)])
    )
    assert len(candidate_docs) < 0.15 * 50 * 200


@pytest.mark.parametrize(
    "items", [[], EDGE_CASE_ITEMS[:2]], ids=["no items", "no words"]
)
def test_empty_benchmark_drops_no_documents(spark, items):
    assert drop_contaminated(
        create_documents(spark, EDGE_CASE_ROWS), create_df(spark, ITEM_SCHEMA, items)
    ).count() == len(EDGE_CASE_ROWS)


def test_rejects_item_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="a shard may have"):
        find_contamination(
            create_documents(spark, []),
            create_df(spark, ITEM_SCHEMA, ITEMS),
            shard_bytes=5000,
        )
