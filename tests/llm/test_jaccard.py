import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from motionsift.llm.arrays import RaggedArray
from motionsift.llm.components import connected_components
from motionsift.llm.divide_skip import InvertedIndex
from motionsift.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    apply_random_edits,
    lowercase_ascii,
    prose,
    build_shingles,
    tokenize,
)
from tests.support import assert_rows_equal, create_df


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(shingle_sets, percent):
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        intersection_size = len(left_set & right_set)
        union_size = len(left_set) + len(right_set) - intersection_size
        if (
            None not in (left_id, right_id)
            and intersection_size
            and 100 * intersection_size >= percent * union_size
        ):
            yield left_id, right_id, intersection_size, union_size


def build_shingle_sets(rows, width=5):
    return [
        (doc_id, build_shingles(tokenize(lowercase_ascii(text)), width))
        for doc_id, text in rows
    ]


def expected_components(rows, percent=75, width=5):
    shingle_sets = build_shingle_sets(rows, width)
    component_ids = find_connected_components(
        dict(rows), (pair[:2] for pair in find_similar_pairs(shingle_sets, percent))
    )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_ids[doc_id],
        }
        for doc_id, shingles in shingle_sets
    ]


def make_near_duplicate_rows(n_rows):
    """Build variants of two texts, many just above or below the threshold, plus a chain of overlapping excerpts."""
    rng = random.Random(2)
    source_words = tokenize(prose("story", 400))
    texts = [
        apply_random_edits(
            prose(i % 2, rng.randint(95, 110)), i, rng.choice([1, 2, 2, 3])
        )
        for i in range(n_rows)
    ]
    texts += [
        " ".join(source_words[start : start + 80]) for start in range(0, 320, 8)
    ] + texts[:5]
    return list(zip(rng.sample(range(1000, 9000), len(texts)), texts))


def test_divide_skip_finds_all_sets_meeting_min_overlap():
    rng = random.Random(3)
    sets = [
        {int(rng.expovariate(0.03)) for _ in range(rng.randint(1, 150))}
        for _ in range(120)
    ]
    index = InvertedIndex(RaggedArray.of_lists(pa.array(map(list, sets))))
    for query in sets[:30]:
        overlaps = [
            (set_id, len(query & candidate)) for set_id, candidate in enumerate(sets)
        ]
        for min_overlap in {
            1,
            2,
            len(query) // 3 + 1,
            len(query) // 2 + 1,
            len(query),
            len(query) + 1,
        }:
            matches = index.search(np.array([*query, 10**9]), min_overlap)
            assert list(matches) == [
                (set_id, overlap)
                for set_id, overlap in overlaps
                if overlap >= min_overlap
            ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(300, 400)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components = connected_components(create_df(spark, "a long, b long", edges))
    assert sorted(components.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    words = tokenize(prose("edge", 105))
    rows = EDGE_CASE_ROWS + [
        (30, apply_random_edits(EDGE_CASE_ROWS[6][1], 0, 2000)),
        (31, prose("no id", 40)),
        (0, EDGE_CASE_ROWS[11][1]),
    ]
    rows += [
        (32, " ".join(words[:79])),
        (33, " ".join(words[:104])),
        (34, prose(5, 78)),
        (35, prose(5, 103)),
    ]
    expected = expected_components(rows)
    assert [row["component_id"] for row in expected[-7:]] == [7, 31, 0, 32, 32, 34, 35]
    assert_rows_equal(JaccardJoin(create_documents(spark, rows)).components(), expected)


def test_finds_all_similar_pairs_with_small_tiles(spark):
    rows = make_near_duplicate_rows(240)
    join = JaccardJoin(create_documents(spark, rows), tile_shingles=100)
    expected = expected_components(rows)
    assert 20 < len({row["component_id"] for row in expected}) < 200
    assert_rows_equal(join.components(), expected)

    representatives = {row.representative for row in join.membership().collect()}
    assert len(representatives) == len({text for _, text in rows})
    pairs = find_similar_pairs(
        build_shingle_sets(sorted(row for row in rows if row[0] in representatives)), 75
    )
    assert sorted(row[:4] for row in join.links().collect()) == list(pairs)


@pytest.mark.parametrize(("percent", "width"), [(50, 2), (90, 1)])
def test_custom_thresholds_with_small_vocabulary(spark, percent, width):
    rng = random.Random(5)
    rows = [
        (
            i,
            " ".join(
                rng.choices("abcdefghijklmN", k=rng.randrange(8 if width > 1 else 30))
            ),
        )
        for i in range(300)
    ]
    join = JaccardJoin(
        create_documents(spark, rows), percent / 100, width, tile_shingles=50
    )
    assert_rows_equal(join.components(), expected_components(rows, percent, width))


@pytest.mark.parametrize(
    "n_edits", [1, 4], ids=["like each other", "only like the original"]
)
def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch, n_edits):
    assignment_counts = []

    def search_spy(join, assignments, search_fn, original_search=JaccardJoin._search):
        assignment_counts.append(assignments.count())
        return original_search(join, assignments, search_fn)

    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    original = prose("hot", 150)
    rows = [
        (i, apply_random_edits(original, i % 2900, n_edits)) for i in range(2999)
    ] + [(2999, original)]
    components = JaccardJoin(
        create_documents(spark, rows), tile_shingles=5000
    ).components()
    assert components.groupBy("component_id").count().collect() == [(0, 3000)]
    assert sum(assignment_counts) < 10 * len(rows)


def test_deduplication_keeps_one_row_per_component(spark):
    doc_id_counts = Counter(
        row.doc_id
        for row in drop_near_duplicates(
            create_documents(spark, EDGE_CASE_ROWS)
        ).collect()
    )
    assert doc_id_counts == Counter([1, 2, 3, 4, 6, 7, 8, 9, 10, None, None, -(2**63)])
