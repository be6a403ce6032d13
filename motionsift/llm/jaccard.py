"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Any match for a set of ``n`` shingles occurs in at least ``T = threshold * n`` of that set's posting lists.
DivideSkip solves this T-occurrence problem locally, and Spark co-locates the candidate documents.

1. Compute the document frequency of every shingle. Documents with fewer than ``T`` shared shingles cannot match and
   are pruned. Documents with identical sets are deduplicated to one representative.
2. Apply prefix filtering: with shingles sorted by ascending frequency, two similar sets share one of their first
   ``n - T + 1``. Each prefix shingle gets its most typical document as an anchor, and documents with the same anchor
   form a candidate group. Every similar pair thus shares a group without any pairs being enumerated, and boilerplate
   does not generate candidates.
3. Hash-partition the candidate groups into tiles of bounded size. A task indexes and searches one tile at a time.
4. Find cross-tile pairs in large groups by probing every tile with batches of documents. For connected components,
   only documents outside the group's largest component need to probe, so a huge cluster of near-duplicates takes
   linear work. The work is quadratic only in documents that nearly match many others without being connected to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionsift.functions.expressions import seeded_hash
from motionsift.llm.arrays import RaggedArray, mix64
from motionsift.llm.census import count_fingerprints
from motionsift.llm.components import connected_components
from motionsift.llm.divide_skip import InvertedIndex
from motionsift.llm.frames import (
    rename_columns_by_position,
    select_id_and_text,
    salted_left_join,
    store,
)
from motionsift.llm.texts import lower_ascii, shingle_hashes, word_hashes
from motionsift.operators.joins import salted_join

_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, n_odd long, shared array<long>"
)
_EDGE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("left_id", "right_id", "n_common", "n_either")]
)

Edge = tuple[int, int, int, int]


@dataclass(frozen=True)
class _Tile:
    """A block of documents searched together. ``residents`` are the indexed (build-side) rows; the rest only probe."""

    ids: list[int]
    sizes: list[int]
    shared: RaggedArray
    residents: np.ndarray
    threshold: Fraction

    def _index(self, rows: np.ndarray) -> InvertedIndex:
        return InvertedIndex(self.shared.take(rows))

    @cached_property
    def _smallest(self) -> int:
        return min(self.sizes[row] for row in self.residents)

    def _similar(
        self, probe: int, indexed: np.ndarray, index: InvertedIndex
    ) -> Iterator[tuple[int, Edge]]:
        (num, denom), size = self.threshold.as_integer_ratio(), self.sizes[probe]
        min_overlap = max(
            -(-size * num // denom), -(-(size + self._smallest) * num // (num + denom))
        )
        for position, n_common in index.search(self.shared[probe], min_overlap):
            candidate = int(indexed[position])
            n_union = size + self.sizes[candidate] - n_common
            if denom * n_common >= num * n_union:
                yield candidate, (
                    self.ids[probe],
                    self.ids[candidate],
                    n_common,
                    n_union,
                )

    def spanning_links(self) -> Iterator[Edge]:
        """Yield a spanning forest of the build-side rows. The index shrinks quickly as visited rows are dropped."""
        unvisited = set(self.residents.tolist())
        stack = []
        indexed = self.residents[:0]
        while unvisited:
            probe = stack.pop() if stack else unvisited.pop()
            if not unvisited:
                return
            if not 0 < len(indexed) < 2 * len(unvisited):
                indexed = np.array(sorted(unvisited))
                index = self._index(indexed)
            for neighbour, edge in self._similar(probe, indexed, index):
                if neighbour in unvisited:
                    unvisited.remove(neighbour)
                    stack.append(neighbour)
                    yield edge

    def visitors_links(self) -> Iterator[Edge]:
        """Yield edges from probe rows to similar build-side rows, deduplicated by id pair and excluding self-loops."""
        index = self._index(self.residents)
        seen_pairs = set()
        for probe in np.setdiff1d(np.arange(len(self.ids)), self.residents).tolist():
            for _, edge in self._similar(probe, self.residents, index):
                if edge[0] != edge[1] and edge[:2] not in seen_pairs:
                    seen_pairs.add(edge[:2])
                    yield edge


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch rows sorted by anchor and tile so no tile spans two batches. Yield each batch with its tile offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        anchor = rows["anchor"].to_numpy()
        tile = rows["tile"].to_numpy()
        starts = [
            0,
            *(
                np.flatnonzero((anchor[1:] != anchor[:-1]) | (tile[1:] != tile[:-1]))
                + 1
            ).tolist(),
        ]
        yield rows[: starts[-1]], starts
        remainder = rows[starts[-1] :]
    if remainder is not None:
        yield remainder, [0, len(remainder)]


def _profiles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each document's set size, digest and, if it can have a match, its shared shingles sorted rarest first.

    ``n_odd`` counts the shingles whose frequency is far from the document's median. Among variants of the same text,
    it is lowest for the original.
    """

    def fingerprint(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, RaggedArray]:
        sets = shingle_hashes(
            word_hashes(lower_ascii(RaggedArray.of_bytes(rows["text"]))), width
        ).distinct()
        digest_parts = np.column_stack(
            [sets.sums(), sets.like(mix64(sets.values)).sums()]
        )
        digest = RaggedArray.of_sizes(
            digest_parts.ravel(), np.full(len(sets), 2)
        ).to_binary()
        return (
            pa.record_batch(
                {"doc_id": rows["doc_id"], "n_shingles": sets.sizes, "digest": digest}
            ),
            sets,
        )

    def build_profiles(
        metadata: pa.Table, counts: RaggedArray, fingerprints: np.ndarray
    ) -> pa.Table:
        is_shared = counts.like(counts.values > 1)
        is_candidate = (
            is_shared.sums(np.int64) * threshold.denominator
            >= counts.sizes * threshold.numerator
        )
        keep_mask = is_shared.values & np.repeat(is_candidate, counts.sizes)
        counts = counts.where(keep_mask)
        # The sort is stable and the sets are presorted, so frequency ties break the same way in every document.
        order = np.lexsort((counts.values, counts.owners()))
        median = counts.values[
            order[np.repeat(counts.offsets[:-1] + counts.sizes // 2, counts.sizes)]
        ]
        n_typical = counts.like(
            (counts.values < 2 * median) & (2 * counts.values > median)
        ).sums(np.int64)
        metadata = metadata.append_column(
            "n_odd", pa.array(is_shared.sizes - n_typical)
        )
        return metadata.append_column(
            "shared",
            counts.like(fingerprints[keep_mask][order].view(np.int64)).to_lists(),
        )

    return count_fingerprints(
        docs, fingerprint, build_profiles, _PROFILE_SCHEMA, with_prints=True
    )


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``anchor``, ``doc_id`` and ``n_shared`` rows such that any two similar sets share an anchor."""
    num, denom = threshold.as_integer_ratio()
    n = F.col("n_shingles")
    n_shared = F.col("n_shared")
    min_overlap = F.expr(f"(n_shingles * {num} + {denom - 1}) div {denom}")
    sized_sets = sets.withColumn("n_shared", F.size("shared").cast("long"))
    prefix = F.posexplode(
        F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int"))
    ).alias("place", "shingle")
    # Positional filter: the maximum size of a matching set, if this is the first shingle the two have in common.
    max_size = F.expr(f"(n_shared - place) * {num + denom} div {num} - n_shingles")
    postings = (
        sized_sets.select("doc_id", "n_odd", n, n_shared, prefix)
        .withColumn("reach", max_size)
        .drop("place")
    )

    stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"),
        F.min(n).alias("smallest"),
        F.max("reach").alias("furthest"),
        F.min(F.struct("n_odd", -n, "doc_id"))["doc_id"].alias("anchor"),
    )
    joined = salted_join(
        postings,
        store(stats.where("length > 1"), "prefix-lists"),
        ["shingle"],
        ["doc_id"],
        "length",
    )
    size_filter = (F.col("reach") >= F.col("smallest")) & (n <= F.col("furthest"))
    return joined.where(size_filter).select("anchor", "doc_id", n_shared).distinct()


def _join_group_metadata(members: DataFrame, group_metadata: DataFrame) -> DataFrame:
    """Join members to their group's metadata, a materialized table that includes ``anchor`` and ``n_members``."""
    return salted_join(
        members.drop("n_members"), group_metadata, ["anchor"], ["doc_id"], "n_members"
    )


def _assign_tile(hash_round: int) -> Column:
    """Return a member's tile id in one of several independent hash partitionings of its candidate group."""
    n_tiles = F.col("n_tiles")
    return F.pmod(seeded_hash(hash_round, "doc_id"), n_tiles) + hash_round * n_tiles


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _explode_to_tiles(
    members: DataFrame, tiles: Column, is_build_side: bool, label_col: str = "doc_id"
) -> DataFrame:
    """Explode each member to one row per tile in ``tiles``. ``label_col`` identifies the member in output edges."""
    tile_cols = [F.explode(tiles).alias("tile"), F.lit(is_build_side).alias("resident")]
    return members.select(
        "anchor", "doc_id", F.col(label_col).alias("label"), *tile_cols
    )


def _build_probe_tiles(build: DataFrame, probe: DataFrame, label_col: str) -> DataFrame:
    """Return tile assignments that replicate every build-side tile for each of the ``n_parties`` probe batches."""
    n_tiles = F.col("n_tiles")
    n_batches = F.col("n_parties")
    probe_batch = F.pmod(seeded_hash(0, "doc_id"), n_batches)
    build_tiles = F.transform(
        _index_sequence(n_batches), lambda batch: batch * n_tiles + _assign_tile(0)
    )
    probe_tiles = F.transform(
        _index_sequence(n_tiles), lambda tile: probe_batch * n_tiles + tile
    )
    return _explode_to_tiles(build, build_tiles, True, label_col).union(
        _explode_to_tiles(probe, probe_tiles, False, label_col)
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


class JaccardJoin:
    """Finds documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are compared after ASCII lowercasing, and shingles by their 64-bit hashes. A text with fewer than ``width``
    words is a single shingle. A text that is null or has no words has an empty set and no edges. Rows with a null id
    also have no edges. Rows with the same id are treated as one document with the union of their edges. Long texts
    are not truncated, and an empty input returns no rows.

    ``tile_shingles`` is the approximate number of shingles indexed at once; it does not affect the result. The
    constructor eagerly counts shingle frequencies and materializes intermediate tables in the shared directory.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        tile_shingles: int = 1 << 15,
    ) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._profiles = store(
            _profiles(select_id_and_text(docs), width, self._threshold),
            "shingle-profiles",
        )

        candidates = self._profiles.where(
            F.col("doc_id").isNotNull() & (F.size("shared") > 0)
        )
        set_aggs = [
            F.any_value(name).alias(name) for name in ("n_shingles", "n_odd", "shared")
        ]
        self._sets = store(
            candidates.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), *set_aggs
            ),
            "shingle-sets",
        )

        members = store(
            _build_candidate_groups(self._sets, self._threshold), "neighbourhoods"
        )
        # Cap the tile count so that a tile typically holds several documents, however long they are.
        self._n_tiles = F.ceil(
            F.least(F.sum("n_shared") / tile_shingles, F.count("*") / 16)
        )
        sizes = members.groupBy("anchor").agg(
            F.count("*").alias("n_members"), self._n_tiles.alias("n_tiles")
        )
        self._sizes = store(sizes.where("n_members > 1"), "neighbourhood-sizes")
        self._members = _join_group_metadata(members, self._sizes)

    def _search(
        self, tile_rows: DataFrame, find_edges: Callable[[_Tile], Iterator[Edge]]
    ) -> DataFrame:
        threshold = self._threshold

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, boundaries in _rebatch_by_tile(batches):
                ids = rows["label"].to_pylist()
                sizes = rows["n_shingles"].to_pylist()
                shared = RaggedArray.of_lists(rows["shared"])
                is_build = rows["resident"].to_numpy(zero_copy_only=False)
                edges = []
                for start, end in pairwise(boundaries):
                    if len(build_rows := np.flatnonzero(is_build[start:end])):
                        sets = shared.take(np.arange(start, end))
                        edges += find_edges(
                            _Tile(
                                ids[start:end],
                                sizes[start:end],
                                sets,
                                build_rows,
                                threshold,
                            )
                        )
                    if edges and (len(edges) >= len(rows) or end == boundaries[-1]):
                        yield pa.record_batch(list(zip(*edges)), _EDGE_SCHEMA)
                        edges = []

        # Anchors and probe rows are replicated to every tile of their group, so their ids can be hot keys.
        joined = salted_join(
            store(tile_rows, "seats"),
            self._sets.drop("digest", "n_odd"),
            ["doc_id"],
            ["anchor", "tile"],
        )
        tiles = joined.drop("doc_id").repartition("anchor", "tile")
        schema = ", ".join(f"{name} long" for name in _EDGE_SCHEMA.names)
        return tiles.sortWithinPartitions(
            "anchor", "tile", "label", "shared"
        ).mapInArrow(search_partition, schema)

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` (the smallest id with the same set) for each row."""
        representatives = self._sets.select(
            "digest", F.col("doc_id").alias("representative")
        )
        rows = salted_left_join(self._profiles, representatives, ["digest"], ["doc_id"])
        representative = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("representative", "doc_id")
        )
        return rows.select(
            "doc_id", "n_shingles", representative.alias("representative")
        )

    def links(self) -> DataFrame:
        """Return every similar pair of representatives.

        The columns are ``left_id`` < ``right_id``, ``n_common``, ``n_either`` and ``jaccard``. ``m`` distinct but
        similar texts produce ``m**2 / 2`` edges; ``components`` avoids enumerating them.
        """
        members = self._members.withColumn("n_parties", F.col("n_tiles"))
        edges = self._search(
            _build_probe_tiles(members, members, "doc_id"), _Tile.visitors_links
        )
        edges = edges.where("left_id < right_id").distinct()
        return edges.withColumn("jaccard", F.col("n_common") / F.col("n_either"))

    def _links_across_tiles(self, components: DataFrame) -> DataFrame:
        """Find the edges between components that the per-tile search missed."""
        members = store(
            _with_component(self._members.where("n_tiles > 1"), components),
            "split-members",
        )
        group_cols = ["anchor", "n_members"]
        sizes = members.groupBy(*group_cols, "component").count()
        largest = sizes.groupBy(group_cols).agg(
            F.max(F.struct("count", "component"))["component"].alias("largest")
        )
        probes = _join_group_metadata(
            members, store(largest, "largest-components")
        ).where("component != largest")
        probes = store(probes, "outsiders")
        batch_counts = store(
            probes.groupBy(group_cols).agg(self._n_tiles.alias("n_parties")), "parties"
        )
        tile_rows = _build_probe_tiles(
            _join_group_metadata(members, batch_counts),
            _join_group_metadata(probes, batch_counts),
            "component",
        )
        return store(
            self._search(tile_rows, _Tile.visitors_links).select("left_id", "right_id"),
            "late-links",
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for each row."""
        # Adding the anchor to every tile and partitioning the other members twice connects the tiles, which leaves
        # few documents outside the largest component.
        tiles = F.when(
            F.col("n_tiles") > 1, F.array(_assign_tile(0), _assign_tile(1))
        ).otherwise(F.array(_assign_tile(0)))
        tile_rows = _explode_to_tiles(self._members, tiles, True).withColumn(
            "doc_id", F.explode(F.array("doc_id", "anchor"))
        )
        tile_edges = self._search(
            tile_rows.withColumn("label", F.col("doc_id")).distinct(),
            _Tile.spanning_links,
        )
        duplicate_edges = self.membership().select("doc_id", "representative")
        components = connected_components(
            tile_edges.select("left_id", "right_id").union(duplicate_edges)
        )
        if not self._sizes.where("n_tiles > 1").isEmpty():
            cross_tile_edges = self._links_across_tiles(components)
            if not cross_tile_edges.isEmpty():
                components = connected_components(components.union(cross_tile_edges))
        rows = _with_component(self._profiles, components)
        return rows.select(
            "doc_id", "n_shingles", F.col("component").alias("component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each ``JaccardJoin`` component, with all its columns unchanged.

    If several rows share that id, keep the one whose text sorts last. Rows with a null id or no words are all kept.
    """
    rows = rename_columns_by_position(docs)
    components = JaccardJoin(docs, threshold, width).components()
    duplicate_ids = store(
        components.where("doc_id != component_id").select("doc_id"), "near-duplicates"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    unique_by_id = (
        rows.where(F.col("doc_id").isNotNull())
        .withColumn("place", row_number)
        .where("place = 1")
    )
    deduplicated = unique_by_id.join(duplicate_ids, "doc_id", "left_anti").select(
        rows.columns
    )
    return deduplicated.union(rows.where(F.col("doc_id").isNull())).toDF(*docs.columns)
