"""T-occurrence search over the posting lists of one document tile, using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from motionsift.llm.arrays import RaggedArray

# Cost of a probe relative to a heap operation, from the paper's formula for the number of long lists.
_PROBE_COST = 0.0085


def merge_skip(
    postings: list[int], starts: list[int], ends: list[int], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for each value in at least ``min_count`` of the ascending lists ``postings[start:end]``."""
    heap = [(postings[start], start, end) for start, end in zip(starts, ends)]
    heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            skip_to = value + 1
        else:
            # Values below the next list's head can only occur in these min_count - 1 lists, so skip them.
            while len(popped) < min_count - 1:
                popped.append(heappop(heap))
            skip_to = heap[0][0]
        for _, position, end in popped:
            position = bisect_left(postings, skip_to, position, end)
            if position < end:
                heappush(heap, (postings[position], position, end))


class InvertedIndex:
    """Mapping from each token to the ascending indices of the sets that contain it."""

    def __init__(self, token_sets: RaggedArray) -> None:
        order = np.argsort(token_sets.values, kind="stable")
        set_ids = token_sets.owners()[order]
        self._tokens, lengths = np.unique(token_sets.values, return_counts=True)
        posting_lists = RaggedArray.of_sizes(set_ids, lengths)
        self._n_sets = len(token_sets)
        self._offsets = posting_lists.offsets
        self._postings = set_ids.tolist()
        # Flatten the posting lists into one sorted array so a single vectorized binary search can probe many of them.
        self._keys = posting_lists.owners() * len(token_sets) + set_ids

    def search(self, query: np.ndarray, min_overlap: int) -> Iterator[tuple[int, int]]:
        """Yield (set index, overlap) for each set with at least ``min_overlap`` of the query's distinct tokens."""
        list_ids = np.minimum(
            np.searchsorted(self._tokens, query), len(self._tokens) - 1
        )
        list_ids = list_ids[self._tokens[list_ids] == query]
        if len(list_ids) < min_overlap:
            return
        lengths = self._offsets[list_ids + 1] - self._offsets[list_ids]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        short_lists, long_lists = np.split(
            list_ids[np.argsort(lengths)], [len(list_ids) - n_long]
        )
        long_keys = np.sort(long_lists) * self._n_sets
        starts = self._offsets[short_lists].tolist()
        ends = self._offsets[short_lists + 1].tolist()
        for candidate, count in merge_skip(
            self._postings, starts, ends, min_overlap - n_long
        ):
            probe_keys = long_keys + candidate
            count += np.count_nonzero(
                self._keys.take(np.searchsorted(self._keys, probe_keys), mode="clip")
                == probe_keys
            )
            if count >= min_overlap:
                yield candidate, int(count)
