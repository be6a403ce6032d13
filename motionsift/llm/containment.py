"""Shingle set containment search using size-partitioned MinHash, based on LSH Ensemble (Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is near zero between a test item and a whole book even if the book quotes
it. Items are therefore partitioned by size, and documents are split into windows of each partition's upper size bound
``u``. If a document contains ``c`` of an item's ``q`` shingles at any positions, then for each hash function some
window matches the item's MinHash with probability at least ``c / (q + u - 1)``. This bound determines each
partition's number of hash functions and how many of them must match (the votes).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, groupby

import numpy as np

from motionsift.llm.arrays import RaggedArray, ranges

FALSE_NEGATIVE_RATE = 1e-9

# Larger items share the last partition: a window smaller than the item only raises the collision probability.
_MAX_WINDOW_SIZE = 256
_SIEVE_SLOTS_PER_KEY, _MAX_SIEVE_BITS = 32, 24


@dataclass(frozen=True)
class Partition:
    window: int
    n_hashes: int
    min_votes: int

    @classmethod
    def tuned(cls, window: int, sizes: np.ndarray, threshold: float) -> Partition:
        """Create a partition whose hash count and vote threshold satisfy ``FALSE_NEGATIVE_RATE``.

        Uses 1.5 times the hash functions needed for a single vote, then the highest vote threshold the rate allows.
        """
        hit_prob = min(float(np.min(threshold * sizes / (sizes + window - 1))), 0.99)
        n = math.ceil(1.5 * math.log(FALSE_NEGATIVE_RATE) / math.log1p(-hit_prob))
        cdf = accumulate(
            math.comb(n, votes) * hit_prob**votes * (1 - hit_prob) ** (n - votes)
            for votes in range(n + 1)
        )
        return cls(
            window,
            n,
            next(votes for votes, prob in enumerate(cdf) if prob > FALSE_NEGATIVE_RATE),
        )


def _keys(hash_idx: int, window: int, minhashes: np.ndarray) -> np.ndarray:
    return minhashes.astype(np.int64) | (hash_idx << 48 | window << 32)


class ContainmentIndex:
    """MinHash signature index over non-empty sets of 64-bit shingle hashes."""

    def __init__(self, items: RaggedArray, threshold: float, seed: int = 0) -> None:
        self.items, self.threshold = items, threshold
        windows = np.minimum(
            2 ** np.ceil(np.log2(items.sizes)).astype(int), _MAX_WINDOW_SIZE
        )
        rows_by_window = {
            int(window): np.flatnonzero(windows == window)
            for window in np.unique(windows)
        }
        self.partitions = [
            Partition.tuned(window, items.sizes[rows], threshold)
            for window, rows in rows_by_window.items()
        ]
        n_hashes = max(partition.n_hashes for partition in self.partitions)
        self._multipliers = (
            np.random.default_rng(seed).integers(
                1 << 32, size=n_hashes, dtype=np.uint32
            )
            | 1
        )

        keys = []
        postings = []
        self._min_votes = np.empty(len(items), np.int32)
        for partition, rows in zip(self.partitions, rows_by_window.values()):
            shingle_sets, self._min_votes[rows] = items.take(rows), partition.min_votes
            for hash_idx, multiplier in enumerate(
                self._multipliers[: partition.n_hashes]
            ):
                minhashes = np.minimum.reduceat(
                    shingle_sets.values.astype(np.uint32) * multiplier,
                    shingle_sets.offsets[:-1],
                )
                keys.append(_keys(hash_idx, partition.window, minhashes))
                postings.append(rows.astype(np.int32))
        self._keys, key_idx = np.unique(np.concatenate(keys), return_inverse=True)
        self._holders = RaggedArray.of_owners(
            np.concatenate(postings), key_idx, len(self._keys)
        )
        # This prefilter rejects most MinHash values with a single lookup before the binary search.
        self._sieve = np.zeros(
            1
            << min(
                (_SIEVE_SLOTS_PER_KEY * len(self._keys)).bit_length(), _MAX_SIEVE_BITS
            ),
            bool,
        )
        self._sieve[self._keys % len(self._sieve)] = True

    def _hits(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key index and the window's first and last shingle positions for each MinHash match."""
        max_window = self.partitions[-1].window
        grid = (
            np.pad(shingles.astype(np.uint32), (0, -len(shingles) % max_window), "edge")
            .reshape(-1, max_window)
            .T.copy()
        )
        keys, positions = [], []
        for hash_idx, multiplier in enumerate(self._multipliers):
            minhashes = grid * multiplier
            for partition in self.partitions:
                minhashes = minhashes.reshape(
                    max_window // partition.window, -1, grid.shape[1]
                ).min(axis=1)
                if hash_idx < partition.n_hashes:
                    positions.append(
                        np.flatnonzero(
                            self._sieve.take(minhashes & len(self._sieve) - 1)
                        )
                    )
                    keys.append(
                        _keys(hash_idx, partition.window, minhashes.take(positions[-1]))
                    )
        keys = np.concatenate(keys)
        positions = np.concatenate(positions)
        key_idx = np.searchsorted(self._keys, keys)
        is_match = self._keys.take(key_idx, mode="clip") == keys
        window, (row, column) = keys[is_match] >> 32 & 0xFFFF, np.divmod(
            positions[is_match], grid.shape[1]
        )
        first = column * max_window + row * window
        return (
            key_idx[is_match],
            np.minimum(first, len(shingles) - 1),
            np.minimum(first + window, len(shingles)) - 1,
        )

    def candidates(self, docs: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return document-item pairs with enough MinHash matches. A window counts for every document it overlaps."""
        key_idx, first, last = self._hits(docs.values)
        first_doc, last_doc = (
            np.searchsorted(docs.offsets, position, "right") - 1
            for position in (first, last)
        )
        n_docs = last_doc - first_doc + 1
        doc_key_pairs = np.unique(
            ranges(first_doc, n_docs) * len(self._keys) + np.repeat(key_idx, n_docs)
        )
        postings = self._holders.take(doc_key_pairs % len(self._keys))
        pairs = (
            np.repeat(doc_key_pairs // len(self._keys), postings.sizes)
            * len(self.items)
            + postings.values
        )
        pairs, votes = np.unique(pairs, return_counts=True)
        return np.divmod(
            pairs[votes >= self._min_votes[pairs % len(self.items)]], len(self.items)
        )

    def search(self, docs: RaggedArray) -> list[tuple[int, int, float]]:
        """Return (document index, item index, exact containment) for each candidate that meets the threshold."""
        if not len(docs.values):
            return []
        matches = []
        for doc, pairs in groupby(
            zip(*self.candidates(docs)), key=lambda pair: pair[0]
        ):
            items, doc_shingles = np.array([item for _, item in pairs]), np.sort(
                docs[doc]
            )
            shingle_sets = self.items.take(items)
            is_present = np.searchsorted(
                doc_shingles, shingle_sets.values, "left"
            ) < np.searchsorted(doc_shingles, shingle_sets.values, "right")
            scores = shingle_sets.like(is_present).sums(np.int64) / shingle_sets.sizes
            matches += [
                (doc, item, score)
                for item, score in zip(items, scores)
                if score >= self.threshold
            ]
        return matches
