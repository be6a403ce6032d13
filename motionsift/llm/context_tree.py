"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over byte n-gram counts.

Each byte is modeled as eight binary decisions. Each decision has a context tree, where a node at depth ``d``
represents the byte's preceding bits and the previous ``d`` bytes. A node mixes its own Krichevsky-Trofimov (KT)
estimate of its training bits with that of its children, using equal prior weights. Neither depends on the order of
the bits, so counts are sufficient and weights can be computed level by level, independently for each context.

An n-gram is packed into an integer, lowest byte first: ``depth`` context bytes (oldest first), then the predicted byte.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd

from motionsift.llm.arrays import RaggedArray, ranges

# This byte never occurs in valid UTF-8. It pads the context before a text and marks the end of the text.
BOUNDARY = 0xFF


def extract_ngrams(texts: RaggedArray, depth: int) -> RaggedArray:
    """Return one packed n-gram per byte of each text, plus one for the end-of-text marker."""
    padded = np.insert(texts.values, np.repeat(texts.offsets, depth), BOUNDARY)
    byte_windows = np.ndarray(
        len(padded), "<i8", np.append(padded, np.zeros(8, np.uint8)), strides=(1,)
    )
    sizes = texts.sizes + 1
    positions = ranges(texts.offsets[:-1] + depth * np.arange(len(texts)), sizes)
    return RaggedArray.of_sizes(
        (byte_windows & (1 << 8 * depth + 8) - 1)[positions], sizes
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, distinct = pd.factorize(values)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[codes]


class LevelWeights(NamedTuple):
    """Mixture terms for one tree level, as arrays indexed by (n-gram, bit).

    A bit's probability is ``own + deeper * p``, where ``p`` is its probability under the deeper levels. ``evidence``
    stores each node's weighted log probability at one of its n-grams and 0 at the others, so sums count it once.
    """

    own: np.ndarray
    deeper: np.ndarray
    evidence: np.ndarray


def compute_level_weights(
    ngrams: np.ndarray,
    counts: np.ndarray,
    depth: int,
    child_evidence: np.ndarray | None,
) -> LevelWeights:
    """Compute node weights for contexts at one depth, given all their distinct n-grams and training counts.

    ``child_evidence`` is the evidence from the next deeper level, summed per n-gram. If None, the nodes are leaves.
    """
    symbol = ngrams[:, None] >> 8 * depth | 256
    context = ngrams[:, None] & (1 << 8 * depth) - 1
    prefix_bits = symbol >> np.arange(8, 0, -1)
    bit = (symbol >> np.arange(7, -1, -1) & 1).ravel()
    node = pd.factorize((context << 8 | prefix_bits).ravel())[0]
    counts = np.repeat(counts, 8)
    total = np.bincount(node, counts)
    ones = np.bincount(node, counts * bit)
    kt_estimate = (np.where(bit, ones[node], (total - ones)[node]) + 0.5) / (
        total[node] + 1
    )
    log_kt = (
        _log_gamma(ones + 0.5)
        + _log_gamma(total - ones + 0.5)
        - _log_gamma(total + 1)
        - math.log(math.pi)
    )
    if child_evidence is None:
        log_weighted, kt_weight = log_kt, np.ones(len(node))
    else:
        log_sum = np.logaddexp(log_kt, np.bincount(node, child_evidence.ravel()))
        log_weighted, kt_weight = log_sum - math.log(2), np.exp(log_kt - log_sum)[node]

    representative_idx = np.empty(len(total), np.intp)
    evidence = np.zeros(len(node))
    representative_idx[node] = np.arange(len(node))
    evidence[representative_idx] = log_weighted
    return LevelWeights(
        *(
            values.reshape(-1, 8)
            for values in (kt_weight * kt_estimate, 1 - kt_weight, evidence)
        )
    )
