"""Words, windows and shingles of many texts at once, as 64-bit hashes, for use inside tasks.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motionsift.llm.arrays import RaggedArray, mix64, sizes_to_offsets, ranges

MAX_CHUNK_BYTES = 1 << 19

# An odd multiplier has an inverse modulo 2**64, which lets any window be cut out of one prefix sum.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Stretches of whole rows with at most ``max_bytes`` of text; a longer text is a stretch of its own."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut down by the size of their ``text``, which bounds the memory of what is derived from it."""
    for batch in batches:
        for cut in iter_chunk_slices(batch["text"], max_bytes):
            yield batch[cut]


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    return texts.like(
        texts.values | (texts.values - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    )


def word_spans(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Where the words of each text start, and where they end."""
    return texts.like(
        (texts.values != ord(" ")) & (texts.values - np.uint8(ord("\t")) > 4)
    ).runs()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every byte of each non-empty span, taken eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long = np.flatnonzero(lengths > 8)
    n_limbs = (lengths[long] - 1) // 8
    limb_no = ranges(np.ones_like(long), n_limbs)
    span = np.repeat(long, n_limbs)
    limbs = (
        eights[starts[span] + 8 * limb_no]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - 8 * limb_no, 8)]
    )
    hashes[long] += RaggedArray.of_sizes(
        mix64(mix64(limbs) + limb_no.view(np.uint64) * np.uint64(_HASH_BASE)), n_limbs
    ).sums()
    return mix64(hashes)


def word_hashes(texts: RaggedArray) -> RaggedArray:
    starts, ends = word_spans(texts)
    return starts.like(span_hashes(texts.values, starts.values, ends))


def _rabin_karp_hashes(
    words: RaggedArray, n_windows: np.ndarray, widths: np.ndarray | int
) -> RaggedArray:
    """The polynomial hashes of each row's first ``n_windows`` windows, at a constant cost for each."""
    sums = np.zeros(len(words.values) + 1, np.uint64)
    np.cumsum(
        words.values * np.cumprod(np.full(len(words.values), _HASH_BASE, np.uint64)),
        out=sums[1:],
    )
    undo = np.cumprod(np.full(len(words.values), _HASH_BASE_INVERSE, np.uint64))
    starts = ranges(words.offsets[:-1], n_windows)
    return RaggedArray.of_sizes(
        mix64((sums[starts + widths] - sums[starts]) * undo[starts]), n_windows
    )


def window_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """A hash for each stretch of ``width`` words, in order. A shorter text has none."""
    return _rabin_karp_hashes(words, np.maximum(words.sizes - width + 1, 0), width)


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Like ``windows``, but all the words of a shorter text are one shingle. A text without words has none."""
    widths = np.minimum(words.sizes, width)
    n_shingles = np.where(widths > 0, words.sizes - widths + 1, 0)
    return _rabin_karp_hashes(words, n_shingles, np.repeat(widths, n_shingles))
