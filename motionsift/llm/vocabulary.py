"""A byte-level BPE vocabulary that encodes words by applying its merges exactly."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from motionsift.llm.arrays import RaggedArray

MAX_SHORT_WORD_BYTES = 64


def _build_byte_decoder() -> dict[str, int]:
    """Map the characters used in vocabulary files to byte values.

    Printable Latin-1 bytes other than space represent themselves. The rest use characters starting at U+0100.
    """
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _require_plain_byte_bpe(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in spec.get("added_tokens", ())
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules.

    ``tokens`` holds the bytes of each token ID. The merge with rank ``r`` replaces ``pairs[r]`` (two IDs packed into
    one integer) with ``merged[r]``.
    """

    tokens: RaggedArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a Hugging Face ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_bpe(spec, path)
        vocab = spec["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        special_ids = {
            token["content"].encode(): token["id"]
            for token in spec.get("added_tokens", ())
        }
        id_to_bytes = {idx: content for content, idx in special_ids.items()}
        id_to_bytes |= {
            idx: bytes(byte_decoder[char] for char in token)
            for token, idx in vocab.items()
            if idx not in id_to_bytes
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        return cls(
            RaggedArray.of_bytes(
                pa.array(
                    [id_to_bytes.get(idx) for idx in range(max(id_to_bytes) + 1)],
                    pa.binary(),
                )
            ),
            np.array([vocab[char] for char in byte_decoder], np.int32),
            np.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            special_ids,
        )

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_short(self, words: RaggedArray) -> RaggedArray:
        """Apply vectorized BPE, merging each word's leftmost lowest-rank pair until no mergeable pair remains."""
        active = words.like(self.byte_ids[words.values])
        rows = np.arange(len(words))
        finished = []
        while True:
            ids = active.values
            ranks = self._ranks.get_indexer(
                ids.astype(np.int64) << 32 | np.roll(ids, -1)
            )
            ranks[active.offsets[1:] - 1] = -1
            # Compare as unsigned so that pairs with no merge rule (rank -1) sort last.
            best = np.minimum.reduceat(
                (ranks << 32 | np.arange(len(ids))).view(np.uint64), active.offsets[:-1]
            )
            rank, pos = np.divmod(best.view(np.int64), 1 << 32)
            can_merge = rank >= 0
            finished.append((rows[~can_merge], active.take(np.flatnonzero(~can_merge))))
            if not can_merge.any():
                return RaggedArray.interleave(finished)
            keep_mask = np.repeat(can_merge, active.sizes)
            ids[pos[can_merge]], keep_mask[pos[can_merge] + 1] = (
                self.merged[rank[can_merge]],
                False,
            )
            active = RaggedArray.of_sizes(ids[keep_mask], active.sizes[can_merge] - 1)
            rows = rows[can_merge]

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Apply the same merges as ``_merge_short`` to one word, using a heap to avoid quadratic time."""
        ids = [*self.byte_ids[word].tolist(), -1]
        pair_ranks = self._rank_of
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def rank_at(pos: int) -> int | None:
            return (
                pair_ranks.get(ids[pos] << 32 | ids[next_pos[pos]])
                if ids[pos] >= 0
                else None
            )

        heap = [
            (rank, pos) for pos in range(len(ids)) if (rank := rank_at(pos)) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            if rank_at(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self.merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := rank_at(changed_pos)) is not None:
                        heappush(heap, (rank, changed_pos))
        return [token_id for token_id in ids if token_id >= 0]

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Encode each non-empty word as token IDs."""
        special_idx = (
            pc.index_in(words.to_binary(), pa.array(self.special_ids, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        special_rows = np.flatnonzero(special_idx >= 0)
        short_rows = np.flatnonzero(
            (special_idx < 0) & (words.sizes <= MAX_SHORT_WORD_BYTES)
        )
        long_rows = np.flatnonzero(
            (special_idx < 0) & (words.sizes > MAX_SHORT_WORD_BYTES)
        )
        special_ids = np.array(list(self.special_ids.values()), np.int32)[
            special_idx[special_rows]
        ]
        long_ids = pa.array(
            [self._merge_long(words[row]) for row in long_rows], pa.list_(pa.int32())
        )
        return RaggedArray.interleave(
            [
                (
                    special_rows,
                    RaggedArray.of_sizes(special_ids, np.ones_like(special_rows)),
                ),
                (short_rows, self._merge_short(words.take(short_rows))),
                (long_rows, RaggedArray.of_lists(long_ids)),
            ]
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token IDs to text, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.tokens)))
        token_bytes = pa.ListArray.from_arrays(
            pa.array(ids.offsets, pa.int32()), self.tokens.to_binary().take(ids.values)
        )
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(token_bytes, b"").to_pylist()
            ],
            pa.string(),
        )
