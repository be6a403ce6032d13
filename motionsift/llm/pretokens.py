r"""Pre-tokenization for byte-level BPE. Splits texts into words with a vectorized equivalent of this regex:

's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from motionsift.llm.arrays import RaggedArray

_UNSEEN, _LETTER, _NUMBER, _SIGN, _WHITE = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class WordSplitter:
    """Splits valid UTF-8 into words. Each special token is a separate word and acts as a hard boundary."""

    def __init__(self, special_tokens: Iterable[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Classes depend on the Unicode version, so they are derived from the tokenizers library and cached per character.
        """
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for cp in np.unique(
            codepoints[self._classes.take(codepoints) == _UNSEEN]
        ).tolist():
            examples = ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!"))
            self._classes[cp] = next(
                (kind for kind, char in examples if len(split(char + chr(cp))) == 1),
                _WHITE,
            )
        return self._classes.take(codepoints)

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        if not self._special.search(raw):
            return []
        return [
            match.span()
            for bounds in pairwise(offsets.tolist())
            for match in self._special.finditer(raw, *bounds)
        ]

    def split(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the bytes of every word, and each text's offset into that array of words."""
        raw = texts.values.tobytes()
        codepoints = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.append(np.flatnonzero(texts.values & 0xC0 != 0x80), len(raw))
        special_spans = np.searchsorted(
            byte_offsets, self._special_spans(raw, texts.offsets)
        )
        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_boundary[np.searchsorted(byte_offsets, texts.offsets)] = is_boundary[
            special_spans
        ] = True

        # A word starts where the character class changes. The last character of a whitespace run is split from the
        # rest, and if it is a plain space it becomes part of the next word.
        classes = self._classify(codepoints)
        is_last_ws = (
            (classes == _WHITE) & np.roll(classes != _WHITE, -1) & ~is_boundary[1:]
        )
        starts = is_boundary.copy()
        starts[:-1] |= is_last_ws | (classes != np.roll(classes, 1)) & ~np.roll(
            is_last_ws & (codepoints == ord(" ")), 1
        )

        apostrophes = np.flatnonzero(starts[:-1] & (codepoints == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[codepoints[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            starts[start + 1 : end] = False
        word_offsets = byte_offsets[starts]
        return RaggedArray(texts.values, word_offsets), np.searchsorted(
            word_offsets, texts.offsets
        )
