"""The words of many texts at once, as hashes, without a Python object per word."""

from __future__ import annotations

import re
import string
from functools import lru_cache

import numpy as np

PUNCTUATION = string.punctuation + "«»„“”‘’…–—¡¿"
PIECE_CHARS = 1 << 17
SPACE, MARK = 1, 2
KINDS = np.array([SPACE if chr(c).isspace() else MARK * (chr(c) in PUNCTUATION) for c in range(0x3002)], np.uint8)
BASE = 0x5851F42D4C957F2D
BLANK = re.compile(r"\s")


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)])


def piece_words(piece: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of a text.

    A word's hash is a polynomial of its characters: the difference of two running
    sums over the whole text, divided by the power at which the word starts.
    """
    codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = KINDS.take(codes, mode="clip")
    edges = np.flatnonzero(np.diff(kinds != SPACE, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, np.uint64), start, end
    bare = kinds == 0
    places = np.r_[np.flatnonzero(bare), len(codes)]
    before = np.r_[0, np.cumsum(bare, dtype=np.int32)]
    first, last = places[before[start]], places[before[end] - 1] + 1
    last = np.where(before[end] > before[start], last, first)  # nothing but punctuation
    count = 1 << len(codes).bit_length()
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers(BASE, count)[: len(codes)], out=sums[1:])
    found = (sums[last] - sums[first]) * powers(pow(BASE, -1, 1 << 64), count)[first]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return found ^ (found >> np.uint64(29)), start, end


class Words:
    """Lower-case words of texts, split at white space, hashed without the punctuation around them.

    ``hashes`` holds the words of all texts in order; text n has those from
    ``bounds[n]`` to ``bounds[n + 1]``.
    """

    def __init__(self, texts: list[str | None]) -> None:
        lowered = [(t or "").lower() for t in texts]
        self.text = "\n".join(lowered)
        parts, begin = [piece_words("")], 0
        while begin < len(self.text):
            blank = BLANK.search(self.text, begin + PIECE_CHARS)
            stop = blank.start() if blank else len(self.text)
            hashes, start, end = piece_words(self.text[begin:stop])
            parts.append((hashes, start + begin, end + begin))
            begin = stop
        self.hashes, self.starts, self.ends = map(np.concatenate, zip(*parts))
        self.bounds = np.searchsorted(self.starts, np.r_[0, np.cumsum([len(t) + 1 for t in lowered])])

    def between(self, first: int, last: int) -> list[str]:
        """The words from number ``first`` up to ``last``, without the punctuation around them."""
        if first >= last:
            return []
        return [w.strip(PUNCTUATION) for w in self.text[self.starts[first] : self.ends[last - 1]].split()]
