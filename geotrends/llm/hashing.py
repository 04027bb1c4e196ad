"""Vectorised word hashing over blocks of UTF-8 text.

Words are runs of bytes other than space and the control characters 9 to 13; letters A-Z
count as a-z. A word's hash is a polynomial over its bytes, so the hashes of a whole block
come from one running sum instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Arrays over one block stay in the processor's cache.
BLOCK_BYTES = 200_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0x5851F42D4C957F2D)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * MULTIPLIER)
    values[65:91] = values[97:123]
    return values


BYTE_VALUES = _byte_values()
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    made = []
    for base in (int(BASE), pow(int(BASE), -1, 1 << 64)):
        row = np.full(count, base, dtype=np.uint64)
        row[0] = 1
        made.append(np.cumprod(row, dtype=np.uint64))
    return made[0], made[1]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the base and of its inverse modulo 2^64."""
    up, back = _powers(max(2 * BLOCK_BYTES, 1 << (count - 1).bit_length()))
    return up[:count], back[:count]


class Block:
    """The words of several texts.

    ``data`` holds the texts' bytes with a line feed after each one. ``starts`` and ``ends``
    are the words' byte positions, and the words of text ``i`` are
    ``first[i]`` up to, not including, ``first[i + 1]``.
    """

    def __init__(self, texts: list[bytes | None]):
        parts = [text or b"" for text in texts]
        self.data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
        space = IS_SPACE[self.data]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        lengths = np.fromiter((len(part) + 1 for part in parts), dtype=np.int64, count=len(parts))
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        self.first = np.searchsorted(self.starts, self.bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        up, back = powers(len(self.data))
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * up, out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * back[self.starts])


def shingle_hashes(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the bounds of each text's part.

    A text with fewer words gives one hash of its whole word sequence; one without words
    gives none.
    """
    with np.errstate(over="ignore"):
        return _shingle_hashes(block, size)


def _shingle_hashes(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = block.word_hashes()
    counts = block.counts
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(made)])
    hashes = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for offset in range(size):
        hashes = hashes * MULTIPLIER + words[offset:offset + len(hashes)]
    text = np.repeat(np.arange(len(counts)), made)
    start = block.first[text] + np.arange(bounds[-1]) - bounds[text]
    out = hashes[np.minimum(start, max(0, len(hashes) - 1))] if len(hashes) else np.zeros(len(start), dtype=np.uint64)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        whole = np.uint64(counts[i])
        for word in words[block.first[i]:block.first[i + 1]]:
            whole = whole * MULTIPLIER + word
        out[bounds[i]] = whole
    return mix(out), bounds


def blocks(texts: list[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about ``limit`` bytes, at least one text each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"") + 1
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
