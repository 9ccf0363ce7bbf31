"""Words of many texts at once, as numpy arrays of hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased. Equal words always have equal 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_RANDOM = np.random.default_rng(20_011)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
STEP = np.uint64(0x9E3779B97F4A7C15)
BYTES_AT_ONCE = 1 << 20


@dataclass
class Words:
    """All words of ``n_texts`` texts in order; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def text(self, first: int, last: int) -> str:
        """The text from word ``first`` through word ``last``."""
        return self.data[self.starts[first]:self.ends[last]].tobytes().decode("utf-8", errors="replace")


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit changes about half of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array) -> Words:
    """Words of an Arrow string array; NULL counts as an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~SPACES[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    edges = offsets[offsets < len(data)]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    if len(data):
        after[-1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(_hash_words(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BYTES_AT_ONCE, "right")))
        low, lengths = starts[first], ends[first:last] - starts[first:last]
        at = starts[first:last] - low
        block = data[low:ends[last - 1]]
        place = np.arange(len(block)) - np.repeat(at, np.diff(np.append(at, len(block))))
        powers = np.cumprod(np.full(int(place.max()) + 1, STEP, np.uint64))
        values = np.where(SPACES[block], np.uint64(0), BYTE_VALUES[block] * powers[place])
        hashes[first:last] = mix(np.add.reduceat(values, at) + lengths.astype(np.uint64))
        first = last
    return hashes


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the bounds of each text's runs.

    A text with fewer words has one run, all its words; a text without words has none.
    """
    counts = np.diff(words.bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], n)
    left = np.repeat(words.bounds[1:], n) - first
    total = np.zeros(len(first), np.uint64)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    for k in range(size):
        total = mix(total * STEP + np.where(left > k, padded[first + k], np.uint64(0)))
    return total, bounds
