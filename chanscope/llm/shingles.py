"""Word shingles of texts as sorted sets of 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from chanscope.llm.text import SPACES, Words, chains, mix

WIDTH = 5


def shingles(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, ASCII letters in lower case, text by text.

    A text with fewer words has one shingle of all of them, a text without words none.
    Returns the hashes in a row and where each text's start (one more than texts).
    """
    words = Words(texts, SPACES)
    counts = words.counts
    held = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.concatenate(([0], np.cumsum(held)))
    out = np.empty(int(at[-1]), np.uint64)
    hashes, starts = chains(words.hashes, words.first, width)
    long = np.repeat(counts >= width, held)
    out[long] = hashes
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        joined = np.full(len(short), np.uint64(n))
        for k in range(n):
            joined = mix(joined + words.hashes[words.first[short] + k])
        out[at[short]] = joined
    return out, at


def sets(hashes: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The distinct hashes of each text, ascending."""
    return [np.unique(hashes[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


def signatures(hashes: np.ndarray, at: np.ndarray, size: int, seed: int = 1, chunk: int = 1 << 15) -> np.ndarray:
    """MinHash signatures: one row of ``size`` 32-bit minima for each text that has shingles."""
    random = mix(np.arange(1, 2 * size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * seed))
    flips, factors = random[:size], random[size:] | np.uint64(1)
    full = np.flatnonzero(np.diff(at))
    starts, ends = at[full], at[full + 1]
    out = np.empty((len(full), size), np.uint32)
    i = 0
    while i < len(full):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + chunk, "right")))
        part, low = hashes[starts[i] : ends[j - 1]], starts[i:j] - starts[i]
        held = np.empty_like(part)
        for k in range(size):
            np.bitwise_xor(part, flips[k], out=held)
            np.multiply(held, factors[k], out=held)
            out[i:j, k] = np.minimum.reduceat(held, low) >> np.uint64(32)
        i = j
    return out
