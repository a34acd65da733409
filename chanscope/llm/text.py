"""Texts as arrays: words, their hashes and their places, a few megabytes at a time.

Tasks receive Arrow batches of texts.  :func:`blocks` cuts them so that only a few
megabytes are worked on at once, however long the batch or the task's input is, and
:class:`Words` finds the words of a block straight in its UTF-8 bytes: which bytes belong
to words, where words start and end, and a 64-bit hash of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 19

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII that is neither a digit nor a letter.
ASCII_PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache
def byte_values(separators: bytes, fold_case: bool) -> np.ndarray:
    """One odd 64-bit value for each byte of a word, zero for separators.

    With ``fold_case`` the letters A to Z have the values of a to z.
    """
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_STEP)) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


@lru_cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        powers = np.full(n, np.uint64(base))
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span; starts and ends both ascend.

    It is a polynomial in the values, taken from running sums, so that its cost follows the
    bytes and not the number of spans.  Long inputs are taken in segments of whole spans.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SEGMENT_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        size = SEGMENT_BYTES
        while size < high - low + 1:
            size *= 2
        up, down = _powers(size)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[low:high] * up[: high - low], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def as_large(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Texts with 64-bit offsets; null texts become empty ones."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.large_string()), "")


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more than texts)."""
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return held, at - at[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or of one row if that is longer.

    The text column comes with 64-bit offsets and without nulls.
    """
    for batch in batches:
        k = batch.schema.get_field_index(column)
        batch = batch.set_column(k, column, as_large(batch.column(k)))
        _, at = raw_bytes(batch.column(k))
        i = 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


class Words:
    """The words of some texts: runs of bytes that are no separators.

    ``starts`` and ``ends`` are places in ``data``, all texts' bytes in a row; the words of
    text ``i`` are those from ``first[i]`` to before ``first[i + 1]``; ``hashes`` has one
    64-bit hash for each word, equal for equal words in every task and session.  ``cut`` may
    name further places, by a function of the bytes, at which a word ends and another starts.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = SPACES,
        fold_case: bool = True,
        cut: Callable[[np.ndarray], np.ndarray] | None = None,
    ):
        self.data, self.at = raw_bytes(texts)
        table = byte_values(separators, fold_case)
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.at] = True
        if len(self.data):
            inside = (table != 0)[self.data]
            edge[1:-1] |= inside[1:] != inside[:-1]
            if cut:
                edge[:-1] |= cut(self.data)
            self.starts = np.flatnonzero(edge[:-1] & inside)
            self.ends = np.flatnonzero(edge[1:] & inside) + 1
        else:
            self.starts = self.ends = np.zeros(0, np.int64)
        self.first = np.searchsorted(self.starts, self.at)
        self.hashes = span_hashes(table[self.data], self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text in the block."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def strings(self, which: np.ndarray) -> list[str]:
        held = self.data.tobytes()
        return [held[a:b].decode() for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist(), strict=True)]


def chains(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive words inside one text, and the word each starts at."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(n, np.uint64)
    for k in range(length):
        joined = joined * np.uint64(_STEP) + hashes[k : k + n]
    ends = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + length <= ends)
    return mix(joined[at]), at


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each span, one span after the other."""
    if not len(lengths):
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class KnownWords:
    """Values of distinct words, computed once and kept: an array of numbers for each word.

    ``compute`` gets the new words of a block and returns one sequence of numbers for each.
    When more than ``limit`` words are known they are forgotten, which bounds the memory and
    never changes a result.
    """

    def __init__(self, compute: Callable[[list[str]], list], dtype=np.uint32, limit: int = 1_200_000):
        self.compute, self.dtype, self.limit = compute, dtype, limit
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.flat = np.zeros(0, self.dtype)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int32)

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The values of all words in a row, and how many each word has."""
        codes, distinct = pd.factorize(words.hashes)
        order = np.argsort(distinct)
        distinct, rank = distinct[order], np.empty_like(order)
        rank[order] = np.arange(len(order))
        codes = rank[codes]
        if len(self.known) > self.limit:
            self._forget()
        place = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(place >= len(self.known))
        if len(self.known):
            new = np.flatnonzero(self.known[np.minimum(place, len(self.known) - 1)] != distinct)
        if len(new):
            seen_at = np.empty(len(distinct), np.int64)
            seen_at[codes[::-1]] = np.arange(len(codes))[::-1]
            found = self.compute(words.strings(seen_at[new]))
            length = np.fromiter(map(len, found), np.int32, len(found))
            start = len(self.flat) + np.cumsum(length, dtype=np.int64) - length
            self.flat = np.concatenate((self.flat, np.fromiter(chain.from_iterable(found), self.dtype, int(length.sum()))))
            self.start = np.insert(self.start, place[new], start)
            self.length = np.insert(self.length, place[new], length)
            self.known = np.insert(self.known, place[new], distinct[new])
            place = np.searchsorted(self.known, distinct)
        place = place[codes]
        length = self.length[place]
        return self.flat[spread(self.start[place], length)], length


def per_text(lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where each text's values start, given how many each of its words has (one more than texts)."""
    return np.concatenate(([0], np.cumsum(lengths)))[first]
