"""Byte-level BPE for whole texts, by an index of where each pair of symbols occurs.

Merges are not looked for word by word.  All distinct new words of a block are laid out in one
row of symbols, and an index maps each mergeable pair to all its positions.  Pairs are then
applied in ascending rank, each to all its positions at once; the neighbours' lists are updated
as symbols join.  A merge can only create pairs of a later rank, since they hold the new
symbol, so every rank is visited once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.llm.text import KnownWords, Words, blocks, per_text, spread


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable bytes of Latin-1 stand for themselves, the others for letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def _group(ranks: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each rank."""
    order = np.argsort(ranks, kind="stable")
    ranks, places = ranks[order], places[order]
    cuts = np.flatnonzero(np.diff(ranks)) + 1
    for rank, part in zip(ranks[np.concatenate(([0], cuts))].tolist() if len(ranks) else [], np.split(places, cuts), strict=False):
        yield rank, part


class PairMerges:
    """The merges of a vocabulary, applied to many words at once."""

    def __init__(self, merges: list[tuple[int, int]], results: list[int], n_ids: int):
        self.n_ids = n_ids
        left, right = np.array(merges, np.int64).reshape(-1, 2).T
        self.left, self.right, self.result = left, right, np.array(results, np.int64)
        keys = left * n_ids + right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 where it doesn't merge (an end of a word is -1)."""
        keys = left * self.n_ids + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], -1)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merge a row of symbols in which every word is followed by -1; merged-away ones become -2."""
        symbols = np.concatenate(([-1], symbols)).astype(np.int64)
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(ranks: np.ndarray, places: np.ndarray) -> None:
            held = ranks >= 0
            for rank, part in _group(ranks[held], places[held]):
                if rank not in index:
                    index[rank] = []
                    heappush(active, rank)
                index[rank].append(part)

        note(self.ranks(symbols[:-1], symbols[1:]), np.arange(len(symbols) - 1))
        while active:
            rank = heappop(active)
            lists = index.pop(rank)
            a, b = self.left[rank], self.right[rank]
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[(symbols[at] == a) & (symbols[after[at]] == b)]
            if a == b and len(at) > 1:  # in a run of one symbol, every other pair from its start
                chained = np.concatenate(([False], after[at[:-1]] == at[1:]))
                start = np.flatnonzero(~chained)
                at = at[(np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.result[rank], -2
            after[at] = after[gone]
            before[after[at]] = at
            previous, following = before[at], after[at]
            note(
                np.concatenate((self.ranks(symbols[previous], symbols[at]), self.ranks(symbols[at], symbols[following]))),
                np.concatenate((previous, at)),
            )
        return symbols[1:]


class ByteBPE:
    """Encoder and decoder for a byte-level BPE vocabulary file of the ``tokenizers`` library.

    Its special tokens hold no white space.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(vocabulary, encoding="utf-8") as held:
            model = json.load(held)["model"]
        tokenizer = Tokenizer.from_file(vocabulary)
        ids = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        added = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
        n_ids = max([*ids.values(), *added]) + 1
        self.merges = PairMerges([(ids[a], ids[b]) for a, b in pairs], [ids[a + b] for a, b in pairs], n_ids)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {text: i for i, text in added.items()}
        letters = byte_letters()
        self.id_of_letter = {letter: ids[letter] for letter in letters.values()}
        byte_of = {letter: b for b, letter in letters.items()}
        self.bytes_of = [b""] * n_ids
        for token, i in ids.items():
            self.bytes_of[i] = bytes(byte_of[x] for x in token)
        for i, text in added.items():
            self.bytes_of[i] = text.encode()
        self.known = KnownWords(self.encode_words)

    def _parts(self, word: str) -> list[str | int]:
        """A word's parts that merge on their own, as letters for bytes; special tokens as ids."""
        cuts = [(word.find(text), text) for text in self.special if text in word]
        if not cuts:
            return [part for part, _ in self.split(word)] if word else []
        at, text = min(cuts, key=lambda x: (x[0], -len(x[1])))
        return [*self._parts(word[:at]), self.special[text], *self._parts(word[at + len(text) :])]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word (with the white space before it)."""
        parts = [self._parts(word) for word in words]
        distinct = list(dict.fromkeys(x for one in parts for x in one if isinstance(x, str)))
        row = [i for part in distinct for i in (*map(self.id_of_letter.__getitem__, part), -1)]
        merged = self.merges.apply(np.array(row, np.int64))
        merged = merged[merged != -2]
        ends = np.flatnonzero(merged == -1)
        ids = merged.tolist()
        held: dict[str | int, list[int]] = {i: [i] for i in self.special.values()}
        start = 0
        for part, end in zip(distinct, ends.tolist(), strict=True):
            held[part] = ids[start:end]
            start = end + 1
        return [held[one[0]] if len(one) == 1 else [i for x in one for i in held[x]] for one in parts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's ids start (one more than texts)."""
        words = Words(texts, b"", fold_case=False, cut=before_spaces)
        ids, lengths = self.known.of(words)
        return ids, per_text(lengths, words.first)

    @cached_property
    def _tables(self) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]:
        """What each id stands for, as bytes and as decimal digits with a comma."""
        out = []
        for strings in (self.bytes_of, [b"%d," % i for i in range(len(self.bytes_of))]):
            lengths = np.fromiter(map(len, strings), np.int64, len(strings))
            out.append((np.frombuffer(b"".join(strings), np.uint8), np.cumsum(lengths) - lengths, lengths))
        return tuple(out)

    def _written(self, ids: np.ndarray, at: np.ndarray, table: int) -> Iterator[bytes]:
        held, starts, lengths = self._tables[table]
        for low in range(0, len(at) - 1, 256):  # a few texts at a time keep the places small
            high = min(low + 256, len(at) - 1)
            part = ids[at[low] : at[high]]
            sizes = lengths[part]
            joined = held[spread(starts[part], sizes)].tobytes()
            ends = np.concatenate(([0], np.cumsum(sizes)))[at[low : high + 1] - at[low]].tolist()
            yield from (joined[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))

    def decode(self, ids: np.ndarray, at: np.ndarray) -> Iterator[str]:
        """The text of each document's ids, special tokens included; broken UTF-8 is replaced."""
        return (x.decode("utf-8", "replace") for x in self._written(ids, at, 0))

    def digits(self, ids: np.ndarray, at: np.ndarray) -> Iterator[bytes]:
        """Each document's ids as decimal numbers joined by commas."""
        return (x[:-1] for x in self._written(ids, at, 1))


def before_spaces(data: np.ndarray) -> np.ndarray:
    """Cut before the white space that follows a word, where byte-level vocabularies always split.

    Only white space of ASCII starts a new part, and only if no white space of any kind stands
    before it: the vocabulary splits a run of white space by what follows the run.
    """
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & ~space[:-1]
    at = np.flatnonzero(cut)
    # Wider white space ends in a byte from 0x80 to 0xAF and never follows 0xC3, as accented letters do.
    wide = at[(data[at - 1] >= 0x80) & (data[at - 1] <= 0xAF) & (data[at - 2] != 0xC3)]
    for i in wide.tolist():
        cut[i] = not data[max(0, i - 3) : i].tobytes().decode("utf-8", "ignore")[-1:].isspace()
    return cut


@lru_cache(maxsize=2)
def byte_bpe(vocabulary: str) -> ByteBPE:
    """The vocabulary, loaded once in each worker process."""
    return ByteBPE(vocabulary)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text).

    Returns for each document its number of tokens and the digests of its ids (decimal, joined
    by commas) and of the text decoded from them.  Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(vocabulary)
        for block in blocks(batches):
            ids, at = bpe.encode(block.column("text"))
            sha = hashlib.sha256
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(np.diff(at)),
                    pa.array([sha(x).hexdigest() for x in bpe.digits(ids, at)], pa.string()),
                    pa.array([sha(x.encode()).hexdigest() for x in bpe.decode(ids, at)], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
