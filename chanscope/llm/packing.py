"""Packing documents into training sequences of a fixed length.

Documents are encoded where they lie; only their lengths travel.  They are dealt to groups of
bounded size, and each group is packed on its own: best fit in descending order of length,
then a local search that swaps and moves documents between the sequences that still have room,
always towards a higher sum of squared fills, until sequences empty.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chanscope.llm.tables import stored
from chanscope.llm.text import blocks
from chanscope.llm.tokens import token_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces that one task packs together: each group wastes less than one sequence.
GROUP_PIECES = 100_000
#: Items of a sequence that the local search may exchange.
SWAPPED = 24


def pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut.  A null or empty text is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids, at = token_ids(block.column("text"), vocabulary, end_id)
            lengths = np.diff(at)
            counts = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(capacity, lengths[row] - start)
            low = at[row] + start
            held = memoryview(ids.tobytes())
            sums = [zlib.crc32(held[4 * a : 4 * b]) for a, b in zip(low.tolist(), (low + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


class Bins:
    """Sequences being filled: the items of each and the room it has left."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.items: list[list[int]] = []
        self.room: list[int] = []

    def best_fit(self) -> None:
        """Longest first, each item into the fullest sequence that has room for it."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms: list[int] = []  # rooms of sequences that aren't full, ascending and distinct
        for i in sorted(range(len(self.lengths)), key=lambda i: -self.lengths[i]):
            size = self.lengths[i]
            k = bisect_left(rooms, size)
            if k < len(rooms):
                room = rooms[k]
                b = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(k)
                self.items[b].append(i)
            else:
                room, b = self.capacity, len(self.items)
                self.items.append([i])
                self.room.append(room)
            self.room[b] = room - size
            if self.room[b]:
                if not by_room[self.room[b]]:
                    insort(rooms, self.room[b])
                by_room[self.room[b]].append(b)

    def _shift(self, b: int, out: tuple[int, ...], c: int, back: tuple[int, ...]) -> None:
        """Give sequence ``b``'s items ``out`` to ``c`` for its items ``back``."""
        moved = sum(self.lengths[i] for i in out) - sum(self.lengths[i] for i in back)
        for i in out:
            self.items[b].remove(i)
            self.items[c].append(i)
        for i in back:
            self.items[c].remove(i)
            self.items[b].append(i)
        self.room[b] += moved
        self.room[c] -= moved

    def _improve(self, b: int, others: list[int]) -> bool:
        """Take the exchange between ``b`` and a fuller sequence that raises the sum of squares most.

        A sequence that gives away ``d`` tokens net to one at least as full raises the sum by
        ``2 d (fill_c - fill_b + d)``, so the largest ``d`` that ``c`` has room for counts.
        """
        best: tuple[int, tuple] = (0, ())

        def parts(c: int) -> tuple[list, list]:
            held = self.items[c][:SWAPPED]
            pairs = [((i, j), self.lengths[i] + self.lengths[j]) for n, i in enumerate(held) for j in held[n + 1 :]]
            return [((i,), self.lengths[i]) for i in held], pairs

        singles, pairs = parts(b)
        for c in others:
            if c == b or self.room[c] > self.room[b] or not self.room[c]:
                continue
            gap, ahead = self.room[c], self.room[b] - self.room[c]
            one, two = parts(c)
            for outs, backs in ((singles, [((), 0), *one, *two]), (pairs, one)):
                for out, size in outs:
                    for back, less in backs:
                        d = size - less
                        if 0 < d <= gap and d * (ahead + d) > best[0]:
                            best = d * (ahead + d), (b, out, c, back)
        if best[1]:
            self._shift(*best[1])
        return bool(best[1])

    def local_search(self, wide: int = 32) -> None:
        """Empty the least filled sequences into the others, as far as exchanges allow.

        Each sequence with room is worked on in turn, least filled first, against the ``wide`` next
        fuller ones.  The sum of squared fills rises with every exchange, so the rounds end.  They
        also end once the items fill the fewest sequences that could hold them.
        """
        least = -(-sum(self.lengths) // self.capacity)
        moved = True
        while moved and sum(map(bool, self.items)) > least:
            moved = False
            open_ = sorted((b for b, room in enumerate(self.room) if 0 < room < self.capacity), key=lambda b: -self.room[b])
            for n, b in enumerate(open_):
                while self.items[b] and self._improve(b, open_[n + 1 : n + 1 + wide]):
                    moved = True


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece (with a ``length`` of at most ``capacity``) in a sequence.

    Adds ``sequence_id`` and ``offset``, the piece's place there; a sequence has no gaps.
    Equal lengths, repeated rows and null ids are placed like any others.  An empty table stays empty.
    """
    n = max(1, -(-pieces.count() // group_pieces))
    schema = StructType([*pieces.schema.fields, *(StructField(c, LongType()) for c in ("sequence_id", "offset"))])
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(n)).cast("int"))

    def place(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_pylist()
        bins = Bins(lengths, capacity)
        bins.best_fit()
        bins.local_search()
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        first = group["_group"][0].as_py() << 32
        for k, items in enumerate(x for x in bins.items if x):
            at = 0
            for i in items:
                sequence[i], offset[i] = first + k, at
                at += lengths[i]
        return group.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return dealt.groupBy("_group").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Encode, cut and pack every document; one row for each piece."""
    return pack(stored(pieces(docs, vocabulary, end_id, capacity), "pieces"), capacity)
