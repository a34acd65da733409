"""Rearranging documents so that a model learns to fill in a missing middle.

A document is cut at two random places into prefix, middle and suffix, and some of the documents are
written with the middle last, each part behind a mark.  Texts travel in pieces of a few thousand words,
keyed by document and place in the output.  One shuffle deals them to partitions that are sorted by
that key, so a task writes (and digests) even the longest document piece by piece.  To restore the
texts the same partitions are only sorted again, by the order of the parts in the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.llm.text import SPACES, Words, as_large, blocks, raw_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The parts of each form in output order, as numbers of the original's parts: prefix 0, middle 1, suffix 2.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
MARKS = np.array([PREFIX.encode(), MIDDLE.encode(), SUFFIX.encode()], object)
PIECE_UNITS = 4096
#: Two passes share a task, so each works on little at a time.
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 512


def _draws(ids: list, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each document, from a hash of its id."""
    hashes = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(b"".join(hashes), ">u4").reshape(-1, 4).astype(np.int64)


class _Units:
    """Texts as units: a word with the white space before it, or the white space that ends a text."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, SPACES)
        self.data, self.at = self.words.data, self.words.at
        last = np.append(self.words.ends, 0)[self.words.first[1:] - 1]
        tail = np.where(self.words.counts > 0, last, self.at[:-1]) < self.at[1:]
        self.counts = self.words.counts + tail
        self.chars = np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80)))

    def place(self, text: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The byte at which the first ``units`` units of each named text end."""
        inside = np.append(self.words.ends, 0)[np.minimum(self.words.first[text] + units - 1, len(self.words))]
        return np.where(units == 0, self.at[text], np.where(units > self.words.counts[text], self.at[text + 1], inside))


def _pieces(block: pa.RecordBatch, seed: int, rate: int, spm: int, size: int, first_row: int) -> pa.RecordBatch:
    """The output pieces of a block of documents."""
    texts = block.column("text")
    units, draws = _Units(texts), _draws(block.column("doc_id").to_pylist(), seed)
    n = units.counts
    marked = pc.match_substring_regex(texts, "<[PSM]>").to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= rate)
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < spm, "spm", "psm"))
    one, two = draws[:, 0] % (n + 1), draws[:, 1] % (n + 1)
    cuts = np.stack((np.zeros(len(n), np.int64), np.minimum(one, two), np.maximum(one, two), n), axis=1)

    text = np.concatenate((np.flatnonzero(plain), np.repeat(np.flatnonzero(~plain), 3)))
    part = np.array([p for f in form[~plain] for p in FORMS[f]], np.int64)
    whole = int(plain.sum())
    low = np.concatenate((np.zeros(whole, np.int64), cuts[text[whole:], part]))
    high = np.concatenate((n[plain], cuts[text[whole:], part + 1]))
    parts = np.maximum(1, -(-(high - low) // size))
    which = np.repeat(np.arange(len(parts)), parts)
    step = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
    owner = text[which]
    begin = units.place(owner, low[which] + step * size)
    end = units.place(owner, np.minimum(high[which], low[which] + (step + 1) * size))
    mark = np.where((step == 0) & (which >= whole), np.concatenate((np.full(whole, b"", object), MARKS[part]))[which], b"")
    held = units.data.tobytes()
    output = pa.array([m + held[a:b] for m, a, b in zip(mark, begin.tolist(), end.tolist(), strict=True)], pa.large_binary())

    total = np.bincount(owner, minlength=len(n))
    start = np.zeros(len(n), np.int64)  # a document's pieces lie in a row, in output order
    heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
    start[owner[heads]] = heads
    edges = units.chars[units.place(np.repeat(np.arange(len(n)), 4), cuts.ravel())].reshape(-1, 4)
    lengths = [pa.array(edges[:, i + 1] - edges[:, i], mask=plain) for i in (0, 1)]
    columns = {
        "doc_id": block.column("doc_id").take(pa.array(owner)),
        "row": pa.array(first_row + owner),
        "position": pa.array(np.arange(len(owner)) - start[owner]),
        "pieces": pa.array(total[owner]),
        "n": pa.array(n[owner]),
        "form": pa.array(form[owner].tolist(), pa.string()),
        "prefix_chars": lengths[0].take(pa.array(owner)),
        "middle_chars": lengths[1].take(pa.array(owner)),
        "text": output.cast(pa.large_string()).cast(pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _digested(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """Batches of sorted pieces with a column more: at each document's last piece, its texts' SHA-256."""
    current, seen, state = None, 0, hashlib.sha256()
    for batch in (b.slice(i, BLOCK_ROWS) for b in batches for i in range(0, len(b), BLOCK_ROWS)):
        key = np.stack([batch.column(c).to_numpy() for c in ("task", "row")], axis=1)
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
        data, at = raw_bytes(as_large(batch.column("text")))
        held, pieces = memoryview(data), batch.column("pieces").to_numpy()
        digests = np.full(len(batch), None, object)
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)], strict=True):
            if current != (mine := (int(key[a, 0]), int(key[a, 1]))):
                current, seen, state = mine, 0, hashlib.sha256()
            state.update(held[at[a] : at[b]])
            seen += b - a
            if seen == pieces[a]:
                digests[b - 1] = state.hexdigest()
        yield batch.append_column(name, pa.array(digests, pa.string()))


COLUMNS = "row long, position long, pieces long, n long, form string, prefix_chars long, middle_chars long, text string, task int"


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm: int = 80, piece_units: int = PIECE_UNITS) -> DataFrame:
    """The rearranged texts of ``docs`` (doc_id, text) in pieces; a document's pieces follow each other.

    ``rate`` percent of the documents are rearranged, of these ``spm`` percent with the suffix first and
    the others with the prefix first.  Cuts and form follow from a hash of ``seed`` and ``doc_id``.

    A document's output is the ``text`` of its pieces by ``position``.  Each piece also has ``task`` and
    ``row``, which tell its document from others, the number of the document's ``pieces``, the ``part``
    it belongs to, and of the document the units ``n`` (words), the ``form`` (``plain``, ``psm`` or
    ``spm``) and the characters of prefix and middle.  The last one has the output's ``output_sha256``.

    Empty and null texts are one empty piece.  Texts that hold a mark stay plain, as they could not be
    restored.  Repeated and null ids are documents of their own.  Other columns are left out.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, task = 0, TaskContext.get().partitionId()
        for block in blocks(batches, size=BLOCK_BYTES):
            pieces = _pieces(block, seed, rate, spm, piece_units, done)
            done += len(block)
            yield pieces.append_column("task", pa.array(np.full(len(pieces), task, np.int32)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = ""
        for batch in _digested(batches, "output_sha256"):
            # A piece belongs to the last mark before it in the output.
            opened = pc.utf8_slice_codeunits(batch.column("text"), 0, 3).to_numpy(zero_copy_only=False)
            first = batch.column("position").to_numpy() == 0
            known = np.isin(opened, [PREFIX, SUFFIX, MIDDLE]) & (batch.column("form").to_numpy(zero_copy_only=False) != "plain")
            latest = np.maximum.accumulate(np.where(known | first, np.arange(len(batch)), -1))
            part = np.where(latest < 0, before, np.where(known, opened, "")[latest])
            before = part[-1]
            yield batch.append_column("part", pa.array(part, pa.string()))

    pieces = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {key}, {COLUMNS}")
    dealt = pieces.repartition("doc_id", "task").sortWithinPartitions("doc_id", "task", "row", "position")
    return dealt.mapInArrow(write, f"doc_id {key}, {COLUMNS}, output_sha256 string, part string")


def restore(output: DataFrame) -> DataFrame:
    """The original texts, in pieces, from the pieces that :func:`fill_in_middle` returns.

    A document's original is the ``text`` of its pieces in the order of the rows.  The last one has
    ``restored_sha256`` and the ``output_sha256`` of the rearranged text.  ``output`` must still be dealt as
    it was returned; after storing it, repartition it by ``doc_id`` and ``task`` first.
    """
    order = F.when(F.col("part") == MIDDLE, 1).when(F.col("part") == SUFFIX, 2).otherwise(0)
    opened = (F.col("part") != "") & F.startswith("text", F.col("part"))
    parts = output.withColumn("text", F.when(opened, F.substring("text", len(PREFIX) + 1, 2**31 - 1)).otherwise(F.col("text")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = None
        for batch in _digested(batches, "restored_sha256"):
            known = batch.column("output_sha256").to_pylist()
            ended = batch.column("restored_sha256").is_valid().to_numpy(zero_copy_only=False)
            for i, digest in enumerate(known):
                written = digest or written
                known[i] = written if ended[i] else None
            yield batch.set_column(batch.schema.get_field_index("output_sha256"), "output_sha256", pa.array(known, pa.string()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.schema)
    ordered = parts.sortWithinPartitions("doc_id", "task", "row", order, "position")
    return ordered.mapInArrow(digest, f"{schema}, restored_sha256 string")
