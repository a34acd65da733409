"""Removing passages that repeat earlier text, found by winnowing over runs of words.

From each document the hashes of all runs of ``NOISE`` words are taken, and of these only the
smallest in each stretch of at most ``GUARANTEE`` words.  Equal passages select equal runs wherever
they start, so a passage of ``GUARANTEE`` words or more is always noticed, and nothing below
``NOISE`` words ever is.

Selected runs that stood earlier in the corpus (by ``doc_id``, then place) are deleted.  They follow
each other without a gap inside a repeated passage, but may miss its first and last words.  So around
the ends of what they cover every run is compared, and the passage goes from its first word to its
last.  The earliest copy stays.

Menus and notices of short lines have fewer words.  They are found by the hashes of every ``LINES`` lines
that follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanscope.llm.tables import stored
from chanscope.llm.text import SPACES, Words, blocks, mix, span_hashes

NOISE = 25
GUARANTEE = 50
LINES = 5
#: Up to this many documents with passages to look at closely, the others' texts are not shuffled for it.
MAX_BROADCAST_DOCS = 5_000_000


def _left(words: Words) -> np.ndarray:
    """For each word, how many words its text has from there on."""
    return np.repeat(words.first[1:], words.counts) - np.arange(len(words))


def selected_runs(words: Words, noise: int, among: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``noise`` words that have the smallest hash of some ``among`` neighbours: first word and hash."""
    left = _left(words)
    at = np.flatnonzero(left >= noise)
    hashes = span_hashes(words.hashes, at, at + noise)
    best, width = np.arange(len(at)), 1
    while width < among:  # best[i] is the smallest of the ``width`` runs from i on
        step = min(width, among - width)
        here, there = best[:-step], best[step:]
        best, width = np.where(hashes[there] < hashes[here], there, here), width + step
    chosen = np.unique(best[left[at[: len(best)]] >= noise + among - 1])
    return at[chosen], hashes[chosen]


def line_runs(words: Words, lines: int, below: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every ``lines`` lines in a row that have fewer than ``below`` words: first word, hash and number of words.

    Lines without words don't count.
    """
    breaks = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
    opens = np.append(True, breaks[1:] != breaks[:-1]) if len(words) else np.zeros(0, bool)
    opens[words.first[:-1][words.counts > 0]] = True
    first = np.append(np.flatnonzero(opens), len(words))
    if len(first) <= lines:
        return (np.zeros(0, np.int64),) * 3
    low, high = first[:-lines], first[lines:]
    text_end = words.first[np.searchsorted(words.first, low, "right")]
    short = (high <= text_end) & (high - low < below)
    low, high = low[short], high[short]
    return low, mix(span_hashes(words.hashes, low, high)), high - low


def _covered(words: Words, spans: pa.Array) -> np.ndarray:
    """Which words lie in the spans listed for their text; spans may reach beyond the text."""
    counts = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    begin, end = np.repeat(words.first[:-1], counts), np.repeat(words.first[1:], counts)
    low, length = np.divmod(spans.flatten().to_numpy(), SIZES)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, np.minimum(begin + low, end), 1)
    np.add.at(depth, np.minimum(begin + low + length, end), -1)
    return np.cumsum(depth)[:-1] > 0


def _rows(block: pa.RecordBatch, keys: list[str], words: Words, at: np.ndarray, hashes: np.ndarray, size: np.ndarray | int) -> pa.RecordBatch:
    """Runs as rows; the first word and the number of words share one column, as shuffled rows should be narrow."""
    owner = np.searchsorted(words.first, at, "right") - 1
    spot = (at - words.first[owner]) * SIZES + size
    columns = [*(block.column(c).take(pa.array(owner)) for c in keys), pa.array(hashes.view(np.int64)), pa.array(spot)]
    return pa.RecordBatch.from_arrays(columns, [*keys, "run", "spot"])


#: More than the words of any run.
SIZES = 1024


def _repeats(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Runs that occur more than once, with the place where each stands first; one shuffle serves both sides."""
    dealt = runs.repartition("run")
    first = dealt.groupBy("run").agg(F.min(F.struct(*keys, "spot")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return dealt.join(first, "run")


def _without(texts: pa.Array, cuts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text without the words in its cuts and the white space after them, and how many words went."""
    words = Words(texts, SPACES)
    gone = _covered(words, cuts)
    upto = np.append(words.starts[1:], len(words.data))
    last = words.first[1:][words.counts > 0]
    upto[last - 1] = words.at[1:][words.counts > 0]
    edges = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(edges, words.starts[gone], 1)
    np.add.at(edges, upto[gone], -1)
    kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
    at = np.concatenate(([0], np.cumsum(kept)))[words.at]
    left = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(words.data[kept])])
    return left.cast(pa.string()), np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])


def remove_repeated_passages(docs: DataFrame, noise: int = NOISE, guarantee: int = GUARANTEE, lines: int = LINES) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without passages that repeat earlier text.

    Adds ``removed_words``; a column of that name gives way.  White space after a deleted passage goes with
    it.  Where a text goes on repeating itself without a pause, its first ``noise`` words stay.  Documents stay
    in the table even if nothing is left of their text.  Null texts stay null.  Documents with the same
    ``doc_id`` follow each other in a fixed order; rows that are equal in both count as one document and
    keep the same text.  Rows with a null ``doc_id`` have no place in the order and stay as they are.
    """

    among = min(noise, guarantee - noise + 1)
    # Rows that share an id are told apart by their texts.
    ids_repeat = not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()
    keys = ["doc_id", "twin"] if ids_repeat else ["doc_id"]
    schema = f"doc_id long, {'twin int, ' if ids_repeat else ''}run long, spot long"

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words(block.column("text"), SPACES)
            yield _rows(block, keys, words, *selected_runs(words, noise, among), noise)
            yield _rows(block, keys, words, *line_runs(words, lines, guarantee))

    def look_closely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words(block.column("text"), SPACES)
            at = np.flatnonzero(_covered(words, block.column("_near")) & (_left(words) >= noise))
            yield _rows(block, keys, words, at, span_hashes(words.hashes, at, at + noise), noise)

    keyed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("twin"), "text").select(*keys, "text")
    repeated = stored(_repeats(keyed.mapInArrow(select, schema), keys), "repeated-runs")
    later = F.struct(*keys, "spot") > F.col("first")
    low, size = F.expr(f"spot div {SIZES}").cast("int"), F.expr(f"spot % {SIZES}").cast("int")
    by_words = repeated.where(size == noise).withColumn("low", low)
    order = Window.partitionBy(*keys).orderBy("low")
    ends = (
        by_words.where(later)
        .select("run", (F.col("low") - F.lag("low").over(order)).alias("before"), (F.lead("low").over(order) - F.col("low")).alias("after"))
        .groupBy("run")
        .agg(*(F.max(F.when(F.coalesce(F.col(x) > noise, F.lit(True)), among - 1).otherwise(0)).alias(x) for x in ("before", "after")))
        .where("before + after > 0")
    )
    start = F.greatest(F.col("low") - F.col("before"), F.lit(0)).cast("long")
    near = by_words.join(ends, "run").groupBy(*keys).agg(F.collect_list(start * SIZES + F.col("low") + F.col("after") + 1 - start).alias("_near"))
    near = stored(near, "places-to-look-at")
    candidates = keyed
    if near.count() <= MAX_BROADCAST_DOCS:
        candidates = keyed.join(F.broadcast(near.select("doc_id").distinct()), "doc_id", "left_semi")
    close = stored(candidates.join(near.hint("merge"), keys).select(*keys, "text", "_near").mapInArrow(look_closely, schema), "close-runs")
    # A run that overlaps its own first copy only loses what lies beyond that copy.
    own = F.struct(*[F.col(f"first.{k}") for k in keys]) == F.struct(*keys)
    first_end = F.expr(f"first.spot div {SIZES} + first.spot % {SIZES}").cast("int")
    begin = F.when(own, F.greatest(low, first_end)).otherwise(low).cast("long")
    cuts = (
        repeated.unionByName(_repeats(close, keys))
        .where(later)
        .select(*[F.col(k).alias(f"_{k}") for k in keys], begin.alias("begin"), (low + size).alias("end"))
        .where("begin < end")
        .groupBy(*[f"_{k}" for k in keys])
        .agg(F.collect_list(F.col("begin") * SIZES + F.col("end") - F.col("begin")).alias("_cuts"))
        .hint("merge")
    )
    same = F.col("_doc_id") == F.col("doc_id").cast("long")
    if ids_repeat:
        same &= F.col("_twin") == F.hash("text")
    columns = [c for c in docs.columns if c != "removed_words"]
    rows = docs.join(cuts, same, "left").select(*columns, "_cuts")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            missing = batch.column("text").is_null()
            done = 0
            for block in blocks([batch]):
                text, removed = _without(block.column("text"), block.column("_cuts"))
                text = pc.if_else(missing.slice(done, len(block)), pa.scalar(None, pa.string()), text)
                done += len(block)
                held = [text if c == "text" else block.column(c) for c in columns]
                yield pa.RecordBatch.from_arrays([*held, pa.array(removed, pa.int64())], [*columns, "removed_words"])

    schema = docs.select(*(F.col(c).cast("string").alias(c) if c == "text" else c for c in columns)).withColumn("removed_words", F.lit(0).cast("long")).schema
    return rows.mapInArrow(clean, schema)
