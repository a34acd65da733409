"""Document fingerprints from chains of content words that follow common words.

Articles and forms of "to be" are frequent in prose and rare in menus, tables and boilerplate.
Each one found is an anchor; it and the next few content words make a signature.  A fingerprint is
the set of a text's signatures.  Stretches without an anchor, as in tables, get one every few words.

Two fingerprints are compared by the Jaccard similarity of their sets.  Sets are told apart by
length first: if their lengths alone rule out the least similarity asked for, they aren't compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chanscope.llm.text import ASCII_PUNCTUATION, Words, as_large, blocks, mix

#: Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = (
    "a an the is are was were "
    "der die das ein eine ist sind war "
    "le la les un une est sont "
    "el los las una es son"
).split()
CHAIN = 3
GAP = 8


@lru_cache(maxsize=1)
def _anchor_hashes() -> np.ndarray:
    return np.unique(Words(pa.array([" ".join(ANCHORS)], pa.large_string()), ASCII_PUNCTUATION).hashes)


def signature_sets(texts: pa.Array, chain: int = CHAIN, gap: int = GAP) -> list[np.ndarray]:
    """The signatures of each text, ascending.

    Near the end of a text chains are shorter.  A text with common words only has one signature of
    all of them, a text without words one of its characters, and an empty text none.
    """
    words = Words(texts, ASCII_PUNCTUATION)
    n = len(words)
    common = np.isin(words.hashes, _anchor_hashes())
    place = np.arange(n)
    begins = np.repeat(words.first[:-1], words.counts)
    last_anchor = np.maximum(np.maximum.accumulate(np.where(common, place, 0)), begins) if n else place
    anchors = np.flatnonzero((place - last_anchor) % gap == 0)
    content = np.flatnonzero(~common)
    ends = np.repeat(words.first[1:], words.counts)[anchors]
    after = np.searchsorted(content, anchors + common[anchors])
    signature = np.where(common[anchors], words.hashes[anchors], 0)
    found = np.zeros(len(anchors), bool)
    for k in range(chain):
        at = np.minimum(after + k, max(0, len(content) - 1))
        here = (after + k < len(content)) & (content[at] < ends) if len(content) else found
        signature = np.where(here, mix(signature + words.hashes[content[at]]) if len(content) else signature, signature)
        found |= here
    anchors, signature = anchors[found], signature[found]
    cuts = np.searchsorted(anchors, words.first).tolist()
    out = []
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if b > a:
            out.append(np.unique(signature[a:b]))
            continue
        held = words.hashes[words.first[i] : words.first[i + 1]]
        if not len(held):
            held = words.data[words.at[i] : words.at[i + 1]].astype(np.uint64)
        steps = np.arange(len(held), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        out.append(mix(mix(held + steps).sum(dtype=np.uint64, keepdims=True)) if len(held) else held)
    return out


def pruned_jaccard(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """The similarity of two ascending sets, or 0 where it is under ``least``; empty sets are alike.

    Lengths bound the similarity: sets of lengths further apart than ``least`` allows are skipped.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    alike = shared / (small + large - shared)
    return alike if alike >= least else 0.0


def written(signatures: np.ndarray) -> str:
    """A fingerprint as text: its signatures in ascending order, 16 hexadecimal digits each."""
    return signatures.astype(">u8").tobytes().hex()


def compare_texts(rows: DataFrame, text: str, others: list[str], least: float = 0.01) -> DataFrame:
    """Fingerprint a text column and compare it with other text columns of the same row.

    Adds ``fingerprint`` and, for each other column ``x``, ``x_fingerprint`` and ``x_likeness`` (0 to 1)
    in place of the texts; all further columns stay.  Null texts count as empty.
    """
    columns = [text, *others]
    kept = [c for c in rows.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            sets = [signature_sets(as_large(block.column(c))) for c in columns]
            out = [*(block.column(c) for c in kept), pa.array(map(written, sets[0]), pa.string())]
            for held in sets[1:]:
                alike = [pruned_jaccard(a, b, least) for a, b in zip(sets[0], held, strict=True)]
                out += [pa.array(map(written, held), pa.string()), pa.array(alike, pa.float64())]
            names = [name for c in others for name in (f"{c}_fingerprint", f"{c}_likeness")]
            yield pa.RecordBatch.from_arrays(out, [*kept, "fingerprint", *names])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema]
    added = ["fingerprint string", *(x for c in others for x in (f"`{c}_fingerprint` string", f"`{c}_likeness` double"))]
    return rows.select(*kept, *columns).mapInArrow(run, ", ".join([*fields, *added]))
