"""Finding licences in texts by matching them against licence notices and paragraphs of full licences.

All of them, called notices here, share one generalised suffix automaton over their words.  Reading a text through it
gives, at every word, the longest run up to there that occurs in some notice.  Long runs are chained
in the order they have in a notice, so an edited notice is still found by the share of it that
the chain covers.  Runs of a chain lie close together, so words scattered over a text are no notice.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.llm.licence_texts import NOTICES, PHRASES
from chanscope.llm.licence_wording import FULL_TEXTS
from chanscope.llm.text import ASCII_PUNCTUATION, Words, blocks

LONG = 4
COVERED = 0.8
#: Words of its own that a text may put between two runs of a notice.
GAP = 20
#: Shorter paragraphs of a full licence, mostly headings, say nothing by themselves.
PARAGRAPH_WORDS = 12


class NoticeAutomaton:
    """A suffix automaton over several word sequences; each state knows where its runs end."""

    def __init__(self, notices: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # notice -> place after the run's first occurrence there
        for n, notice in enumerate(notices):
            last = 0
            for at, word in enumerate(notice):
                last = self._extend(last, word)
                self.ends[last].setdefault(n, at + 1)
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            for n, at in self.ends[state].items():
                above = self.ends[self.link[state]]
                above[n] = min(above.get(n, at), at)

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, source: int, word: int) -> int:
        """The state for ``source`` and ``word`` alone, cut off from longer runs if need be."""
        target = self.next[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        shorter = self._state(self.length[source] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = shorter
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = shorter
            source = self.link[source]
        return shorter

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[int], least: int) -> Iterator[tuple[int, int, dict[int, int]]]:
        """Runs of ``least`` words or more that can't be extended: end in the text, length, ends in notices."""
        state = length = 0
        for at, word in enumerate([*words, -1]):
            if word not in self.next[state] and length >= least and (at == len(words) or grown):
                yield at, length, self.ends[state]
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            grown = word in self.next[state]
            if grown:
                state, length = self.next[state][word], length + 1


def chains(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """For each run (text start, notice start, length), the best chain that ends with it.

    A chain is given by the words that it covers and its ends in the text.  Its runs ascend in both, with at
    most ``GAP`` words between neighbours in the text; where two overlap in the notice, the overlap counts once.
    """
    best: list[tuple[int, int, int]] = []
    runs = sorted(runs)
    reach = GAP + max(length for _, _, length in runs)
    for i, (at, place, length) in enumerate(runs):
        top = (length, at, at + length)
        for j in range(i - 1, -1, -1):
            if runs[j][0] + reach < at:
                break
            before, start, _ = best[j]
            end = runs[j][1] + runs[j][2]
            if runs[j][1] < place and end < place + length and at - GAP - runs[j][2] <= runs[j][0] < at:
                top = max(top, (before + length - max(0, end - place), start, at + length))
        best.append(top)
    return best


class Scanner:
    """Notices and phrases as words, ready to be looked for."""

    def __init__(self, notices: dict[str, list[str]], phrases: dict[str, str]):
        texts = [(label, text) for label, held in notices.items() for text in held]
        words = Words(pa.array([text for _, text in texts], pa.large_string()), ASCII_PUNCTUATION)
        self.known = np.unique(words.hashes)
        ids = np.searchsorted(self.known, words.hashes)
        self.labels = [label for label, _ in texts]
        self.sizes = words.counts.tolist()
        cuts = [ids[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.automaton = NoticeAutomaton(cuts)
        self.pairs = np.unique([a * len(self.known) + b for one in cuts for a, b in zip(one, one[1:], strict=False)])
        self.phrases = [(label, Words(pa.array([text], pa.large_string()), ASCII_PUNCTUATION).hashes) for label, text in phrases.items()]

    def places(self, words: Words) -> list[tuple[str, np.ndarray]]:
        """For each phrase, the words at which it starts."""
        last = np.repeat(words.first[1:], words.counts)
        out = []
        for label, phrase in self.phrases:
            at = np.flatnonzero(words.hashes == phrase[0])
            at = at[at + len(phrase) <= last[at]]
            for k in range(1, len(phrase)):
                at = at[words.hashes[at + k] == phrase[k]]
            out.append((label, at))
        return out

    def spans(self, words: Words) -> dict[int, list[tuple[int, int, int, int]]]:
        """For each text with long runs, its runs as (notice, text start, notice start, length).

        Only stretches in which every pair of neighbours occurs in a notice are read, since no
        run of a notice lies outside of them.
        """
        ids = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
        ids[self.known[ids] != words.hashes] = -1
        joined = np.zeros(len(ids) + 1, bool)
        if len(ids):
            joined[1:-1] = (ids[:-1] >= 0) & (ids[1:] >= 0) & np.isin(ids[:-1] * len(self.known) + ids[1:], self.pairs)
            joined[words.first] = False
        edges = np.flatnonzero(np.diff(np.concatenate(([False], joined, [False])).astype(np.int8)))
        out: dict[int, list[tuple[int, int, int, int]]] = {}
        long = edges[1::2] - edges[::2] >= LONG - 1
        starts, ends = edges[::2][long] - 1, edges[1::2][long]
        owner = np.searchsorted(words.first, starts, "right") - 1
        for text, start, end in zip(owner.tolist(), starts.tolist(), ends.tolist(), strict=True):
            for at, length, found in self.automaton.matches(ids[start:end].tolist(), LONG):
                begin = start + at - length - int(words.first[text])
                out.setdefault(text, []).extend((n, begin, place - length, length) for n, place in found.items())
        return out

    def covered(self, runs: list[tuple[int, int, int, int]]) -> list[tuple[str, float, int, int]]:
        """Every place where a text holds a notice: label, share covered, and first and last word there.

        At least half of the words there are the notice's.  Of notices found in the same words only the
        one with most words covered counts.
        """
        by_notice: dict[int, list[tuple[int, int, int]]] = {}
        for n, *run in runs:
            by_notice.setdefault(n, []).append(tuple(run))
        found = [
            (-size, self.sizes[n], start, end, n)
            for n, held in by_notice.items()
            for size, start, end in chains(held)
            if size >= COVERED * self.sizes[n] and 2 * size >= end - start
        ]
        taken: list[tuple[int, int]] = []  # ascending, without overlaps
        out = []
        for size, whole, start, end, n in sorted(found):
            k = bisect_left(taken, (end,))
            if not k or taken[k - 1][1] <= start:
                taken.insert(k, (start, end))
                out.append((self.labels[n], min(1.0, -size / whole), start, end - 1))
        return out


@lru_cache(maxsize=1)
def _scanner() -> Scanner:
    notices = {label: list(held) for label, held in NOTICES.items()}
    for label, text in FULL_TEXTS.items():
        notices[label] += [p for p in text.split("\n\n") if len(p.split()) >= PARAGRAPH_WORDS]
    return Scanner(notices, PHRASES)


def scan(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in every text of ``docs`` (doc_id, text); null texts count as empty.

    ``n_base`` counts the places of all phrases and ``first_word`` and ``last_word`` are the smallest
    and largest word they start at, from 0 (null without one).  ``base_labels`` are theirs; ``labels``
    also has those of notices, listed in ``spans`` with the share covered; ``score`` is the largest share,
    or 1 where a phrase names the licence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner()
        for block in blocks(batches):
            words = Words(block.column("text"), ASCII_PUNCTUATION)
            named: dict[int, list[tuple[int, str]]] = {}
            for label, at in scanner.places(words):
                owner = np.searchsorted(words.first, at, "right") - 1
                for text, place in zip(owner.tolist(), (at - words.first[owner]).tolist(), strict=True):
                    named.setdefault(text, []).append((place, label))
            quoted = {text: scanner.covered(runs) for text, runs in scanner.spans(words).items()}
            rows = []
            for i, (key, n) in enumerate(zip(block.column("doc_id").to_pylist(), words.counts.tolist(), strict=True)):
                base, spans = named.get(i, []), quoted.get(i, [])
                places, labels = [p for p, _ in base], {label for _, label in base}
                rows.append(
                    {
                        "doc_id": key, "n_words": n, "n_base": len(base),
                        "first_word": min(places, default=None), "last_word": max(places, default=None),
                        "base_labels": ",".join(sorted(labels)), "labels": ",".join(sorted(labels | {x[0] for x in spans})),
                        "score": 1.0 if base else max((x[1] for x in spans), default=0.0),
                        "spans": [{"label": a, "share": b, "first": c, "last": d} for a, b, c, d in spans],
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, ROWS)

    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<label: string, share: double, first: long, last: long>>"
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


_SPAN = pa.struct([("label", pa.string()), ("share", pa.float64()), ("first", pa.int64()), ("last", pa.int64())])
ROWS = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(_SPAN)),
    ]
)
