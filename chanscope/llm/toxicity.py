"""Toxicity by the nearest labelled examples, with the examples as evidence.

Texts are TF-IDF vectors over terms that tell the labels apart: words and the beginnings of longer
words.  All other words of a text share one further term, so that a single harsh word in a long
text weighs little.  The examples with the highest cosine vote, closer ones more.

They are found exactly in an inverted index whose examples lie in blocks.  The largest weight that
each term has in a block bounds the block's cosines; blocks that can't hold a nearest example are
never scored.  The index is built from a bounded number of examples and sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.llm.tables import annotate
from chanscope.llm.text import ASCII_PUNCTUATION, Words, blocks, byte_values, mix, span_hashes, spread

#: Labelled examples of each class that the index may hold.
EXAMPLES = 2_500
#: Chi-squared from which a term tells the labels apart; chance alone reaches it once in 10,000 terms.
SIGNIFICANT = 15
STEMS = (6, 7)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all terms (words and beginnings of longer words), their texts, and each text's number of words."""
    words = Words(texts, ASCII_PUNCTUATION)
    values = byte_values(ASCII_PUNCTUATION, True)[words.data]
    owner = words.owner()
    hashes, owners = [words.hashes], [owner]
    for n in STEMS:
        long = np.flatnonzero(words.ends - words.starts > n)
        hashes.append(mix(span_hashes(values, words.starts[long], words.starts[long] + n) + np.uint64(n)))
        owners.append(owner[long])
    return np.concatenate(hashes), np.concatenate(owners), words.counts


class Vocabulary:
    """The chosen terms and their inverse document frequencies."""

    def __init__(self, hashes: np.ndarray, idf: np.ndarray | None = None):
        self.hashes = np.sort(hashes)
        self.idf = np.ones(len(hashes)) if idf is None else idf

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of each chosen term that a text holds, by text; and each text's words."""
        hashes, owner, n_words = terms(texts)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        known = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        keys, times = np.unique(owner[known] * max(1, len(self.hashes)) + at[known], return_counts=True)
        return keys // max(1, len(self.hashes)), keys % max(1, len(self.hashes)), times, n_words

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors as text, term and weight, by text; the last term stands for all other words."""
        text, term, times, n_words = self.counts(texts)
        n = len(n_words)
        text, term = np.concatenate((text, np.arange(n))), np.concatenate((term, np.full(n, len(self.hashes))))
        weight = np.concatenate((np.log1p(times) * self.idf[term[:-n] if n else term], np.log1p(n_words + 1)))
        order = np.argsort(text, kind="stable")
        text, term, weight = text[order], term[order], weight[order]
        length = np.sqrt(np.bincount(text, weight**2, n))
        return text, term, weight / length[text]


def choose_terms(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """All terms whose presence tells the labels apart, by the chi-squared statistic."""
    hashes, owner, _ = terms(texts)
    held = pd.DataFrame({"term": hashes, "text": owner}).drop_duplicates()
    held["toxic"] = toxic[held["text"]]
    counts = held.groupby("term")["toxic"].agg(["sum", "count"])
    n, t = len(toxic), int(toxic.sum())
    a, df = counts["sum"].to_numpy(float), counts["count"].to_numpy(float)
    expected = df * t / n
    chi = (a - expected) ** 2 / np.maximum(expected * (1 - t / n) * (1 - df / n), 1e-9)
    return counts.index.to_numpy(np.uint64)[(df >= 3) & (chi > SIGNIFICANT)]


class BlockMaxIndex:
    """Examples by term, with the largest weight of each term in each block of examples."""

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, n_terms: int, size: int = 64):
        self.n = int(example.max()) + 1 if len(example) else 0
        self.size, self.n_blocks = size, -(-self.n // size)
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        places = np.arange(n_terms * self.n_blocks + 1)
        self.at = np.searchsorted(term[order] * self.n_blocks + self.example // size, places)
        self.most = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self.most, (term, example // size), weight)

    def cosines(self, term: np.ndarray, weight: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Cosines with the examples of some blocks; 0 for all others."""
        lists = (term[:, None] * self.n_blocks + inside).ravel()
        lengths = self.at[lists + 1] - self.at[lists]
        held = spread(self.at[lists], lengths)
        return np.bincount(self.example[held], self.weight[held] * np.repeat(np.repeat(weight, len(inside)), lengths), self.n)

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine and their cosines; among equals the first ones.

        The blocks with the highest bounds are scored first.  Of the others, only those whose bound
        reaches the ``k``-th cosine found there can change the result.
        """
        k = min(k, self.n)
        bound = weight @ self.most[term]
        order = np.argsort(-bound, kind="stable")
        first = -(-2 * k // self.size)
        scores = self.cosines(term, weight, order[:first])
        least = np.partition(scores, self.n - k)[self.n - k] - 1e-9
        rest = order[first:][bound[order[first:]] >= least]
        if len(rest):
            scores += self.cosines(term, weight, rest)
        scores = scores.round(9)
        reach = np.partition(scores, self.n - k)[self.n - k]
        near = np.flatnonzero(scores >= reach)
        best = near[np.argsort(-scores[near], kind="stable")[:k]]
        return best, scores[best]


class Judge:
    """Examples, their labels and what each stands for, ready to vote."""

    def __init__(self, vocabulary: Vocabulary, index: BlockMaxIndex, ids: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray):
        self.vocabulary, self.index, self.ids, self.toxic, self.stands_for = vocabulary, index, ids, toxic, stands_for

    def score(self, term: np.ndarray, weight: np.ndarray, k: int = 25) -> tuple[float, list[int]]:
        """The votes' share for toxic, and the nearest examples of the winning side."""
        near, cosine = self.index.nearest(term, weight, k)
        votes = self.stands_for[near] * np.maximum(cosine, 1e-6) ** 4
        share = float((votes * self.toxic[near]).sum() / votes.sum())
        side = near[self.toxic[near] == (share >= 0.5)]
        return share, self.ids[side[:3]].tolist()


def learn(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Judge | None:
    """Build the index from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 1 or 0.

    At most ``examples`` of each class are taken, in an order by hash of their ids; each stands for
    its share of the class.  Document frequencies are counted over all of ``docs``.  Without examples
    of both classes there is nothing to learn, and the result is None.  An id that several rows share is
    one example, with the greatest of their texts; a null id is none.
    """
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = marked.join(docs.select("doc_id"), "doc_id", "left_semi")
    sizes = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    picked = [marked.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    sample = sample.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max("text").alias("text")).toPandas()
    sample = sample.sort_values("doc_id", ignore_index=True)
    toxic = sample["toxic"].to_numpy() == 1
    texts = pa.array(sample["text"].fillna(""), pa.large_string())
    vocabulary = Vocabulary(choose_terms(texts, toxic))
    known = vocabulary.hashes

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(len(known) + 1, np.int64), 0
        for block in blocks(batches):
            _, term, _, _ = Vocabulary(known).counts(block.column("text"))
            held += np.bincount(term, minlength=len(held))[: len(held)]
            n += len(block)
        held[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["term", "n"])

    summed = docs.select("text").mapInArrow(holding, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = summed.sort_values("term")["n"].to_numpy(float)
    vocabulary.idf = np.append(np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1, 1.0)
    example, term, weight = vocabulary.vectors(texts)
    # Examples with the same leading term lie together, which keeps the blocks' bounds tight.
    lead = np.full(len(toxic), -1)
    strongest = np.argsort(weight * (term < len(known)), kind="stable")
    lead[example[strongest]] = term[strongest]
    order = np.argsort(lead, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    index = BlockMaxIndex(place[example], term, weight, len(known) + 1)
    stands_for = np.where(toxic, sizes[1] / max(1, toxic.sum()), sizes[0] / max(1, (~toxic).sum()))
    return Judge(vocabulary, index, sample["doc_id"].to_numpy(np.int64)[order], toxic[order], stands_for[order])


def score(docs: DataFrame, judge: Judge | None, threshold: float = 0.3, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with a toxicity ``score`` from 0 to 1 for every text.

    ``predicted`` is 1 from ``threshold`` on.  ``evidence`` has the ids of the nearest examples on the
    winning side.  Null and empty texts are scored like any text without telling terms.  Without a
    judge every score is 0.  ``keep`` names the columns to carry along.
    """
    known: dict[bytes, tuple[float, list[int]]] = {}

    def judged(term: np.ndarray, weight: np.ndarray) -> tuple[float, list[int]]:
        key = term.tobytes() + weight.tobytes()
        if key not in known:
            if len(known) > 50_000:
                known.clear()
            known[key] = judge.score(term, weight)
        return known[key]

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [(0.0, [])] * len(texts)
        if judge:
            text, term, weight = judge.vocabulary.vectors(texts)
            at = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
            found = [judged(term[low:high], weight[low:high]) for low, high in zip(at[:-1], at[1:], strict=True)]
        return [
            pa.array([x for x, _ in found], pa.float64()),
            pa.array([int(x >= threshold) for x, _ in found], pa.int32()),
            pa.array([x for _, x in found], pa.list_(pa.int64())),
        ]

    return annotate(docs, "score double, predicted int, evidence array<long>", compute, keep)
