"""Language identification as a mixture: which languages a text is made of, and how much of each.

Profiles hold how often each run of three bytes (ASCII letters in lower case) occurs in the texts
of each language.  A text's language proportions are those that make its runs most likely, found by
expectation-maximisation.  Further languages are only admitted while they raise the log-likelihood
by more than a penalty that grows with the text's length, so stray words don't count as a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.llm.tables import annotate
from chanscope.llm.text import as_large, blocks, raw_bytes

SLOTS = 1 << 16
UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """Each byte in lower case; everything in ASCII that is no letter is one separator."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


_LETTERS = _letters()


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each run of three bytes that holds a letter, and where each text's runs start."""
    data, at = raw_bytes(texts)
    values = np.concatenate((_LETTERS[data], np.full(2, 32, np.uint32)))
    key = values[:-2] << 16 | values[1:-1] << 8 | values[2:]
    slot = (key * np.uint32(2654435761)) >> np.uint32(16)
    held = (values[1:-1] != 32) & (np.arange(len(data)) < np.repeat(at[1:], np.diff(at)) - 2)
    return slot[held], np.concatenate(([0], np.cumsum(held)))[at]


class Profiles(NamedTuple):
    """Languages and the probability of each slot in each of them (slots by languages)."""

    languages: list[str]
    probability: np.ndarray


def learn_profiles(labelled: DataFrame, smoothing: float = 0.5) -> Profiles:
    """Count the runs of all texts of each language (text, lang); rows without either don't count.

    Counts are summed by Spark.  What comes to the driver are at most 65,536 sums a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for block in blocks(batches):
            names, codes = np.unique(block.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            slots, at = byte_runs(block.column("text"))
            owner = np.repeat(codes.reshape(-1), np.diff(at))
            for k, name in enumerate(names.tolist()):
                sums[name] = sums.get(name, 0) + np.bincount(slots[owner == k], minlength=SLOTS)
        for name, held in sums.items():
            full = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(full)), pa.array(full), pa.array(held[full])], ["lang", "slot", "n"])

    rows = labelled.where("lang is not null and text is not null").select("text", F.col("lang").cast("string").alias("lang"))
    summed = rows.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(summed["lang"].unique())
    counts = np.zeros((SLOTS, len(languages)))
    counts[summed["slot"], np.searchsorted(languages, summed["lang"])] = summed["n"]
    return Profiles(languages, (counts + smoothing) / (counts + smoothing).sum(axis=0))


def mixture(likelihood: np.ndarray, times: np.ndarray, rounds: int = 30, settled: float = 1e-3) -> tuple[np.ndarray, float]:
    """Proportions that best explain distinct runs with these probabilities (runs by languages), and the log-likelihood.

    ``times`` says how often each run occurs.
    """
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(rounds):
        moved = share * (likelihood.T @ (times / (likelihood @ share))) / times.sum()
        done = np.abs(moved - share).max() < settled
        share = moved
        if done:
            break
    return share, float(times @ np.log(likelihood @ share))


def select_languages(likelihood: np.ndarray, times: np.ndarray, penalty: float) -> dict[int, float]:
    """The languages of one text and their proportions, added one by one while each pays its penalty."""
    single = times @ np.log(likelihood)
    chosen, best = [int(single.argmax())], float(single.max())
    share = np.ones(1)
    most = float(times @ np.log(likelihood.max(axis=1)))  # no mixture explains the text better
    price = penalty * times.sum()
    while len(chosen) < likelihood.shape[1] and most - best > price:
        tries = [(mixture(likelihood[:, [*chosen, k]], times), k) for k in range(likelihood.shape[1]) if k not in chosen]
        (found, value), k = max(tries, key=lambda x: x[0][1])
        if value - best <= price:
            break
        chosen, share, best = [*chosen, k], found, value
    return dict(zip(chosen, share.tolist(), strict=True))


def identify(docs: DataFrame, profiles: Profiles, penalty: float = 0.02, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with the languages of every text.

    ``lang_pred`` is the language with the largest proportion and ``score`` that proportion;
    ``languages`` has all of them.  Texts that are null or hold no letter are ``und`` with score 0.
    ``penalty`` is the least gain in log-likelihood for each run of letters.  ``keep`` names the
    columns to carry along.
    """
    names, probability = profiles
    listed = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def languages_of(text: str, slots: np.ndarray) -> dict[int, float]:
        if not names or not any(x.isalpha() for x in text):
            return {}
        if not len(slots):  # under three bytes: with a space around them
            slots, _ = byte_runs(as_large(pa.array([f" {text}  "])))
        # Distinct runs and their numbers say the same as all runs, and are few however long the text.
        distinct, times = np.unique(slots, return_counts=True)
        return select_languages(probability[distinct], times, penalty)

    def compute(texts: pa.Array) -> list[pa.Array]:
        slots, at = byte_runs(texts)
        found = [
            languages_of(text, slots[low:high])
            for text, low, high in zip(texts.to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True)
        ]
        ranked = [sorted(x.items(), key=lambda y: -y[1]) for x in found]
        return [
            pa.array([names[x[0][0]] if x else UNDETERMINED for x in ranked], pa.string()),
            pa.array([min(1.0, x[0][1]) if x else 0.0 for x in ranked], pa.float64()),
            pa.array([[{"lang": names[k], "share": share} for k, share in x] for x in ranked], listed),
        ]

    return annotate(docs, "lang_pred string, score double, languages array<struct<lang: string, share: double>>", compute, keep)
