"""Quality rules: repetition and symbols, and how well a public tokeniser fits each text.

A tokeniser trained on ordinary prose spends few tokens on it.  Lists of codes, markup, shouting
or broken encodings need more tokens a character or fall back to single bytes; text that repeats
itself draws on few distinct tokens.  What is ordinary differs by language, so the accepted band of
each measure is taken from the middle half of the language's own documents, copies counted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.llm.tables import stored
from chanscope.llm.text import SPACES, KnownWords, Words, blocks, chains, mix, per_text

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
SCHEMA = (
    "doc_id long, lang string, text_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, byte_share double, token_entropy double"
)


@lru_cache(maxsize=2)
def _pieces(model: str) -> tuple[KnownWords, np.ndarray]:
    """The pieces of words by a sentencepiece model, and which pieces are single bytes."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=model)
    is_byte = np.fromiter((processor.is_byte(i) for i in range(processor.get_piece_size())), bool)
    return KnownWords(lambda words: processor.encode(words, num_threads=1)), is_byte


def _keyed(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only inside one text."""
    return mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many flags are set in each span between consecutive places."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[at])


def repeated_words(words: Words, width: int = WINDOW) -> np.ndarray:
    """For each text, its words in runs of ``width`` words that it holds twice or more."""
    hashes, at = chains(words.hashes, words.first, width)
    twice = at[pd.Series(_keyed(hashes, words.owner()[at])).duplicated(keep=False).to_numpy(bool)]
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, twice, 1)
    np.add.at(depth, twice + width, -1)
    return _sums(np.cumsum(depth)[:-1] > 0, words.first)


def repeated_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    lines = Words(texts, b"\n", fold_case=False)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    again = pd.Series(_keyed(lines.hashes, lines.owner())).duplicated().to_numpy(bool)
    return _sums(worded & again, lines.first)


def entropy(ids: np.ndarray, at: np.ndarray, n_ids: int) -> np.ndarray:
    """Entropy of each text's ids as a share of the most that so many ids can have (1 below two ids)."""
    counts = np.diff(at)
    owner = np.repeat(np.arange(len(counts)), counts)
    keys = np.sort(owner * n_ids + ids)
    cuts = np.flatnonzero(np.concatenate((np.diff(keys) != 0, [True]))) if len(keys) else keys
    times = np.diff(np.concatenate(([-1], cuts)))
    spent = np.bincount(keys[cuts] // n_ids, times * np.log2(times), len(counts)) if len(keys) else np.zeros(len(counts))
    with np.errstate(divide="ignore", invalid="ignore"):
        most = np.log2(counts)
        return np.where(counts > 1, (most - spent / counts) / most, 1.0)


def measure(docs: DataFrame, model: str) -> DataFrame:
    """Every document's counts and its three measures of how the tokeniser fits (null without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, is_byte = _pieces(model)
        for block in blocks(batches):
            texts = block.column("text")
            words = Words(texts, SPACES, fold_case=False)
            table = np.isin(np.arange(256), list(SYMBOLS))
            begins = (words.data & 0xC0) != 0x80
            for space in SPACES:
                begins &= words.data != space
            chars = _sums(begins, words.at)
            ids, lengths = known.of(words)
            at = per_text(lengths, words.first)
            tokens = np.diff(at)
            none = tokens == 0
            share = np.maximum(tokens, 1)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    block.column("lang"),
                    block.column("text_key"),
                    pa.array(words.counts),
                    pa.array(chars),
                    pa.array(_sums(table[words.data], words.at)),
                    pa.array(repeated_lines(texts, words)),
                    pa.array(repeated_words(words)),
                    pa.array(chars / share, mask=none),
                    pa.array(_sums(is_byte[ids], at) / share, mask=none),
                    pa.array(entropy(ids.astype(np.int64), at, len(is_byte)), mask=none),
                ],
                [x.split()[0] for x in SCHEMA.split(", ")],
            )

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    key = F.xxhash64("text").alias("text_key")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), lang.alias("lang"), key, "text").mapInArrow(run, SCHEMA)


def quality_rules(docs: DataFrame, model: str, width: float = 3.0, settled: int = 100) -> DataFrame:
    """Judge every document (doc_id, text, and ``lang`` where known).

    ``base_failed`` marks texts of under 20 words or with over 30 % of their words in repeated runs.
    ``kept`` also needs each fertility measure within ``width`` times the middle half's spread of
    that half, among the distinct texts of the same ``lang`` (null is a language of its own) that pass the
    base rules.  Measures of short texts scatter more, so their bands are wider: twice as wide at
    ``settled / 3`` words.  A language without such documents has no bands.  Null and empty texts fail.
    """
    measured = stored(measure(docs, model), "quality")
    base: Column = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = measured.withColumn("base_failed", base).withColumn("lang", F.coalesce("lang", F.lit("")))
    distinct = measured.where("not base_failed").groupBy("lang", "text_key").agg(*(F.min(m).alias(m) for m in MEASURES))
    bands = distinct.groupBy("lang").agg(
        *(F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.75)), 10_000).alias(f"{m}_band") for m in MEASURES)
    )
    # As a table of known size, the bands go to every task unless there are too many languages for that.
    bands = stored(bands, "quality-bands")
    fits = F.lit(True)
    for m in MEASURES:
        low, high = F.col(f"{m}_band")[0], F.col(f"{m}_band")[1]
        room = width * F.greatest(high - low, F.lit(0.01)) * F.sqrt(1 + settled / F.greatest("n_words", F.lit(1)))
        fits = fits & F.coalesce(F.col(m).between(low - room, high + room), F.lit(True))
    judged = measured.join(bands, "lang", "left").withColumn("kept", ~F.col("base_failed") & fits)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES
    )
