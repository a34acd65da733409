"""Case-insensitive search for any number of terms in texts, in one pass over each text.

All terms become one pattern in the shape of a tree: terms with a common beginning share it, so at each
place of a text only the branches that fit are followed, however long the list is.  A pattern reports one
term for each place.  Terms that begin with another term therefore go to a pattern of their own; there are
as many patterns as terms are nested in each other, usually one or two.

The terms are a curated list that the driver reads; texts stay in Spark's own expressions and are neither
copied nor shuffled.
"""

from __future__ import annotations

import os
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer lists are split over several patterns, which keeps each one quick to compile.
TERMS_PER_PATTERN = 20_000


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space of any script."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalised_terms(df: DataFrame, term_col: str) -> DataFrame:
    """Adds ``_term``: the stripped, lower-cased term; drops empty or null terms."""
    term = F.lower(strip_text(F.col(term_col)))
    return df.withColumn("_term", term).where(F.col("_term").isNotNull() & (F.length("_term") > 0))


def _quoted(text: str) -> str:
    return "".join(c if c.isalnum() or not c.isascii() else f"\\{c}" for c in text)


def _tree(terms: list[str]) -> str:
    """A pattern for exactly these terms, which are sorted and distinct."""
    shared = os.path.commonprefix([terms[0], terms[-1]])
    rests = [t[len(shared) :] for t in terms]
    if len(rests) == 1:
        return _quoted(shared)
    branches = "|".join(_tree(list(g)) for _, g in groupby(rests, key=lambda r: r[0]))
    return f"{_quoted(shared)}(?:{branches})"


def term_patterns(terms: list[str]) -> list[list[str]]:
    """Patterns for the terms, by how many other terms each one begins with."""
    nesting: dict[str, int] = {}
    open_terms: list[str] = []
    for term in sorted(set(terms)):  # a term follows all the terms that it begins with
        while open_terms and not term.startswith(open_terms[-1]):
            open_terms.pop()
        nesting[term] = len(open_terms)
        open_terms.append(term)
    levels = [[t for t in nesting if nesting[t] == level] for level in range(max(nesting.values(), default=-1) + 1)]
    return [[_tree(level[i : i + TERMS_PER_PATTERN]) for i in range(0, len(level), TERMS_PER_PATTERN)] for level in levels]


def listed_terms(terms: DataFrame) -> list[str]:
    """The distinct ``_term`` values of :func:`normalised_terms`."""
    return [r._term for r in terms.select("_term").distinct().collect()]


def mentions_any(text: Column, terms: list[str]) -> Column:
    """Whether the text holds any of the lower-case terms, ignoring case; false for null texts."""
    patterns = term_patterns(terms)[:1]  # a text with a longer term also has the one it begins with
    found = [F.lower(text).rlike(p) for level in patterns for p in level]
    return F.coalesce(reduce(Column.__or__, found, F.lit(False)), F.lit(False))


def mentioned_terms(text: Column, terms: list[str]) -> Column:
    """The distinct lower-case terms that the text holds, ignoring case; none for null texts."""
    none = F.array().cast("array<string>")
    found = [F.regexp_extract_all(F.lower(text), F.lit(f"(?=({p}))"), F.lit(1)) for level in term_patterns(terms) for p in level]
    return F.array_distinct(F.concat(none, *[F.coalesce(f, none) for f in found]))


def match_terms(texts: DataFrame, text_cols: list[str], terms: DataFrame) -> DataFrame:
    """Rows of ``texts`` joined to the ``terms`` (with ``_term``) that any of their text columns holds.

    Also runs on streams.
    """
    known = listed_terms(terms)
    found = F.array_distinct(F.flatten(F.array(*[mentioned_terms(F.col(c), known) for c in text_cols])))
    return texts.withColumn("_term", F.explode(found)).join(terms, "_term")
