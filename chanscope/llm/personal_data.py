"""Finding personal data by weak supervision: simple labelers vote, and their agreement tells whom to trust.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers; these findings always
stand.  Looser patterns and a list of first names propose more: local phone numbers, long account numbers,
access tokens and names.  Every proposal, strict or loose, is judged by labelers that look at its shape, a
checksum, lists of known parts, the words before it and its surroundings; each votes for, against or
not at all.  Nobody labels anything by hand: expectation-maximisation over the votes of the whole
corpus estimates how reliable each labeler is for each kind, and how likely each pattern of votes is
right.  A classifier of the spans' own features learns from these likelihoods and decides on the proposals.

The corpus is read twice, once to count vote patterns and once to report.  Votes and features have few
values, so what is counted stays small however large the corpus is.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.llm.tables import annotate
from chanscope.llm.text import blocks

STRICT = ("email", "ip", "card", "phone")
KINDS = (*STRICT, "account", "secret", "name")

# Common first names in English, German, French and Spanish that are not words of their own.
FIRST_NAMES = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony "
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Lisa Margaret Sandra Ashley "
    "Hans Peter Klaus Wolfgang Jürgen Stefan Andreas Sabine Monika Petra Ursula Heike Katrin "
    "Jean Pierre Michel Philippe Nicolas Marie Nathalie Isabelle Sylvie Catherine Françoise "
    "José Antonio Manuel Francisco Javier Carlos Miguel Carmen Dolores Pilar Josefa Isabel"
).split()
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora".split()
TOP_DOMAINS = set("com org net edu gov info io eu de fr es it uk at ch pl ro gr us".split())
# Words before personal data of each kind, and words before numbers and codes that are none.
CUES = {
    "email": "email e-mail mail contact write correo courriel kontakt",
    "ip": "ip address host server client adresse dirección",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "account": "account card visa mastercard credit konto compte cuenta iban number",
    "secret": "token secret password passwort key apikey api_key pwd credential bearer",
    "name": "name named called by from dear signed contact sincerely",
}
CUES = {kind: set(words.split()) for kind, words in CUES.items()}
OTHER_CUES = set("order invoice isbn issn version page figure table chapter line price part serial commit sha md5 checksum".split())

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z.+-])\(?0?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9A-Za-z-])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/-]{20,200}={0,2}(?![A-Za-z0-9_+/=-])")
_NAME = re.compile(rf"\b(?:(?:{'|'.join(TITLES)})\.? )?(?:{'|'.join(FIRST_NAMES)}) [A-Z][a-zà-ÿ]+(?:-[A-Z][a-zà-ÿ]+)?\b|\b(?:{'|'.join(TITLES)})\.? [A-Z][a-zà-ÿ]+\b")
#: Only texts that hold one of these can hold a finding.
_ANY = rf"[0-9][0-9 ().-]{{5}}|[0-9]\.[0-9]+\.|@|[A-Za-z0-9_+/-]{{20}}|\b(?:{'|'.join(n for n in FIRST_NAMES + TITLES if n.isascii())})\b|Jürgen|Françoise|José|Señor"
_WORD = re.compile(r"[\w-]+")


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    strict: bool


def _only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right by the checksum of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their @ signs, so that long runs of letters cost one look each."""
    end, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[Span]:
    """What the strict patterns find, by start, then kind."""
    found = [Span(a, b, "email", True) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) < 4 and int(part or 0) < 256 for p in m[0].split(".")):
            found.append(Span(*m.span(), "ip", True))
    for m in _DIGITS.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(digits := _only_digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(Span(*m.span(), "card", True))
    for m in _PHONE.finditer(text):
        if 9 <= len(_only_digits(m[0])) <= 15:
            found.append(Span(*m.span(), "phone", True))
    return sorted(found, key=lambda s: (s.start, STRICT.index(s.kind)))


def _proposals(text: str, strict: list[Span]) -> list[Span]:
    """Further spans that may be personal data; none overlaps a strict one or another."""
    loose = [Span(*m.span(), "phone", False) for m in _LOCAL_PHONE.finditer(text)]
    loose += [Span(*m.span(), "account", False) for m in _DIGITS.finditer(text) if 13 <= len(m[0]) <= 40 and len(_only_digits(m[0])) >= 13]
    loose += [Span(*m.span(), "secret", False) for m in _SECRET.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    loose += [Span(*m.span(), "name", False) for m in _NAME.finditer(text)]
    taken = sorted((s.start, s.end) for s in strict)
    kept, end, i = [], 0, 0
    for span in sorted(loose, key=lambda s: (s.start, -s.end)):
        while i < len(taken) and taken[i][1] <= span.start:
            i += 1
        if span.start >= end and (i == len(taken) or taken[i][0] >= span.end):
            kept.append(span)
            end = span.end
    return kept


def _sign(good: bool, bad: bool) -> int:
    return 1 if good else -1 if bad else 0


def votes_and_features(text: str, span: Span) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """The labelers' votes on a span, and the span's own features for the classifier.

    The labelers: shape, checksum, known parts, words before, surroundings.
    """
    kind, held = span.kind, text[span.start : span.end]
    digits, letters = _only_digits(held), re.sub("[^A-Za-z]", "", held)
    before, after = text[span.start - 1 : span.start], text[span.end : span.end + 1]
    distinct = len(set(held.lower()))
    words = [w.lower() for w in _WORD.findall(text[max(0, span.start - 40) : span.start])[-3:]]
    if kind == "email":
        shape = _sign(held[0].isalnum() and ".." not in held, True)
        check = _sign(held.rpartition(".")[2].isalpha(), True)
        known = _sign(held.rpartition(".")[2].lower() in TOP_DOMAINS, False)
    elif kind == "ip":
        parts = [int(p.lstrip("0") or 0) for p in held.split(".")]
        shape, check = _sign(held == ".".join(map(str, parts)), True), _sign(0 < parts[0] < 240, True)
        known = _sign(False, parts[0] in (0, 10, 127) or parts[:2] == [192, 168])
    elif kind in ("card", "account"):
        groups = re.split("[ -]", held)
        shape = _sign(len(digits) == 16 and len(groups) in (1, 4), len(groups) > 5)
        check = _sign(passes_luhn(digits), kind == "card")
        known = _sign(digits[0] in "3456", digits[0] == "0")
    elif kind == "phone":
        shape = _sign(span.strict or "(" in held, held.isdigit())
        check = _sign(9 <= len(digits) <= 13, len(digits) < 8)
        known = _sign(span.strict and digits[0] != "0", False)
    elif kind == "secret":
        shape = _sign(len(held) >= 32 and bool(re.fullmatch("[0-9a-f]+|[0-9A-F]+|[A-Za-z0-9_+/=-]+", held)), held.count("-") + held.count("/") > 3)
        check = _sign(distinct >= 12 and len(digits) >= 4, distinct < 8)
        known = _sign(held.startswith(("sk-", "ghp_", "AKIA", "eyJ", "xox")), False)
    else:
        parts = held.replace(".", "").split()
        shape = _sign(len(parts) > 1 and parts[-1] not in FIRST_NAMES, False)
        check = _sign(len(parts[-1]) > 2, True)
        known = _sign(parts[0] in FIRST_NAMES or parts[0] in TITLES and len(parts) > 2, False)
    cue = _sign(any(w in CUES[kind] for w in words), any(w in OTHER_CUES for w in words))
    around = _sign(not (before.isalnum() or after.isalnum()), True)
    features = (
        f"strict {span.strict}",
        f"length {min(len(held) // 8, 6)}",
        f"digits {round(4 * len(digits) / len(held))}",
        f"letters {round(4 * len(letters) / len(held))}",
        f"distinct {min(distinct // 6, 4)}",
        f"before {'word' if before.isalnum() else 'space' if before.isspace() or not before else 'mark'}",
        f"after {'word' if after.isalnum() else 'space' if after.isspace() or not after else 'mark'}",
        f"cue {cue}",
    )
    return (shape, check, known, cue, around), features


def _candidates(text: str) -> tuple[list[Span], list[Span]]:
    strict = strict_spans(text)
    return strict, _proposals(text, strict)


def _promising(texts: pa.Array) -> np.ndarray:
    """The numbers of the texts that may hold a finding."""
    return np.flatnonzero(pc.match_substring_regex(texts, _ANY).to_numpy(zero_copy_only=False))


def vote_patterns(docs: DataFrame) -> DataFrame:
    """How often each combination of kind, votes and features occurs among all candidates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for block in blocks(batches):
            texts = block.column("text")
            for text in texts.take(pa.array(_promising(texts))).to_pylist():
                strict, loose = _candidates(text)
                seen.update((span.kind, *votes_and_features(text, span)) for span in strict + loose)
        rows = [(kind, list(votes), list(features), n) for (kind, votes, features), n in seen.items()]
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        types = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["kind", "votes", "features", "n"])

    parts = docs.select("text").mapInArrow(count, "kind string, votes array<int>, features array<string>, n long")
    return parts.groupBy("kind", "votes", "features").agg(F.sum("n").alias("n"))


def agreed(votes: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The likelihood that each pattern of votes marks personal data, by expectation-maximisation.

    Labelers err independently of each other.  How often each votes for, against or not at all is
    estimated for true and for false candidates; a few imagined votes say that it is right more often
    than wrong, which also keeps the two apart when all labelers agree.
    """
    truth = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    cast = (votes[:, :, None] == np.array([-1, 0, 1])).astype(float)
    imagined = np.array([[4.0, 2.0, 1.0], [1.0, 2.0, 4.0]])
    for _ in range(rounds):
        weight = np.stack(((1 - truth) * n, truth * n))
        reliability = np.einsum("yp,plv->ylv", weight, cast) + imagined[:, None, :]
        reliability /= reliability.sum(axis=2, keepdims=True)
        share = (weight.sum(axis=1) + 1) / (n.sum() + 2)
        odds = np.log(share)[:, None] + np.einsum("plv,ylv->yp", cast, np.log(reliability))
        new = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
        if np.abs(new - truth).max() < 1e-9:
            return new
        truth = new
    return truth


def _logistic(rows: np.ndarray, truth: np.ndarray, n: np.ndarray, ridge: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (n * (truth - p)) - ridge * weights
        step = np.linalg.solve((rows * (n * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights)), gradient)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class Classifier:
    """For each kind, a bias and the weights of the spans' features."""

    weights: dict[str, dict[str, float]]

    def score(self, text: str, span: Span) -> float:
        """How likely a span is personal data, from 0 to 1."""
        known = self.weights.get(span.kind, {})
        total = known.get("", 0.0) + sum(known.get(f, 0.0) for f in votes_and_features(text, span)[1])
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def learn(docs: DataFrame) -> Classifier:
    """Estimate the labelers' reliabilities over all of ``docs`` and train the span classifier from them."""
    weights, by_kind = {}, {}
    for r in vote_patterns(docs).collect():
        by_kind.setdefault(r.kind, []).append((tuple(r.features), tuple(r.votes), r.n))
    for kind, patterns in by_kind.items():
        patterns.sort()
        features, votes, n = (list(c) for c in zip(*patterns, strict=True))
        truth = agreed(np.array(votes), np.array(n, float))
        names = sorted({f for row in features for f in row})
        rows = np.array([[1.0, *(float(f in row) for f in names)] for row in features])
        weights[kind] = dict(zip(["", *names], _logistic(rows, truth, np.array(n, float)).tolist(), strict=True))
    return Classifier(weights)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def find(docs: DataFrame, classifier: Classifier, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the personal data in their texts.

    Adds ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, what the strict patterns find; ``base_sha256``, a
    digest of these findings; ``spans``, all findings as ``kind:start:end`` in characters, joined by commas; and
    ``findings`` with each one's score.  A column of ``docs`` with one of these names gives way; ``keep``
    names the columns to carry along, by default all.  Null and empty texts have no findings.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        counts = np.zeros((len(STRICT), len(texts)), np.int64)
        digests = [hashlib.sha256(b"").hexdigest()] * len(texts)
        lists, findings = [""] * len(texts), [[] for _ in range(len(texts))]
        which = _promising(texts)
        for i, text in zip(which.tolist(), texts.take(pa.array(which)).to_pylist(), strict=True):
            strict, loose = _candidates(text)
            for span in strict:
                counts[STRICT.index(span.kind), i] += 1
            scored = [(span, 1.0) for span in strict] + [(s, p) for s in loose if (p := classifier.score(text, s)) >= 0.5]
            scored.sort(key=lambda x: (x[0].start, KINDS.index(x[0].kind)))
            digests[i] = hashlib.sha256(listed(strict).encode()).hexdigest()
            lists[i] = listed([span for span, _ in scored])
            findings[i] = [{"kind": s.kind, "start": s.start, "end": s.end, "score": p} for s, p in scored]
        entry = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        return [*map(pa.array, counts), pa.array(digests), pa.array(lists), pa.array(findings, pa.list_(entry))]

    added = ", ".join(f"n_{kind} long" for kind in STRICT)
    entry = "struct<kind: string, start: long, end: long, score: double>"
    return annotate(docs, f"{added}, base_sha256 string, spans string, findings array<{entry}>", compute, keep)
