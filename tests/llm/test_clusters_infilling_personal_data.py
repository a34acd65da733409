"""Clustering, infilling and personal data against plain Python, odd rows included."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from chanscope.llm import centroids, infilling, personal_data

# Texts and personal data made up for the tests.
TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    " two words ",
    "a mark <S> in the text keeps it plain",
    "Write to ann.lee@mail.example.org or call +44 (020) 555-0199 today.",
    "Write to ann.lee@mail.example.org or call +44 (020) 555-0199 today.",
    "card 4539 1488 0343 6467, host 10.0.0.256 and 192.168.001.7, a@b@c.de.@f.gh",
    "Dear Maria Keller, your token = \"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b\"; order 1234567890123456",
    "1.2.3.4.5.6.7.8 and " + "0" * 5000 + "1.2.3.4 +1 2 3 " + "7" * 4500,
    "日本 語 🙂🙂 á ß é " * 30,
    "word " * 60_000,
    "x" * 300_000 + "@" + "y" * 1000 + ".zz",
]
SCHEMA = "doc_id long, text string, form string, spans string, row int, position long"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "old", "old", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (3, "one", None, None, None, None), (3, "one more", None, None, None, None), (None, "no id at all", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def k_means(rows, k, rounds):
    """Plain k-means on integers, by the rules of the docstring."""
    kept = [(key, [math.floor(1024 * x) for x in v]) for key, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    tagged = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [list(v) for _, v in tagged[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        places = assign()
        for i in range(len(centres)):
            mine = [v for (_, v), (_, c) in zip(kept, places, strict=True) if c == i]
            if mine:
                centres[i] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    return sorted(((-1 if key is None else key), c, d) for (key, _), (d, c) in zip(kept, assign(), strict=True))


def test_clusters_equal_plain_k_means(spark):
    draw = random.Random(1)
    points = [[draw.gauss(g % 3, 0.4) for _ in range(64)] for g in range(90)]
    rows = [*enumerate(points), (5, points[5]), (5, points[6]), (None, points[7]), (200, [0.0] * 64), (201, [0.0] * 64), (202, [5000.0] * 64)]
    odd = [(300, None), (301, []), (302, [1.0] * 63), (303, [None, *[1.0] * 63]), (304, [float("nan"), *[1.0] * 63]), (305, [float("-inf"), *[1.0] * 63])]
    df = spark.createDataFrame([(k, v, 1, 2) for k, v in rows + odd], "vec_id long, embedding array<double>, cluster int, _vector int")
    found = centroids.cluster_vectors(df.repartition(3), k=5, rounds=4).collect()
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance) for r in found) == k_means(rows, 5, 4)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for c in {r.cluster for r in found}:
        mine = [r for r in found if r.cluster == c]
        assert {r.cluster_inertia for r in mine} == {sum(r.distance for r in mine)}


def test_few_huge_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    found = centroids.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64), (2, [-1e30] * 64), (3, [-1e30] * 64)], schema)).collect()
    assert len(found) == 3 and len({r.cluster for r in found if r.vec_id > 1}) == 1


def test_nearest_is_exact_and_takes_the_smaller_number_on_ties():
    draw = np.random.default_rng(2)
    for size, width in ((64, 4), (64, 1 << 22), (8, 50), (64, 1 << 40)):
        points, centres = draw.integers(-width, width, (300, size)), draw.integers(-width, width, (7, size))
        centres[5] = centres[2]
        points[:7] = centres
        cluster, distance = centroids.nearest(points, centres)
        exact = ((points[:, None].astype(object) - centres[None].astype(object)) ** 2).sum(axis=2)
        assert cluster.tolist() == [min(range(7), key=lambda c: (row[c], c)) for row in exact]
        assert list(distance) == exact.min(axis=1).tolist()


def rearranged(key, text, rate, spm):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < spm:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("rate", "spm", "size"), [(50, 80, 4096), (100, 50, 7), (0, 0, 1000)])
def test_infilling_round_trip(odd, rate, spm, size):
    written = infilling.fill_in_middle(odd.repartition(3), rate=rate, spm=spm, piece_units=size)
    texts, facts = {}, {}
    for r in sorted(written.collect(), key=lambda r: r.position):
        texts[r.task, r.row] = texts.get((r.task, r.row), "") + r.text
        facts[r.task, r.row] = (r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars)
    rows = [(r.doc_id, r.text or "") for r in odd.collect()]
    expected = sorted(repr((key, *rearranged(key, text, rate, spm))) for key, text in rows)
    assert sorted(repr((*facts[k], texts[k])) for k in texts) == expected

    ended = infilling.restore(written).where("restored_sha256 is not null").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    pairs = [(sha(rearranged(key, text, rate, spm)[-1]), sha(text)) for key, text in rows]
    assert sorted((r.output_sha256, r.restored_sha256) for r in ended) == sorted(pairs)


def test_infilling_of_an_empty_table(empty):
    assert infilling.restore(infilling.fill_in_middle(empty)).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, held):
    digits = re.sub("[^0-9]", "", held)
    if kind == "ip":
        return all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in held.split("."))
    if kind == "card":
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in values) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def strict_findings(text):
    kinds = list(PATTERNS)
    found = [(m.start(), kinds.index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
    return [f"{kinds[k]}:{start}:{end}" for start, k, end in sorted(found)]


def test_strict_findings_equal_the_patterns(odd, empty):
    model = personal_data.learn(odd)
    found = personal_data.find(odd, model).collect()
    assert len(found) == odd.count()
    for r in found:
        # The pattern for addresses takes too long on a long run of letters, which is one address here.
        expected = ["email:0:301004"] if (r.text or "").startswith("xxx") else strict_findings(r.text or "")
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(e.startswith(k) for e in expected) for k in PATTERNS)
        assert set(expected) <= set(r.spans.split(",")) and r.form in ("old", None)
    assert personal_data.find(empty, personal_data.learn(empty)).count() == 0


def test_random_texts_hold_the_same_strict_findings():
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices(["1", "23", "4539148803436467", ".", "@", "a", "b.c", " ", "-", "+", "(", ")", "é"], k=draw.randrange(25)))
        assert personal_data.listed(personal_data.strict_spans(text)) == ",".join(strict_findings(text)), text


def test_agreement_tells_tokens_from_order_numbers(spark):
    draw = random.Random(4)
    code = lambda n, signs: "".join(draw.choices(signs, k=n))
    kinds = [
        lambda: f"use token {code(40, '0123456789abcdef')} now",
        lambda: f"see commit aaaaaaaa1-bbbb-bbbb-aaaa-{code(3, 'ab')}bb now",
        lambda: f"my card {draw.choice('345')}{code(15, '0123456789')} is lost",
        lambda: f"order 0{code(2, '0123')} {code(4, '0123')} {code(4, '0123')} {code(2, '0123')} {code(1, '012')} {code(1, '012')} came",
    ]
    df = spark.createDataFrame([(i, kinds[i % 4]()) for i in range(400)], "doc_id long, text string")
    found = personal_data.find(df, personal_data.learn(df)).collect()
    share = [np.mean([any(s["kind"] in ("secret", "card", "account") for s in r.findings) for r in found if r.doc_id % 4 == k]) for k in range(4)]
    assert share[0] == share[2] == 1 and share[1] < 0.1 and share[3] < 0.25


def test_expectation_maximisation_finds_the_reliable_labelers():
    draw = np.random.default_rng(5)
    truth = draw.random(4000) < 0.4
    votes = np.stack([np.where(draw.random(4000) < right, 1, -1) * np.where(truth, 1, -1) for right in (0.95, 0.9, 0.85, 0.5, 0.55)], axis=1)
    found = personal_data.agreed(votes, np.ones(4000)) > 0.5
    assert (found == truth).mean() > 0.96 > ((votes.sum(axis=1) > 0) == truth).mean()
