"""Deleted passages against a search over every run of words and lines."""

import random

import pytest

from chanscope.llm import line_dedup

# All texts are made up for the tests.
MENU = "Home\nProducts\nAbout us\nJobs\nContact"


def cleaned(spark, rows, columns="doc_id long, text string"):
    return line_dedup.remove_repeated_passages(spark.createDataFrame(rows, columns).repartition(3)).collect()


def repeated_places(texts, length):
    """(text, word) of every word in a run of ``length`` words that stood earlier."""
    seen, places = {}, set()
    for i, words in enumerate(texts):
        for at in range(len(words) - length + 1):
            run = tuple(words[at : at + length])
            first = seen.setdefault(run, (i, at))
            if first != (i, at):
                low = max(at, first[1] + length) if first[0] == i else at
                places |= {(i, k) for k in range(low, at + length)}
    return places


@pytest.mark.parametrize("seed", range(3))
def test_what_goes_lies_between_all_long_and_all_short_repeats(spark, seed):
    draw = random.Random(seed)
    new = iter(range(10**6))
    shared = [[f"s{i}w{j}" for j in range(draw.randrange(15, 90))] for i in range(12)]
    texts = []
    for _ in range(40):
        words = []
        for _ in range(draw.randrange(1, 6)):
            words += [f"u{next(new)}" for _ in range(draw.randrange(30))]
            passage = draw.choice(shared)
            cut = draw.randrange(len(passage) // 2)
            words += passage[cut:] if draw.random() < 0.5 else passage
        texts.append(words)
    found = {r.doc_id: r for r in cleaned(spark, [(i, " ".join(words)) for i, words in enumerate(texts)])}
    long, short = repeated_places(texts, line_dedup.GUARANTEE), repeated_places(texts, line_dedup.NOISE)
    assert long
    for i, words in enumerate(texts):
        kept = found[i].text.split()
        assert len(kept) == len(words) - found[i].removed_words
        must, may = ([w for k, w in enumerate(words) if (i, k) not in places] for places in (short, long))
        left = iter(kept)
        assert all(w in left for w in must), i
        allowed = iter(may)
        assert all(w in allowed for w in kept), i


def test_unique_text_beside_a_repeated_id_stays(spark):
    passage = " ".join(f"word{i}" for i in range(70))
    alone = " ".join(f"alone{i}" for i in range(80))
    rows = [(1, passage), (5, passage), (5, alone), (7, alone + " end"), (9, "twice " + passage), (9, "twice " + passage)]
    found = sorted((r.doc_id, r.text.strip()) for r in cleaned(spark, rows))
    assert found == [(1, passage), (5, ""), (5, alone), (7, "end"), (9, "twice"), (9, "twice")]


def test_menus_of_short_lines_go(spark):
    rows = [(i, f"page {i} starts\n{MENU}\nand page {i} ends") for i in range(20)] + [(30, "Home\nProducts\nAbout us\nnothing else"), (31, "\n\n".join(MENU.split("\n")))]
    found = {r.doc_id: r.text for r in cleaned(spark, rows)}
    assert found[0] == rows[0][1] and found[30] == rows[20][1] and found[31] == ""
    assert all(found[i] == f"page {i} starts\nand page {i} ends" for i in range(1, 20))


def test_columns_of_the_same_names(spark):
    rows = [(1, "a", 5, 6, "x"), (2, "b", 5, 6, "x")]
    found = cleaned(spark, rows, "doc_id int, text string, removed_words int, twin int, _near string")
    assert sorted((r.doc_id, r.text, r.removed_words, r.twin, r._near) for r in found) == [(1, "a", 0, 6, "x"), (2, "b", 0, 6, "x")]
