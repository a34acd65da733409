"""Corpus operators on scattered notices, repeated and null ids, very long texts and skewed keys."""

import numpy as np
import pyarrow as pa
import pytest

from chanscope.llm import languages, licences, packing, toxicity
from chanscope.llm.licence_texts import NOTICES
from chanscope.llm.tables import key_ranges


def scanned(spark, *texts):
    rows = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r for r in sorted(rows, key=lambda r: r.doc_id)]


def test_scattered_pieces_are_no_notice_and_every_notice_is_listed(spark):
    notice = max(NOTICES["mit"], key=len)
    words = notice.split()
    filler = " other" * 2_000 + " "
    scattered = filler.join(" ".join(words[i : i + 6]) for i in range(0, len(words), 6))
    edited = " ".join([*words[: len(words) // 2], "(see", "the", "project", "page)", *words[len(words) // 2 :]])
    apart, many, one = scanned(spark, scattered, f"{notice} and then some more words. " * 300, edited)
    assert apart.labels == "" and apart.spans == []
    assert len(many.spans) == 300 and {s.label for s in many.spans} == {"mit"}
    assert one.labels == "mit" and len(one.spans) == 1


def test_large_ids_beside_null_ids_stay_as_they_are(spark):
    ids = [1152921504606846977, None, None, 3]
    rows = [(key, 0, 0, 10 + i, i) for i, key in enumerate(ids)]
    found = packing.pack(spark.createDataFrame(rows, packing.PIECES), 4096).collect()
    assert sorted((r.doc_id or 0, r.length) for r in found) == sorted((key or 0, 10 + i) for i, key in enumerate(ids))


def test_repeated_rows_are_one_example(spark):
    # Texts and labels made up for the test.
    docs = [(i % 40, f"some calm words number {i % 40}" if i % 2 else "you rotten fool") for i in range(400)]
    labels = spark.createDataFrame([(i % 40, 1 - i % 2) for i in range(400)], "doc_id long, toxic int")
    judge = toxicity.learn(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    assert sorted(judge.ids.tolist()) == list(range(40))


def test_long_texts_need_only_their_distinct_runs(spark):
    rows = [("the old house by the sea", "en"), ("das alte Haus am Meer", "de")]
    profiles = languages.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    text = "the old house das alte Haus am Meer "
    slots, _ = languages.byte_runs(pa.array([text * 50], pa.large_string()))
    once = languages.select_languages(profiles.probability[slots], np.ones(len(slots)), 0.02)
    found = languages.identify(spark.createDataFrame([(1, text * 50), (2, text * 200_000)], "doc_id long, text string"), profiles)
    for row in found.collect():
        shares = {profiles.languages.index(x.lang): x.share for x in row.languages}
        assert shares == pytest.approx(once, abs=0.01)


@pytest.mark.parametrize("n", [1, 2, 3, 7, 64])
def test_key_ranges_ascend(spark, n):
    df = spark.createDataFrame([(k * k,) for k in range(500)] + [(None,)] * 3, "key long")
    place, most = key_ranges(df, "key", n)
    rows = df.select("key", place.alias("place")).collect()
    held = [r.place for r in sorted((r for r in rows if r.key is not None), key=lambda r: r.key)]
    assert held == sorted(held) and set(held) == set(range(most))
    assert {r.place for r in rows if r.key is None} == {0}
