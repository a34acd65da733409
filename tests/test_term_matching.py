"""Finding many terms in one pass, against plain substring search."""

import random

from pyspark.sql import functions as F

from chanscope.operators import matching
from chanscope.operators.matching import listed_terms, match_terms, mentioned_terms, mentions_any, normalised_terms
from chanscope.plans import message_jobs
from oracle import assert_same


def test_terms_in_several_columns(spark):
    texts = spark.createDataFrame(
        [(1, "Climate News", "x"), (2, "ab", None), (3, None, "heatwave_daily"), (4, "ΕΚΛΟΓΈΣ τώρα", None), (5, "heat", "HEATWAVE heatwave"), (5, "heat", "HEATWAVE heatwave")],
        "id bigint, title string, username string",
    )
    terms = normalised_terms(
        spark.createDataFrame([("climate",), (" heatwave ",), ("Heat",), ("b",), ("εκλογές",), ("",), (None,)], "keyword string"), "keyword"
    )
    found = sorted((r.id, r._term) for r in match_terms(texts, ["title", "username"], terms).collect())
    assert found == [(1, "climate"), (2, "b"), (3, "heat"), (3, "heatwave"), (4, "εκλογές"), (5, "heat"), (5, "heat"), (5, "heatwave"), (5, "heatwave")]


def test_many_nested_terms_equal_substring_search(spark, monkeypatch):
    monkeypatch.setattr(matching, "TERMS_PER_PATTERN", 50)
    draw = random.Random(8)
    text = lambda n: "".join(draw.choices("aab.*\\ é🙂\n", k=n))
    terms = sorted({text(draw.randrange(1, 7)) for _ in range(400)})
    texts = [(i, text(draw.randrange(40))) for i in range(200)] + [(900, ""), (901, None), (902, "zzz")]
    df = spark.createDataFrame(texts, "id int, text string")
    for r in df.select("text", mentioned_terms(F.col("text"), terms).alias("found"), mentions_any(F.col("text"), terms).alias("any")).collect():
        expected = sorted(t for t in terms if t in (r.text or ""))
        assert sorted(r.found) == expected and r.any == bool(expected)


def test_no_terms(spark):
    terms = normalised_terms(spark.createDataFrame([(None,), (" ",)], "keyword string"), "keyword")
    texts = spark.createDataFrame([("a",)], "text string")
    assert listed_terms(terms) == [] and match_terms(texts, ["text"], terms).count() == 0
    assert texts.select(mentions_any(F.col("text"), []).alias("any")).first().any is False


def test_topic_mentions_match_sql(spark, sf001):
    assert_same(message_jobs.topic_mentions(spark, sf001), sf001, message_jobs.TOPIC_MENTIONS_SQL)
