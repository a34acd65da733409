"""New search keywords: words typical of the messages that mention a topic.

A word's score is the log-likelihood ratio of its use inside and outside of the topic's messages, which ranks
rare but telling words and common ones on one scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.operators.matching import mentioned_terms, normalised_terms
from chanscope.operators.messages import ordinary
from chanscope.sources.state import write_snapshot

# A part between white space that holds a slash, such as an address.
_SLASHED = r"(?U)(?<!\S)(?=[^\s/]*+/)\S++"


def words(text: Column) -> Column:
    """The distinct lower-case words of a text: longest runs of letters and digits, addresses left out."""
    plain = F.regexp_replace(F.lower(text), _SLASHED, " ")
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _counts(current: DataFrame, keywords: DataFrame) -> DataFrame:
    """Messages (n) by topic and word.  A null topic stands for all messages, and so does a null word."""
    terms = normalised_terms(keywords.where("topic is not null"), "keyword")
    # The search pattern holds the curated list of keywords; their topics are looked up beside it.
    topics_of = {r._term: sorted(r.topics) for r in terms.groupBy("_term").agg(F.collect_set("topic").alias("topics")).collect()}
    everything = F.array(F.lit(None).cast("string"))
    topics = everything
    if topics_of:
        lookup = F.create_map(*[c for term, held in topics_of.items() for c in (F.lit(term), F.array(*map(F.lit, held)))])
        found = F.transform(mentioned_terms(F.col("text"), list(topics_of)), lambda term: F.element_at(lookup, term))
        topics = F.concat(everything, F.array_distinct(F.flatten(found)))
    # Both lists are made before either is exploded, so that each text is searched once and not once a word.
    marked = ordinary(current).where("text is not null").select(
        topics.alias("topics"), F.concat(everything, words(F.col("text"))).alias("words")
    )
    pairs = marked.select("topics", F.explode("words").alias("word")).select(F.explode("topics").alias("topic"), "word")
    return pairs.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n"))


def keyword_suggestions(current: DataFrame, keywords: DataFrame, work_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words per topic with the highest scores that no keyword holds yet.

    ``current`` has one row per message (text, is_service).  A word counts once a message, and needs a larger share
    of the topic's messages than of all.  Equal scores rank in the order of the words.
    """
    counts = write_snapshot(_counts(current, keywords), f"{work_dir}/counts")
    total = counts.where("topic is null and word is null").select("n").first()
    on_topic = counts.where("topic is not null and word is null").select("topic", F.col("n").alias("on_topic"))
    with_word = counts.where("topic is null and word is not null").select("word", F.col("n").alias("with_word"))
    searched = keywords.select(F.explode(words(F.col("keyword"))).alias("word")).distinct()
    both, of_topic, of_word = F.col("n"), F.col("on_topic"), F.col("with_word")
    everything = F.lit(total.n if total else 0)
    cells = [
        (both, of_topic * of_word),
        (of_topic - both, of_topic * (everything - of_word)),
        (of_word - both, (everything - of_topic) * of_word),
        (everything - of_topic - of_word + both, (everything - of_topic) * (everything - of_word)),
    ]
    score = 2 * sum((_surprise(seen, product / everything) for seen, product in cells), F.lit(0.0))
    scored = (
        counts.where("topic is not null and word is not null")
        .join(with_word, "word")
        .join(on_topic, "topic")
        .where(both * everything > of_topic * of_word)
        .join(searched, "word", "left_anti")
        .select("topic", "word", score.alias("score"), both.alias("messages"))
    )
    best = Window.partitionBy("topic").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("topic", "rank", "word", "score", "messages")
