"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet and read back before the next one starts, so a lost executor or a
stopped run costs one stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm import languages, line_dedup, near_duplicates, packing, toxicity
from chanscope.llm.jobs import END_ID, WORD_VOCABULARY, documents, vocabulary
from chanscope.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the nearest labelled examples call toxic."""
    judge = toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, judge).where("predicted = 0").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a main language: no letters, or no language with half of the text."""
    found = languages.identify(docs, languages.learn_profiles(docs))
    return found.where((F.col("lang_pred") != languages.UNDETERMINED) & (F.col("score") >= 0.5)).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that repeat earlier documents, and documents of which nothing is left."""
    cleaned = line_dedup.remove_repeated_passages(docs)
    left = cleaned.where((F.col("removed_words") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; documents without an id stay."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id").hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, vocabulary(WORD_VOCABULARY), END_ID, 4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
