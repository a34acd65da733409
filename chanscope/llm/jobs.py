"""Runnable corpus jobs: each reads a folder of tables and returns its full result.

Vocabulary files of public tokenisers are read from ``vocabularies``, by default the folder that
the environment variable TOKENIZER_DIR names; every executor needs them at the same path.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm import bpe, centroids, infilling, languages, licences, line_dedup, near_duplicates, packing, personal_data, quality, token_files, toxicity
from chanscope.session import new_output_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str, vocabularies: str | None = None) -> str:
    return os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], name)


def fold(n: int) -> Column:
    """A document's fold of ``n``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def tokenised_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as flat token files and list its documents from them."""
    target = new_output_dir(spark, "llm/token-files")
    token_files.write_token_files(documents(spark, folder), target, vocabulary(WORD_VOCABULARY), END_ID)
    return token_files.read_token_files(spark, target)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again."""
    return bpe.round_trip(documents(spark, folder), vocabulary(BYTE_VOCABULARY))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.pack_documents(documents(spark, folder), vocabulary(WORD_VOCABULARY), END_ID, 4096)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones."""
    return line_dedup.remove_repeated_passages(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's repetition, symbols and tokeniser fertility, and whether to keep it."""
    return quality.quality_rules(documents(spark, folder), vocabulary(PIECE_MODEL))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; a quarter of the documents is held out from learning."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    judge = toxicity.learn(docs, labels.where(fold(4) != 2))
    scored = toxicity.score(docs, judge, keep=["doc_id"])
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted", "evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's languages; a fifth of the documents is held out from learning."""
    docs = documents(spark, folder)
    profiles = languages.learn_profiles(docs.where(fold(5) != 0))
    found = languages.identify(docs, profiles, keep=["doc_id"])
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "languages")


def licence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licences.scan(documents(spark, folder))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster after ten rounds of k-means with eight centroids."""
    found = centroids.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    fingerprint = F.sha2(F.array_join("centroid", ","), 256)
    return found.withColumn("centroid_sha256", fingerprint).drop("centroid")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange half of the documents for infilling, and restore them from what was written."""
    restored = infilling.restore(infilling.fill_in_middle(documents(spark, folder)))
    return restored.where("restored_sha256 is not null").select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document."""
    docs = documents(spark, folder)
    return personal_data.find(docs, personal_data.learn(docs), keep=["doc_id"])
