"""Hate-speech labelling of comments with a model trained on human labels.

Comment texts are split into words, hashed into sparse presence vectors and
scored by an L1-regularised logistic regression.  The L1 penalty keeps only the
few words that carry the signal (abusive vocabulary), which makes the model
robust to the many labels that miss hate speech.  Training and scoring are Spark
ML stages that run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HATE = "hate_speech"
NOT_HATE = "not_hate_speech"
NUM_FEATURES = 1 << 16


def is_held_out(comment_id: Column) -> Column:
    """Comments whose id's SHA-256 starts with 0 to 3 are kept out of training."""
    return F.substring(F.sha2(comment_id, 256), 1, 1).isin("0", "1", "2", "3")


def _features_pipeline() -> list:
    return [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", gaps=True, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=NUM_FEATURES, binary=True),
    ]


def train_hate_model(training: DataFrame, reg_param: float = 0.002, max_iter: int = 100) -> PipelineModel:
    """Fit on ``training`` rows of (text, label) with labels hate_speech / not_hate_speech."""
    data = training.select(
        F.coalesce(F.col("text"), F.lit("")).alias("_text"),
        (F.col("label") == HATE).cast("double").alias("_y"),
    )
    lr = LogisticRegression(
        featuresCol="_features", labelCol="_y", regParam=reg_param, elasticNetParam=1.0, maxIter=max_iter
    )
    return Pipeline(stages=[*_features_pipeline(), lr]).fit(data)


def score_comments(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``score`` (hate-speech probability) and ``label`` (hate when score >= 0.5)."""
    scored = model.transform(df.withColumn("_text", F.coalesce(F.col("text"), F.lit(""))))
    score = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *df.columns,
        score.alias("score"),
        F.when(score >= 0.5, F.lit(HATE)).otherwise(F.lit(NOT_HATE)).alias("label"),
    )
