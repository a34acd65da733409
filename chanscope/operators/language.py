"""Language detection from character-trigram profiles.

A multinomial naive Bayes model over hashed character trigrams is learnt from a
table of texts labelled with their language, then applied to each channel's title
and description.  Training and scoring are Spark ML stages (tokenising, n-grams,
feature hashing, naive Bayes), so both run distributed and inside the JVM; whole
texts are used, however long.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.operators.matching import strip_text

NUM_FEATURES = 1 << 18


def _prepared(text: Column) -> Column:
    """Lower-cased text with runs of white space folded and padded, so word edges form trigrams."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"\s+", " "), F.lit(" "))


def train_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", smoothing: float = 0.1) -> PipelineModel:
    """Fit trigram profiles per language on ``labelled`` (text, label) rows."""
    data = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(
        _prepared(F.col(text_col)).alias("_text"), F.col(label_col).alias("_label")
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="_label", outputCol="_y"),
            # An empty pattern splits the text into single characters.
            RegexTokenizer(inputCol="_text", outputCol="_chars", pattern="", gaps=True, toLowercase=False, minTokenLength=1),
            NGram(n=3, inputCol="_chars", outputCol="_grams"),
            HashingTF(inputCol="_grams", outputCol="_features", numFeatures=NUM_FEATURES),
            NaiveBayes(featuresCol="_features", labelCol="_y", smoothing=smoothing, modelType="multinomial"),
        ]
    )
    return pipeline.fit(data)


def predict_language(model: PipelineModel, df: DataFrame, text: Column) -> DataFrame:
    """``df`` with ``predicted_lang``: the model's label, null when the text is blank."""
    labels = model.stages[0].labels
    prepared = df.withColumn("_text", _prepared(F.coalesce(text, F.lit(""))))
    scored = model.transform(prepared)
    to_label = IndexToString(inputCol="prediction", outputCol="_pred", labels=labels)
    out = to_label.transform(scored)
    blank = F.length(strip_text(F.coalesce(text, F.lit("")))) == 0
    keep = [c for c in df.columns]
    return out.select(*keep, F.when(blank, F.lit(None)).otherwise(F.col("_pred")).alias("predicted_lang"))


def channel_text(directory: DataFrame) -> Column:
    return F.concat_ws(" ", F.col("title"), F.col("about"))
