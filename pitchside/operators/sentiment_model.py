"""A sentiment scorer learned from hand-labelled texts: hashed words and word pairs, multinomial logistic regression."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.labels import SENTIMENT_CLASSES

MODEL_NAME = "hashed-ngram-sentiment-v1"
FEATURES = 1 << 14
FOLDS = 5


def same_text() -> F.Column:
    """Texts count as equal after trimming and lower-casing."""
    return F.lower(F.regexp_replace("text", r"\A\s+|\s+\z", ""))


def fit_scorer(labelled: DataFrame) -> PipelineModel:
    """Learns from rows of (text, label), with labels out of SENTIMENT_CLASSES."""
    classes = F.array(*[F.lit(c) for c in SENTIMENT_CLASSES])
    rows = labelled.select("text", (F.array_position(classes, F.col("label")) - 1).cast("double").alias("class"))
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False),
        NGram(inputCol="words", outputCol="pairs", n=2),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=FEATURES, binary=True),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=FEATURES, binary=True),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(labelCol="class", family="multinomial", regParam=0.01, maxIter=50),
    ]).fit(rows)


def predicted(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Adds predicted_label and confidence (its probability, 4 places) to rows with a text."""
    classes = F.array(*[F.lit(c) for c in SENTIMENT_CLASSES])
    return model.transform(texts).select(*texts.columns, F.get(classes, F.col("prediction").cast("int")).alias("predicted_label"),
                                         F.round(F.array_max(vector_to_array("probability")), 4).alias("confidence"))


def held_out_predictions(labelled: DataFrame) -> DataFrame:
    """Predicts each text with a scorer that has seen none of its copies.

    Texts are dealt into folds by their content. A fold without any other text is called NEUTRAL with confidence 0."""
    rows = labelled.withColumn("fold", F.pmod(F.xxhash64(same_text()), F.lit(FOLDS)).cast("int")).persist()
    used = sorted(r[0] for r in rows.select("fold").distinct().collect())

    def of(fold: int) -> DataFrame:
        own, others = rows.filter(F.col("fold") == fold), rows.filter(F.col("fold") != fold)
        if len(used) == 1:
            return own.select("*", F.lit("NEUTRAL").alias("predicted_label"), F.lit(0.0).alias("confidence"))
        return predicted(fit_scorer(others), own)

    with ThreadPoolExecutor(FOLDS) as pool:
        return reduce(DataFrame.unionByName, pool.map(of, used)).drop("fold")
