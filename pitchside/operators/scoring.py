"""Batch sentiment scoring of article texts and its evaluation against hand labels.

Scoring runs in ``mapInPandas``: each Python worker builds its scorer once
(cached at module level) and scores Arrow batches of texts. Any object with
``name`` and ``score(texts) -> (labels, confidences)`` can be plugged in; the
bundled ``LexiconScorer`` is a small deterministic word-list scorer for
offline runs and tests, and says so in its model name. It reports nothing
about the accuracy of a transformer model.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.labels import SENTIMENT_CLASSES, normalize_label

SCORED_SCHEMA = "article_url string, raw_label string, confidence double, model_name string"


class LexiconScorer:
    """Counts positive and negative football words; emits three-class raw labels LABEL_0/1/2."""

    name = "lexicon-sentiment-v1"
    # Words read as good news for the club named.
    POSITIVE = ["win", "wins", "won", "beat", "beats", "boost", "brilliant", "superb", "triumph", "confident",
                "unbeaten", "revival", "praise", "hails", "comeback", "record", "signs", "strong", "victory", "top"]
    # Words read as bad news for the club named.
    NEGATIVE = ["defeat", "loss", "lose", "injury", "crisis", "slump", "blow", "woes", "setback", "frustration",
                "collapse", "pressure", "criticism", "out", "relegation", "sacked", "banned", "complain", "bottom",
                "worst"]

    def __init__(self):
        self._pos = set(self.POSITIVE)
        self._neg = set(self.NEGATIVE)
        self._token = re.compile(r"[^\W\d_]+", re.UNICODE)

    def score(self, texts: list[str]) -> tuple[list[str], list[float]]:
        labels, conf = [], []
        for text in texts:
            words = self._token.findall((text or "").lower())
            pos = sum(w in self._pos for w in words)
            neg = sum(w in self._neg for w in words)
            if pos > neg:
                labels.append("LABEL_2")
            elif neg > pos:
                labels.append("LABEL_0")
            else:
                labels.append("LABEL_1")
            conf.append(0.5 + 0.5 * abs(pos - neg) / (pos + neg + 1.0))
        return labels, conf


_WORKER_SCORERS: dict[str, object] = {}


def _scorer(factory: Callable[[], object], key: str):
    """The worker's scorer, built on first use and reused by every batch."""
    if key not in _WORKER_SCORERS:
        _WORKER_SCORERS[key] = factory()
    return _WORKER_SCORERS[key]


def score_texts(texts: DataFrame, factory: Callable[[], object] = LexiconScorer, key: str | None = None) -> DataFrame:
    """Score (article_url, text) rows; output raw label, rounded confidence and model name."""
    key = key or getattr(factory, "name", repr(factory))

    def run(batches):
        scorer = _scorer(factory, key)
        for pdf in batches:
            labels, conf = scorer.score(pdf["text"].tolist())
            yield pd.DataFrame({"article_url": pdf["article_url"], "raw_label": labels,
                                "confidence": np.round(np.asarray(conf, dtype=float), 4),
                                "model_name": scorer.name})

    return texts.select("article_url", "text").mapInPandas(run, SCORED_SCHEMA)


def scored_rows(texts: DataFrame, factory=LexiconScorer) -> DataFrame:
    """Score rows in the stored score shape with normalised labels and the run time."""
    raw = score_texts(texts, factory)
    return raw.select("article_url", normalize_label("raw_label", "model_name").alias("sentiment_label"),
                      F.bround("confidence", 4).alias("sentiment_score"), "model_name",
                      F.current_timestamp().alias("scored_at"))


class LabelError(ValueError):
    pass


def clean_labels(labels: DataFrame) -> DataFrame:
    """Hand labels with text and label, labels trimmed and upper-cased; fails on unknown labels or no rows."""
    df = labels.filter(F.col("text").isNotNull() & F.col("label").isNotNull()) \
        .select("label_id", "text", F.upper(F.regexp_replace("label", r"\A\s+|\s+\z", "")).alias("label"))
    stats = df.agg(F.count("*").alias("n"),
                   F.count_if(~F.col("label").isin(SENTIMENT_CLASSES)).alias("bad")).first()
    if stats["n"] == 0:
        raise LabelError("no labelled rows")
    if stats["bad"]:
        bad = [r[0] for r in df.filter(~F.col("label").isin(SENTIMENT_CLASSES)).select("label").distinct()
               .collect()]
        raise LabelError(f"unknown sentiment labels: {bad}")
    return df


def classification_metrics(truth_pred: DataFrame) -> DataFrame:
    """3 x 3 confusion counts with per-class precision, recall, F1 and support, accuracy and macro-F1."""
    spark = truth_pred.sparkSession
    grid = spark.createDataFrame([(t, p) for t in SENTIMENT_CLASSES for p in SENTIMENT_CLASSES],
                                 "true_label string, predicted_label string")
    counts = truth_pred.groupBy(F.col("label").alias("true_label"), F.col("pred").alias("predicted_label")) \
        .agg(F.count("*").alias("count"))
    cells = grid.join(counts, ["true_label", "predicted_label"], "left").fillna(0, subset=["count"])
    support = cells.groupBy("true_label").agg(F.sum("count").alias("support"))
    predicted = cells.groupBy(F.col("predicted_label").alias("true_label")).agg(F.sum("count").alias("_pp"))
    tp = cells.filter(F.col("true_label") == F.col("predicted_label")).select("true_label", F.col("count").alias("_tp"))
    per = support.join(predicted, "true_label").join(tp, "true_label")
    prec = F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("_tp") / F.col("support")).otherwise(0.0)
    per = per.select("true_label", "support", "_tp", prec.alias("precision"), rec.alias("recall"))
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                         .otherwise(0.0))
    totals = per.agg((F.sum("_tp") / F.sum("support")).alias("accuracy"), F.avg("f1").alias("macro_f1"))
    # totals is a single-row aggregate; a constant key attaches it to every cell.
    out = cells.join(per.drop("_tp"), "true_label").withColumn("_k", F.lit(1)) \
        .join(totals.withColumn("_k", F.lit(1)), "_k").drop("_k")
    return out.select("true_label", "predicted_label", F.col("count").cast("bigint").alias("count"),
                      F.col("support").cast("bigint").alias("support"), "precision", "recall", "f1", "accuracy",
                      "macro_f1")
