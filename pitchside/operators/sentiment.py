"""Sentiment scores: current score per article, the scorer's input text,
batch scoring of new articles and the team-by-matchweek aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.labels import normalize_label, signed_score

MAX_TEXT_CHARS = 500
# Unicode white space (Python's str.strip set) for trimming the scorer's text.
_WS_CLASS = r"\s\p{Z}\x{85}\x{1c}-\x{1f}"


def normalized_scores(scores: DataFrame) -> DataFrame:
    """Every stored score row with its label mapped by the producing model's family."""
    return scores.select(
        "article_url", "scored_at", "model_name", F.col("sentiment_label").alias("raw_label"),
        normalize_label("sentiment_label", "model_name").alias("sentiment_label"), "sentiment_score")


def current_scores(scores: DataFrame) -> DataFrame:
    """One score per article url: the newest scoring wins, label normalised."""
    w = Window.partitionBy("article_url").orderBy(F.col("scored_at").desc())
    latest = scores.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return latest.select(
        "article_url", normalize_label("sentiment_label", "model_name").alias("sentiment_label"),
        "sentiment_score", "model_name", "scored_at")


def scorer_text(articles: DataFrame) -> DataFrame:
    """Title and description (each only if not blank) joined by a space, stripped, first 500 chars."""
    blank = rf"\A[{_WS_CLASS}]*\z"

    def keep(col: str):
        return F.when(F.col(col).isNotNull() & ~F.col(col).rlike(blank), F.col(col))

    joined = F.concat_ws(" ", keep("title"), keep("description"))
    stripped = F.regexp_replace(joined, rf"\A[{_WS_CLASS}]+|[{_WS_CLASS}]+\z", "")
    return articles.select("league_id", "article_url", F.substring(stripped, 1, MAX_TEXT_CHARS).alias("text")) \
        .filter(F.col("text") != "")


def unscored(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Articles whose url has no stored score."""
    return articles.join(scores.select("article_url").distinct(), "article_url", "left_anti")


def team_week_sentiment(attributed: DataFrame, current: DataFrame) -> DataFrame:
    """Mean of polarity x signed score and distinct articles per club and the matchweek the news precedes."""
    rows = attributed.filter((F.col("polarity") != 0) & F.col("next_matchweek").isNotNull()) \
        .join(current.select("article_url", "sentiment_label", "sentiment_score"), "article_url")
    value = F.col("polarity") * signed_score("sentiment_label", "sentiment_score")
    return rows.groupBy("league_id", "team_name", F.col("next_matchweek").alias("matchweek_number")).agg(
        F.avg(value).alias("avg_sentiment_score"), F.countDistinct("article_url").alias("article_count"))


def scoring_summary(current: DataFrame) -> DataFrame:
    """Articles per label, the total, and mean confidence per label (4 places, half-even)."""
    w = Window.partitionBy()
    per = current.groupBy("sentiment_label").agg(
        F.count("*").alias("articles"), F.avg("sentiment_score").alias("_mean"))
    return per.select(
        "sentiment_label", "articles", F.sum("articles").over(w).cast("bigint").alias("total"),
        F.bround("_mean", 4).alias("mean_score"))
