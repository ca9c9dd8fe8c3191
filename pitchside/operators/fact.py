"""Gold fact: each club's result per played matchweek beside the news sentiment
that preceded it, with running points and goal difference."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.standings import live_team_rows


def team_week_fact(silver: DataFrame, sentiment: DataFrame, dim_team: DataFrame, dim_matchweek: DataFrame) -> DataFrame:
    rows = live_team_rows(silver).withColumnRenamed("matchday", "matchweek_number")
    joined = rows.join(sentiment, ["league_id", "team_name", "matchweek_number"], "left")
    w = Window.partitionBy("league_id", "team_name") \
        .orderBy(F.col("matchweek_number").asc_nulls_last(), F.col("match_id")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    fact = joined.select(
        "league_id", "team_name", "matchweek_number", "result", "goals_for", "goals_against", "points",
        "goal_difference",
        F.coalesce("avg_sentiment_score", F.lit(0.0)).alias("avg_sentiment_score"),
        F.coalesce("article_count", F.lit(0)).cast("bigint").alias("article_count"),
        F.sum("points").over(w).cast("bigint").alias("cumulative_points"),
        F.sum(F.coalesce("goal_difference", F.lit(0))).over(w).cast("bigint").alias("cumulative_gd"))
    fact = fact.join(dim_team.select("league_id", "team_name", "team_key"), ["league_id", "team_name"], "left")
    fact = fact.join(dim_matchweek.select("league_id", "matchweek_number", "matchweek_key"),
                     ["league_id", "matchweek_number"], "left")
    return fact.select(
        "league_id", "team_key", "matchweek_key", "team_name", "matchweek_number", "result", "goals_for",
        "goals_against", "points", "goal_difference", "avg_sentiment_score", "article_count",
        "cumulative_points", "cumulative_gd")


def next_week_pairs(fact: DataFrame) -> DataFrame:
    """Sentiment and coverage of exactly the following matchweek (a gap is not bridged)."""
    nxt = fact.select("league_id", "team_name", (F.col("matchweek_number") - 1).alias("matchweek_number"),
                      F.col("avg_sentiment_score").alias("next_sentiment"),
                      F.col("article_count").alias("next_article_count"))
    return fact.join(nxt, ["league_id", "team_name", "matchweek_number"], "left").select(
        "league_id", "team_name", "matchweek_number", "points", "avg_sentiment_score", "article_count",
        "next_sentiment", "next_article_count")
