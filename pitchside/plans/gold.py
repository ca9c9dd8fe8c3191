"""Attribution, sentiment and gold-layer jobs, and the report views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import attribution, fact as fact_ops, sentiment, views
from pitchside.plans.context import JobContext
from pitchside.sources.warehouse import cut_lineage


def article_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs each silver article names as whole words, or its searched club as fallback."""
    ctx = JobContext(spark, data_dir)
    articles = ctx.silver_articles.select("league_id", "article_url", "title", "description", "team_name")
    return attribution.mentions(articles, ctx.tables.team_aliases).select(
        "league_id", "article_url", "team_name", "first_pos", "fallback")


def article_fixture_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next fixture at or after publication and last fixture before it, per article and club."""
    ctx = JobContext(spark, data_dir)
    m = attribution.mentions(ctx.silver_articles, ctx.tables.team_aliases)
    return attribution.attach_fixtures(m, ctx.silver_fixtures).select(
        "league_id", "article_url", "team_name", "next_fixture_id", "next_matchweek", "next_kickoff",
        "previous_fixture_id", "previous_kickoff")


def attribute_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article-club attribution with polarity and next fixture; stored in silver."""
    ctx = JobContext(spark, data_dir)
    out = ctx.attributed.drop("published_at")
    return ctx.warehouse.write(out, "silver", "article_teams")


def current_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current score per article url; the stored score table is upserted by url."""
    ctx = JobContext(spark, data_dir)
    ctx.warehouse.merge(ctx.current_scores, "silver", "sentiment_scores", ["article_url"], "scored_at")
    return ctx.current_scores


def normalize_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored score with its raw label mapped to POSITIVE / NEGATIVE / NEUTRAL."""
    return sentiment.normalized_scores(JobContext(spark, data_dir).tables.sentiment_scores)


def sentiment_input_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text the sentiment scorer sees for each silver article."""
    return sentiment.scorer_text(JobContext(spark, data_dir).silver_articles)


def unscored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver articles with no stored score."""
    ctx = JobContext(spark, data_dir)
    return sentiment.unscored(ctx.silver_articles, ctx.tables.sentiment_scores).select("league_id", "article_url")


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and mean confidence per label over current scores."""
    return sentiment.scoring_summary(JobContext(spark, data_dir).current_scores)


def team_week_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity-weighted signed sentiment and article count per club and following matchweek."""
    return JobContext(spark, data_dir).team_week_sentiment


def build_team_week_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold fact of results beside pre-match sentiment; dimensions are written first."""
    ctx = JobContext(spark, data_dir)
    dim_team = ctx.warehouse.write(ctx.dim_team, "gold", "dim_team")
    dim_week = ctx.warehouse.write(ctx.dim_matchweek, "gold", "dim_matchweek")
    fact = fact_ops.team_week_fact(ctx.silver_matches, ctx.team_week_sentiment, dim_team, dim_week)
    return ctx.warehouse.write(fact, "gold", "fact_team_sentiment_performance")


def current_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest matchweek, points and goal difference per club."""
    from pitchside.operators.standings import current_standings as standings_of
    return standings_of(JobContext(spark, data_dir).fact)


def next_week_sentiment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the sentiment of exactly the following matchweek."""
    return fact_ops.next_week_pairs(JobContext(spark, data_dir).fact)


def _default_team(ctx: JobContext) -> str:
    row = ctx.fact.select("team_name").orderBy("team_name").first()
    return row[0] if row else ""


def team_sentiment_series(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """One club's sentiment by matchweek (any case); defaults to the first club by name."""
    ctx = JobContext(spark, data_dir)
    team = team if team is not None else _default_team(ctx)
    return views.team_series(ctx.fact, team).select(
        "league_id", "team_name", "matchweek_number", "avg_sentiment_score", "article_count")


def team_performance_series(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """One club's results and running totals by matchweek (any case)."""
    ctx = JobContext(spark, data_dir)
    team = team if team is not None else _default_team(ctx)
    return views.team_series(ctx.fact, team).select(
        "league_id", "team_name", "matchweek_number", "result", "goals_for", "goals_against", "points",
        "goal_difference", "cumulative_points", "cumulative_gd")


def matchweek_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table of every matchweek with club metadata."""
    ctx = JobContext(spark, data_dir)
    return views.matchweek_table(ctx.fact, ctx.dim_team)


def matchweek_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals, articles and mean sentiment per league matchweek."""
    return views.matchweek_totals(JobContext(spark, data_dir).fact)


def sentiment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most positive and five most negative clubs per league matchweek."""
    return views.sentiment_extremes(JobContext(spark, data_dir).fact)


def covered_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club-matchweeks with enough coverage, with thin-data flags."""
    return views.covered_sentiment(JobContext(spark, data_dir).fact)


def sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club x matchweek sentiment grid in long form with club order."""
    return views.sentiment_matrix(JobContext(spark, data_dir).fact)


def team_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season record per club with the last five results."""
    return views.team_record(JobContext(spark, data_dir).fact)


def article_share_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage share of the title contenders per matchweek, the rest folded."""
    ctx = JobContext(spark, data_dir)
    return views.article_share_top_k(ctx.fact, ctx.tables.title_odds_history)


def score_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score silver articles that have no stored score; the score table is upserted by url."""
    ctx = JobContext(spark, data_dir)
    todo = sentiment.unscored(ctx.silver_articles, ctx.tables.sentiment_scores)
    texts = sentiment.scorer_text(todo).dropDuplicates(["article_url"])
    stored = ctx.warehouse.read("silver", "sentiment_scores")
    if stored is None:
        stored = ctx.current_scores
    # An earlier run may have scored some of them; those keep their score.
    known = stored.join(texts.select("article_url"), "article_url", "left_semi")
    scored = ctx.scored(texts.join(known.select("article_url"), "article_url", "left_anti"))
    new = cut_lineage(known.select(*scored.columns).unionByName(scored))
    ctx.warehouse.merge(new, "silver", "sentiment_scores", ["article_url"], "scored_at", landed=ctx.current_scores)
    return new


def sentiment_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, per-class precision, recall and F1, accuracy and macro-F1 against hand labels."""
    from pitchside.functions.labels import normalize_label
    from pitchside.operators import scoring
    ctx = JobContext(spark, data_dir)
    labels = scoring.clean_labels(ctx.tables.sentiment_labels)
    texts = labels.select("text").distinct().withColumn("article_url", F.col("text"))
    preds = scoring.score_texts(texts).select(
        F.col("article_url").alias("text"), normalize_label("raw_label", "model_name").alias("pred"))
    return scoring.classification_metrics(labels.join(preds, "text"))


def sentiment_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of sentiment with points and goal difference, and of points with next week's sentiment."""
    from pitchside.operators.statistics import spearman
    ctx = JobContext(spark, data_dir)
    pairs = fact_ops.next_week_pairs(ctx.fact).join(
        ctx.fact.select("league_id", "team_name", "matchweek_number", "goal_difference"),
        ["league_id", "team_name", "matchweek_number"])
    covered = pairs.filter(F.col("article_count") > 0)
    rel = covered.select("league_id", F.lit("sentiment_vs_points").alias("relationship"),
                         F.col("avg_sentiment_score").alias("x"), F.col("points").cast("double").alias("y")) \
        .unionByName(covered.select("league_id", F.lit("sentiment_vs_gd").alias("relationship"),
                                    F.col("avg_sentiment_score").alias("x"),
                                    F.col("goal_difference").cast("double").alias("y"))) \
        .unionByName(pairs.filter(F.col("next_article_count") > 0).select(
            "league_id", F.lit("points_vs_next_sentiment").alias("relationship"),
            F.col("points").cast("double").alias("x"), F.col("next_sentiment").alias("y")))
    stats = spearman(rel.filter(F.col("x").isNotNull() & F.col("y").isNotNull()), ["league_id", "relationship"])
    coverage = ctx.fact.groupBy("league_id").agg(
        F.count_if(F.col("article_count") > 0).alias("covered_rows"),
        F.sum("article_count").cast("bigint").alias("articles"))
    leagues = coverage.select("league_id", F.explode(F.array(
        F.lit("sentiment_vs_points"), F.lit("sentiment_vs_gd"), F.lit("points_vs_next_sentiment"))).alias("relationship"))
    out = leagues.join(stats, ["league_id", "relationship"], "left").join(coverage, "league_id")
    return out.select("league_id", "relationship", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rho",
                      "p_value", "covered_rows", "articles")


def sentiment_beyond_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the news before a match say anything about its result that the stored forecast did not know?

    Rank correlation of the gap in sentiment between home and away club with the result, with the forecast, and with
    what the forecast missed: per league, and over all leagues with a null league_id."""
    from pitchside.operators.statistics import spearman
    ctx = JobContext(spark, data_dir)
    news = cut_lineage(ctx.team_week_sentiment.filter("avg_sentiment_score is not null"))
    matches = ctx.silver_matches.filter("home_goals is not null and away_goals is not null").withColumnRenamed("id", "match_id") \
        .join(ctx.stored_forecasts.select("league_id", "match_id", "p_home", "p_away"), ["league_id", "match_id"])
    for side in ("home", "away"):
        matches = matches.join(news.select("league_id", F.col("team_name").alias(f"{side}_team"), F.col("matchweek_number").alias("matchday"),
                                           F.col("avg_sentiment_score").alias(f"{side}_sentiment")), ["league_id", f"{side}_team", "matchday"])
    result, forecast = F.signum((F.col("home_goals") - F.col("away_goals")).cast("double")), F.col("p_home") - F.col("p_away")
    compared = {"sentiment_vs_result": result, "sentiment_vs_forecast": forecast, "sentiment_vs_surprise": result - forecast}
    pairs = matches.select(
        F.explode(F.array("league_id", F.lit(None).cast("bigint"))).alias("league_id"),
        F.round(F.col("home_sentiment") - F.col("away_sentiment"), 9).alias("x"),
        F.array(*[F.struct(F.lit(name).alias("relationship"), F.round(y, 9).alias("y")) for name, y in compared.items()]).alias("compared"))
    return spearman(pairs.select("league_id", "x", F.inline("compared")), ["league_id", "relationship"]).select(
        "league_id", "relationship", "n", "rho", "p_value")
