"""Report queries over the gold fact and the stored forecasts: team series,
weekly tables and totals, extremes, thin-data rules and title-odds views.

Each returns a DataFrame over all leagues; order is exposed as a rank or
position column rather than a sort of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_ARTICLES = 8


def team_series(fact: DataFrame, team: str) -> DataFrame:
    """Fact rows of one club in every league, matched ignoring case."""
    return fact.filter(F.lower("team_name") == F.lower(F.lit(team)))


def matchweek_table(fact: DataFrame, dim_team: DataFrame) -> DataFrame:
    w = Window.partitionBy("league_id", "matchweek_number").orderBy(
        F.col("cumulative_points").desc(), F.col("cumulative_gd").desc(), F.col("team_name"))
    meta = dim_team.select("league_id", "team_name", "short_name", "tla", "crest_url")
    return fact.join(meta, ["league_id", "team_name"], "left").select(
        "league_id", "matchweek_number", F.row_number().over(w).alias("position"), "team_name", "short_name",
        "tla", "crest_url", "result", "points", "cumulative_points", "cumulative_gd", "avg_sentiment_score",
        "article_count")


def matchweek_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("league_id", "matchweek_number").agg(
        F.count("*").alias("clubs"), F.sum("goals_for").cast("bigint").alias("total_goals"),
        F.sum("article_count").cast("bigint").alias("total_articles"),
        F.bround(F.avg("avg_sentiment_score"), 4).alias("mean_sentiment"))


def sentiment_extremes(fact: DataFrame, k: int = 5) -> DataFrame:
    part = Window.partitionBy("league_id", "matchweek_number")
    top = part.orderBy(F.col("avg_sentiment_score").desc(), F.col("team_name"))
    bottom = part.orderBy(F.col("avg_sentiment_score").asc(), F.col("team_name").desc())
    ranked = fact.select("league_id", "matchweek_number", "team_name", "avg_sentiment_score",
                         F.row_number().over(top).alias("_top"), F.row_number().over(bottom).alias("_bottom"))
    pos = ranked.filter(F.col("_top") <= k).select(
        "league_id", "matchweek_number", F.lit("most_positive").alias("list"), F.col("_top").alias("position"),
        "team_name", "avg_sentiment_score")
    neg = ranked.filter(F.col("_bottom") <= k).select(
        "league_id", "matchweek_number", F.lit("most_negative").alias("list"), F.col("_bottom").alias("position"),
        "team_name", "avg_sentiment_score")
    return pos.unionByName(neg)


def covered_sentiment(fact: DataFrame, min_articles: int = MIN_ARTICLES) -> DataFrame:
    rows = fact.filter(F.col("article_count") >= min_articles)
    week = Window.partitionBy("league_id", "matchweek_number")
    club = Window.partitionBy("league_id", "team_name")
    return rows.select(
        "league_id", "team_name", "matchweek_number", "result", "points", "goal_difference",
        "avg_sentiment_score", "article_count",
        ((F.count("*").over(week) >= 4) &
         (F.size(F.collect_set("avg_sentiment_score").over(week)) >= 2)).alias("league_view_ok"),
        (F.count("*").over(club) >= 3).alias("team_view_ok"))


def sentiment_matrix(fact: DataFrame, min_articles: int = MIN_ARTICLES) -> DataFrame:
    cells = fact.select("league_id", "team_name", "matchweek_number", "article_count",
                        F.when(F.col("article_count") >= min_articles, F.col("avg_sentiment_score")).alias("sentiment"))
    club = Window.partitionBy("league_id", "team_name")
    league = Window.partitionBy("league_id")
    cells = cells.withColumn("row_mean", F.avg("sentiment").over(club)) \
        .withColumn("_any", F.count("sentiment").over(league))
    order = cells.select("league_id", "team_name", "row_mean").distinct() \
        .withColumn("club_order", F.row_number().over(
            league.orderBy(F.col("row_mean").desc_nulls_last(), F.col("team_name"))))
    return cells.filter(F.col("_any") > 0).join(order.drop("row_mean"), ["league_id", "team_name"]).select(
        "league_id", "team_name", "matchweek_number", "sentiment", "article_count", "row_mean", "club_order")


def team_record(fact: DataFrame) -> DataFrame:
    seq = F.array_sort(F.collect_list(F.struct("matchweek_number", "cumulative_points", "result")))
    agg = fact.groupBy("league_id", "team_name").agg(
        F.count("*").alias("played"), F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"), F.count_if(F.col("result") == "L").alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.max_by(F.struct("cumulative_points", "cumulative_gd"),
                 F.struct(F.col("matchweek_number"), F.col("cumulative_points"))).alias("_last"),
        seq.alias("_seq"))
    n = F.size("_seq")
    return agg.select(
        "league_id", "team_name", "played", "wins", "draws", "losses", "goals_for", "goals_against",
        F.col("_last.cumulative_points").alias("points"), F.col("_last.cumulative_gd").alias("goal_difference"),
        F.transform(F.slice("_seq", F.greatest(n - 4, F.lit(1)), 5), lambda s: s["result"]).alias("form"))


# -- title odds and forecast views ----------------------------------------------

def latest_runs(history: DataFrame) -> DataFrame:
    """Per slice (league, season, matchweek, version) only the rows of its newest run."""
    w = Window.partitionBy("league_id", "season", "matchweek", "model_version")
    return history.withColumn("_newest", F.max("scored_at").over(w)) \
        .filter(F.col("scored_at") == F.col("_newest")).drop("_newest")


def latest_projection(history: DataFrame) -> DataFrame:
    """Rows of each league's newest run (greatest scored_at; ties to the greater version)."""
    runs = history.groupBy("league_id").agg(
        F.max_by(F.struct("scored_at", "model_version"), F.struct("scored_at", "model_version")).alias("_run"))
    return history.join(runs, "league_id").filter(
        (F.col("scored_at") == F.col("_run.scored_at")) & (F.col("model_version") == F.col("_run.model_version"))) \
        .drop("_run")


def title_odds_summary(history: DataFrame) -> DataFrame:
    proj = latest_projection(history)
    league = Window.partitionBy("league_id")
    ranked = proj.withColumn("rank", F.row_number().over(
        league.orderBy(F.col("win_probability").desc(), F.col("team_name"))))
    second = F.max(F.when(F.col("rank") == 2, F.col("win_probability"))).over(league)
    first = F.max(F.when(F.col("rank") == 1, F.col("win_probability"))).over(league)
    return ranked.select(
        "league_id", "rank", "team_name", "win_probability", "top4_probability",
        F.sum("win_probability").over(league).alias("total_probability"),
        (first - second).alias("favourite_lead"),
        F.count_if(F.col("top4_probability") > 0.9).over(league).alias("near_certain_top4"))


def title_share_top_k(history: DataFrame, k: int = 5) -> DataFrame:
    proj = latest_projection(history)
    w = Window.partitionBy("league_id").orderBy(F.col("win_probability").desc(), F.col("team_name"))
    ranked = proj.withColumn("_pos", F.row_number().over(w))
    top = ranked.filter(F.col("_pos") <= k).select(
        "league_id", F.col("_pos").alias("position"), F.col("team_name").alias("label"),
        F.col("win_probability").alias("share"))
    rest = ranked.filter(F.col("_pos") > k).groupBy("league_id").agg(F.sum("win_probability").alias("share")) \
        .select("league_id", F.lit(k + 1).alias("position"), F.lit("Rest of the field").alias("label"), "share")
    return top.unionByName(rest)


def article_share_top_k(fact: DataFrame, history: DataFrame, k: int = 6) -> DataFrame:
    covered = fact.filter(F.col("article_count") > 0)
    contenders = latest_projection(history).select("league_id", "team_name").distinct() \
        .withColumn("_contender", F.lit(True))
    rows = covered.join(contenders, ["league_id", "team_name"], "left")
    week = Window.partitionBy("league_id", "matchweek_number")
    rank_w = week.orderBy(F.col("article_count").desc(), F.col("team_name"))
    c = rows.filter(F.col("_contender").isNotNull()).withColumn("_pos", F.row_number().over(rank_w))
    totals = rows.groupBy("league_id", "matchweek_number").agg(F.sum("article_count").cast("bigint").alias("total"))
    top = c.filter(F.col("_pos") <= k).select(
        "league_id", "matchweek_number", F.col("_pos").cast("int").alias("position"),
        F.col("team_name").alias("label"), F.col("article_count").alias("articles"))
    top_keys = top.select("league_id", "matchweek_number", F.col("label").alias("team_name"))
    rest = rows.join(top_keys, ["league_id", "matchweek_number", "team_name"], "left_anti") \
        .groupBy("league_id", "matchweek_number").agg(F.sum("article_count").cast("bigint").alias("articles"))
    n_top = top.groupBy("league_id", "matchweek_number").agg(F.count("*").alias("_n"))
    rest = rest.join(n_top, ["league_id", "matchweek_number"], "left").select(
        "league_id", "matchweek_number", (F.coalesce("_n", F.lit(0)) + 1).cast("int").alias("position"),
        F.lit("All other clubs").alias("label"), "articles")
    return top.unionByName(rest).join(totals, ["league_id", "matchweek_number"])


def odds_history(history: DataFrame, version: str | None = None) -> DataFrame:
    runs = latest_runs(history)
    if version is None:
        pick = history.groupBy("league_id").agg(
            F.max_by("model_version", F.struct("scored_at", "model_version")).alias("_version"))
        runs = runs.join(pick, "league_id").filter(F.col("model_version") == F.col("_version"))
    else:
        runs = runs.filter(F.col("model_version") == version)
    return runs.select("league_id", "season", "matchweek", "model_version", "team_name", "win_probability",
                       "top4_probability", "scored_at")


def favourites_trend(history: DataFrame, n: int = 6) -> DataFrame:
    series = odds_history(history)
    league = Window.partitionBy("league_id")
    series = series.withColumn("_weeks", F.size(F.collect_set("matchweek").over(league))) \
        .withColumn("_last", F.max("matchweek").over(league)).filter(F.col("_weeks") >= 2)
    fav = series.filter(F.col("matchweek") == F.col("_last")).withColumn(
        "_r", F.row_number().over(league.orderBy(F.col("win_probability").desc(), F.col("team_name")))) \
        .filter(F.col("_r") <= n).select("league_id", "team_name")
    return series.join(fav, ["league_id", "team_name"], "left_semi").select(
        "league_id", "team_name", "matchweek", "win_probability")


def forecast_view(forecasts: DataFrame, latest_rows: DataFrame, week: int | None = None) -> DataFrame:
    status = latest_rows.select("league_id", F.col("id").alias("match_id"), "status", "score_home", "score_away")
    df = forecasts.join(status, ["league_id", "match_id"], "left")
    played = F.coalesce(F.col("status") == "FINISHED", F.lit(False))
    df = df.withColumn("played", played)
    if week is None:
        pick = df.filter(~F.col("played")).groupBy("league_id").agg(F.min("matchday").alias("_week"))
        df = df.join(pick, "league_id").filter(F.col("matchday") == F.col("_week"))
    else:
        df = df.filter(F.col("matchday") == week)
    w = Window.partitionBy("league_id").orderBy("utc_date", "match_id")
    return df.select(
        "league_id", "matchday", F.row_number().over(w).alias("kickoff_order"), "match_id", "utc_date",
        "home_team_name", "away_team_name", "p_home", "p_draw", "p_away", "played",
        F.when(F.col("played"), F.col("score_home")).alias("home_goals"),
        F.when(F.col("played"), F.col("score_away")).alias("away_goals"))


def forecast_outlook(forecasts: DataFrame) -> DataFrame:
    best = F.greatest("p_home", "p_draw", "p_away")
    pick = (F.when(F.col("p_home") == best, F.lit("home"))
            .when(F.col("p_draw") == best, F.lit("draw")).otherwise(F.lit("away")))
    df = forecasts.select("*", best.alias("_best"), pick.alias("_pick"))
    agg = df.groupBy("league_id", "matchday").agg(
        F.count("*").alias("fixtures"), F.avg("p_home").alias("mean_p_home"), F.avg("p_draw").alias("mean_p_draw"),
        F.avg("p_away").alias("mean_p_away"), F.sum("p_home").alias("expected_home_wins"),
        F.max_by(F.struct("match_id", "_pick", "_best"), F.struct(F.col("_best"), -F.col("match_id"))).alias("_s"))
    return agg.select(
        "league_id", "matchday", "fixtures", "mean_p_home", "mean_p_draw", "mean_p_away", "expected_home_wins",
        F.col("_s.match_id").alias("surest_match_id"), F.col("_s._pick").alias("pick"),
        F.col("_s._best").alias("confidence"))
