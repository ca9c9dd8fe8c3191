"""Classifier features: training rows from played history and the live
snapshot per club used to score remaining fixtures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.standings import with_form

FEATURES = ["rolling_points_5", "rolling_gd_5", "season_points", "season_gd", "season_position", "is_home",
            "win_rate", "games_played", "elo_rating", "elo_diff", "rolling_goals_for_5", "rolling_goals_against_5",
            "recent_win_streak"]

# Feature values for a club with no live history yet.
DEFAULTS = {"rolling_points_5": 5, "rolling_gd_5": 0, "season_points": 0, "season_gd": 0, "season_position": 10,
            "win_rate": 0.33, "games_played": 1, "elo_rating": 1500.0, "rolling_goals_for_5": 1.0,
            "rolling_goals_against_5": 1.0, "recent_win_streak": 0}

RESULTS = ["W", "D", "L"]


def pre_match_elo(team_rows: DataFrame, replayed: DataFrame) -> DataFrame:
    """Own pre-match rating and own-minus-opponent gap on each team row (1500 when missing)."""
    pre = replayed.select("league_id", "match_id", "home_elo_pre", "away_elo_pre")
    df = team_rows.join(pre, ["league_id", "match_id"], "left")
    own = F.coalesce(F.when(F.col("is_home"), F.col("home_elo_pre")).otherwise(F.col("away_elo_pre")), F.lit(1500.0))
    opp = F.coalesce(F.when(F.col("is_home"), F.col("away_elo_pre")).otherwise(F.col("home_elo_pre")), F.lit(1500.0))
    return df.withColumn("elo_rating", own).withColumn("elo_diff", own - opp).drop("home_elo_pre", "away_elo_pre")


def training_frame(team_rows: DataFrame, replayed: DataFrame) -> DataFrame:
    """Team-match rows with form features and the next match's result as target.

    ``is_home``, ``elo_rating`` and ``elo_diff`` describe the next match (the
    one being predicted); every other feature uses results up to and
    including the current match. Rows without a next-but-one match are
    dropped, so n matches give n - 2 rows.
    """
    df = pre_match_elo(with_form(team_rows), replayed)
    w = Window.partitionBy("league_id", "season", "team").orderBy(F.col("matchday").asc_nulls_last(), "match_id")
    df = df.select(
        "*",
        F.lead("result").over(w).alias("next_result"),
        F.lead("is_home").over(w).alias("_next_home"),
        F.lead("elo_rating").over(w).alias("_next_elo"),
        F.lead("elo_diff").over(w).alias("_next_diff"),
        F.lead("match_id").over(w).alias("next_match_id"),
        F.lead("matchday").over(w).alias("next_matchday"),
        F.lead("match_id", 2).over(w).alias("_after_next"))
    df = df.filter(F.col("_after_next").isNotNull())
    return df.select(
        "league_id", "season", "team", "matchday", "match_id", "opponent",
        F.col("_next_home").alias("is_home"), "goals_for", "goals_against", "points",
        "rolling_points_5", "rolling_gd_5", "rolling_goals_for_5", "rolling_goals_against_5",
        "season_points", "season_gd", "games_played", "win_rate", "season_position", "recent_win_streak",
        F.col("_next_elo").alias("elo_rating"), F.col("_next_diff").alias("elo_diff"), "next_result",
        (F.col("next_result") == "W").cast("int").alias("target_win"),
        (F.col("next_result") == "D").cast("int").alias("target_draw"),
        (F.col("next_result") == "L").cast("int").alias("target_loss"), "next_match_id", "next_matchday")


def feature_pairs(frame: DataFrame) -> DataFrame:
    """One row per match that training rows describe from both sides, with both clubs' features.

    The match is the next one of both rows; one that is the first or last of either club's season has no row."""
    columns = [c for c in FEATURES if c != "is_home"]

    def side(home: bool) -> Column:
        return F.max(F.when(F.col("is_home") == home, F.struct("team", "next_result", *columns)))

    pairs = frame.groupBy("league_id", "season", F.col("next_match_id").alias("match_id")).agg(
        F.max("next_matchday").alias("matchday"), side(True).alias("home"), side(False).alias("away"))
    y = F.when(F.col("home.next_result") == "W", 0).when(F.col("home.next_result") == "D", 1).otherwise(2)
    return pairs.where("home is not null and away is not null").select(
        "league_id", "season", "match_id", "matchday", F.col("home.team").alias("home_team"), F.col("away.team").alias("away_team"),
        y.alias("y"), *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("home", "away") for c in columns])


TRAINING_COLUMNS = [
    "league_id", "season", "team", "matchday", "match_id", "opponent", "is_home", "goals_for", "goals_against",
    "points", "rolling_points_5", "rolling_gd_5", "rolling_goals_for_5", "rolling_goals_against_5", "season_points",
    "season_gd", "games_played", "win_rate", "season_position", "recent_win_streak", "elo_rating", "elo_diff",
    "next_result", "target_win", "target_draw", "target_loss"]


def live_features(fact: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per live club describing its latest fact row, with its current rating.

    ``ratings`` holds (league_id, team_name, elo_rating) after each club's
    last played match; an unrated club reads 1500.
    """
    w = Window.partitionBy("league_id", "team_name").orderBy(F.col("matchweek_number").asc_nulls_first())
    last5 = w.rowsBetween(-4, 0)
    to_date = w.rowsBetween(Window.unboundedPreceding, 0)
    is_win = F.col("result") == "W"
    df = fact.select(
        "league_id", "team_name", "matchweek_number", "result",
        F.col("cumulative_points").alias("season_points"), F.col("cumulative_gd").alias("season_gd"),
        F.sum("points").over(last5).cast("bigint").alias("rolling_points_5"),
        F.sum("goal_difference").over(last5).cast("bigint").alias("rolling_gd_5"),
        F.avg("goals_for").over(last5).alias("rolling_goals_for_5"),
        F.avg("goals_against").over(last5).alias("rolling_goals_against_5"),
        F.sum(F.coalesce("goals_for", F.lit(0))).over(to_date).alias("_gf"),
        F.count("*").over(to_date).cast("int").alias("games_played"),
        F.sum(F.when(is_win, 1).otherwise(0)).over(to_date).alias("_wins"),
        F.row_number().over(w).alias("_rn"))
    df = df.withColumn("_miss", F.max(F.when(~is_win, F.col("_rn"))).over(to_date))
    pos = Window.partitionBy("league_id", "matchweek_number").orderBy(
        F.col("season_points").desc(), F.col("season_gd").desc(), F.col("_gf").desc(), F.col("team_name"))
    df = df.withColumn("season_position", F.row_number().over(pos))
    latest = Window.partitionBy("league_id", "team_name").orderBy(F.col("_rn").desc())
    df = df.withColumn("_last", F.row_number().over(latest)).filter("_last = 1")
    df = df.join(ratings.select("league_id", "team_name", "elo_rating"), ["league_id", "team_name"], "left")
    return df.select(
        "league_id", "team_name", F.col("matchweek_number").alias("last_matchweek"), "rolling_points_5",
        "rolling_gd_5", "rolling_goals_for_5", "rolling_goals_against_5", "season_points", "season_gd",
        "games_played", (F.col("_wins") / F.col("games_played")).alias("win_rate"),
        (F.col("_rn") - F.coalesce(F.col("_miss"), F.lit(0))).cast("int").alias("recent_win_streak"),
        "season_position", F.coalesce("elo_rating", F.lit(1500.0)).alias("elo_rating"))


def fixture_snapshot(fixtures: DataFrame, live: DataFrame) -> DataFrame:
    """Both sides of each remaining fixture with the club's latest features, venue and Elo gap.

    A club without live features takes the defaults.
    """
    def side(is_home: bool) -> DataFrame:
        team, opp = ("home_team", "away_team") if is_home else ("away_team", "home_team")
        return fixtures.select("league_id", "match_id", F.col(team).alias("team_name"),
                               F.col(opp).alias("_opp"), F.lit(is_home).alias("is_home"))
    sides = side(True).unionByName(side(False))
    feats = live.drop("last_matchweek")
    df = sides.join(feats, ["league_id", "team_name"], "left")
    opp = live.select("league_id", F.col("team_name").alias("_opp"), F.col("elo_rating").alias("_opp_elo"))
    df = df.join(opp, ["league_id", "_opp"], "left")
    filled = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in DEFAULTS.items()}
    own_elo = filled["elo_rating"]
    opp_elo = F.coalesce(F.col("_opp_elo"), F.lit(DEFAULTS["elo_rating"]))
    return df.select(
        "league_id", "match_id", "team_name", "is_home",
        filled["rolling_points_5"].cast("bigint").alias("rolling_points_5"),
        filled["rolling_gd_5"].cast("bigint").alias("rolling_gd_5"),
        filled["season_points"].cast("bigint").alias("season_points"),
        filled["season_gd"].cast("bigint").alias("season_gd"),
        filled["season_position"].cast("int").alias("season_position"),
        filled["win_rate"].cast("double").alias("win_rate"),
        filled["games_played"].cast("int").alias("games_played"),
        own_elo.cast("double").alias("elo_rating"), (own_elo - opp_elo).cast("double").alias("elo_diff"),
        filled["rolling_goals_for_5"].cast("double").alias("rolling_goals_for_5"),
        filled["rolling_goals_against_5"].cast("double").alias("rolling_goals_against_5"),
        filled["recent_win_streak"].cast("int").alias("recent_win_streak"))
