"""League tables, dimensions and the per-club form windows.

Series windows are partitioned by (league, season, club): a club plays at
most a few dozen matches a season, so no window partition grows with the
data. Tables per matchweek are filled forward with a bounded explode of the
league's matchweek list instead of pairing every club with every week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.cleaning import canonicalize, latest_ingest

SERIES = ["league_id", "season", "team"]


def _series_window(partition=SERIES):
    return Window.partitionBy(*partition).orderBy(F.col("matchday").asc_nulls_last(), F.col("match_id"))


def live_team_rows(silver: DataFrame) -> DataFrame:
    """Club rows of finished live matches, null scores kept (they count as losses)."""
    def side(prefix: str, other: str) -> DataFrame:
        return silver.select(
            "league_id", "season", F.col("id").alias("match_id"), "matchday",
            F.col(f"{prefix}_team").alias("team_name"),
            F.col(f"{prefix}_result").alias("result"),
            F.col(f"{prefix}_goals").alias("goals_for"), F.col(f"{other}_goals").alias("goals_against"),
            F.col(f"{prefix}_points").alias("points"), F.col(f"{prefix}_gd").alias("goal_difference"))
    return side("home", "away").unionByName(side("away", "home"))


def tables_by_matchweek(silver: DataFrame) -> DataFrame:
    """Each league's table after every matchweek that has a finished match."""
    rows = live_team_rows(silver).filter(F.col("matchday").isNotNull())
    per_md = rows.groupBy("league_id", "team_name", "matchday").agg(
        F.count("*").alias("played"), F.sum("points").alias("points"),
        F.sum(F.coalesce("goals_for", F.lit(0))).alias("goals_for"),
        F.sum(F.coalesce("goals_against", F.lit(0))).alias("goals_against"),
        F.sum(F.coalesce("goal_difference", F.lit(0))).alias("goal_difference"))
    w = Window.partitionBy("league_id", "team_name").orderBy("matchday")
    running = per_md.select(
        "league_id", "team_name", "matchday",
        F.lead("matchday").over(w).alias("next_md"),
        *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias(c)
          for c in ["played", "points", "goals_for", "goals_against", "goal_difference"]])
    weeks = rows.groupBy("league_id").agg(F.array_sort(F.collect_set("matchday")).alias("weeks"))
    filled = running.join(weeks, "league_id").select(
        "*", F.explode(F.filter("weeks", lambda wk: (wk >= F.col("matchday")) &
                                (F.col("next_md").isNull() | (wk < F.col("next_md"))))).alias("matchweek"))
    rank_w = Window.partitionBy("league_id", "matchweek").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("team_name"))
    return filled.select(
        "league_id", "matchweek", "team_name", "played", "points", "goals_for", "goals_against",
        "goal_difference", F.row_number().over(rank_w).alias("rank"))


def final_tables(team_rows: DataFrame) -> DataFrame:
    """Table of every league season from played matches; rank 1 is champion."""
    agg = team_rows.groupBy("league_id", "season", "team").agg(
        F.count("*").alias("played"), F.sum("points").cast("bigint").alias("points"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum(F.col("goals_for") - F.col("goals_against")).cast("bigint").alias("goal_difference"))
    w = Window.partitionBy("league_id", "season").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("team"))
    return agg.withColumn("rank", F.row_number().over(w)).withColumn("is_champion", F.col("rank") == 1)


def dim_team(raw_matches: DataFrame, names: DataFrame) -> DataFrame:
    """One row per canonical club seen in any live fixture, newest metadata, key by name."""
    def side(p: str) -> DataFrame:
        return raw_matches.select(
            "league_id", F.col(f"{p}_team_name").alias("team_name"), F.col(f"{p}_team_id").alias("team_id"),
            F.col(f"{p}_team_short").alias("short_name"), F.col(f"{p}_team_tla").alias("tla"),
            F.col(f"{p}_team_crest").alias("crest_url"), "ingested_at")
    sides = canonicalize(side("home").unionByName(side("away")), names, "team_name")
    w = Window.partitionBy("league_id", "team_name").orderBy(
        F.col("ingested_at").desc(), F.col("short_name").desc(), F.col("crest_url").desc(), F.col("team_id").desc())
    newest = sides.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    key_w = Window.partitionBy("league_id").orderBy("team_name")
    return newest.select(
        "league_id", F.row_number().over(key_w).alias("team_key"), "team_id", "team_name",
        "short_name", "tla", "crest_url")


def dim_matchweek(raw_matches: DataFrame) -> DataFrame:
    """Per league and matchday: date range, fixtures, finished fixtures, completeness."""
    latest = latest_ingest(raw_matches, ["league_id", "id"]).filter(F.col("matchday").isNotNull())
    agg = latest.groupBy("league_id", "matchday").agg(
        F.min("utc_date").alias("start_date"), F.max("utc_date").alias("end_date"),
        F.count("*").alias("total_matches"),
        F.count_if(F.col("status") == "FINISHED").alias("matches_played"))
    return agg.select(
        "league_id", F.col("matchday").alias("matchweek_key"), F.col("matchday").alias("matchweek_number"),
        "start_date", "end_date", "total_matches", "matches_played",
        (F.col("matches_played") == F.col("total_matches")).alias("is_complete"))


# -- form windows over played team rows ---------------------------------------

def with_form(team_rows: DataFrame) -> DataFrame:
    """Adds rolling-five form, season-to-date totals, win streak and round position.

    All of these share one window specification, so the planner sorts each
    (league, season, club) series once. The streak is the row number minus
    the row number of the latest non-win.
    """
    w = _series_window()
    last5 = w.rowsBetween(-4, 0)
    to_date = w.rowsBetween(Window.unboundedPreceding, 0)
    gd = F.col("goals_for") - F.col("goals_against")
    is_win = F.col("result") == "W"
    df = team_rows.select(
        "*",
        F.sum("points").over(last5).cast("bigint").alias("rolling_points_5"),
        F.sum(gd).over(last5).cast("bigint").alias("rolling_gd_5"),
        F.avg("goals_for").over(last5).alias("rolling_goals_for_5"),
        F.avg("goals_against").over(last5).alias("rolling_goals_against_5"),
        F.sum("points").over(to_date).cast("bigint").alias("season_points"),
        F.sum(gd).over(to_date).cast("bigint").alias("season_gd"),
        F.sum("goals_for").over(to_date).cast("bigint").alias("season_goals_for"),
        F.sum("goals_against").over(to_date).cast("bigint").alias("season_goals_against"),
        F.count("*").over(to_date).cast("int").alias("games_played"),
        F.sum(F.when(is_win, 1).otherwise(0)).over(to_date).alias("_wins"),
        F.row_number().over(w).alias("_rn"))
    df = df.withColumn("_miss", F.max(F.when(F.col("result") != "W", F.col("_rn"))).over(to_date))
    df = df.withColumn("win_rate", F.col("_wins") / F.col("games_played")) \
        .withColumn("recent_win_streak", (F.col("_rn") - F.coalesce(F.col("_miss"), F.lit(0))).cast("int"))
    pos_w = Window.partitionBy("league_id", "season", "matchday").orderBy(
        F.col("season_points").desc(), F.col("season_gd").desc(), F.col("season_goals_for").desc(), F.col("team"))
    df = df.withColumn("season_position", F.row_number().over(pos_w))
    return df.drop("_wins", "_rn", "_miss")


def with_next_result(df: DataFrame) -> DataFrame:
    """Result of the club's next match in the same season, with one-hot targets."""
    nxt = F.lead("result").over(_series_window())
    df = df.withColumn("next_result", nxt)
    return df.select(
        "*",
        (F.col("next_result") == "W").cast("int").alias("target_win"),
        (F.col("next_result") == "D").cast("int").alias("target_draw"),
        (F.col("next_result") == "L").cast("int").alias("target_loss"))


def current_standings(fact: DataFrame) -> DataFrame:
    """Latest matchweek and running totals per club (the latest gd, not the season's peak)."""
    latest = fact.groupBy("league_id", "team_name").agg(
        F.max_by(F.struct("matchweek_number", "cumulative_points", "cumulative_gd"),
                 F.struct("matchweek_number", "cumulative_points")).alias("s"))
    return latest.select(
        "league_id", "team_name", F.col("s.matchweek_number").alias("last_matchweek"),
        F.col("s.cumulative_points").alias("current_points"), F.col("s.cumulative_gd").alias("current_gd"))


def live_points_table(silver: DataFrame) -> DataFrame:
    """Points and goal difference per club over all its finished live matches."""
    rows = live_team_rows(silver)
    return rows.groupBy("league_id", "team_name").agg(
        F.sum("points").cast("bigint").alias("points"),
        F.sum(F.coalesce("goal_difference", F.lit(0))).cast("bigint").alias("goal_difference"))

