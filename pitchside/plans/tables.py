"""League tables, dimensions and per-club form series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import standings
from pitchside.plans.context import JobContext


def league_tables_by_matchweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's live table after every matchweek with a finished match."""
    ctx = JobContext(spark, data_dir)
    return standings.tables_by_matchweek(ctx.silver_matches)


def final_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final (or current) table of every league season, with the champion."""
    ctx = JobContext(spark, data_dir)
    return standings.final_tables(ctx.team_rows).select(
        "league_id", "season", "team", "played", "points", "goals_for", "goal_difference", "rank", "is_champion")


def build_dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team dimension with newest metadata and a key by name; stored in gold."""
    ctx = JobContext(spark, data_dir)
    return ctx.warehouse.write(standings.dim_team(ctx.tables.raw_matches, ctx.names), "gold", "dim_team")


def build_dim_matchweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matchweek dimension with date range and completeness; stored in gold."""
    ctx = JobContext(spark, data_dir)
    return ctx.warehouse.write(standings.dim_matchweek(ctx.tables.raw_matches), "gold", "dim_matchweek")


def _form(ctx: JobContext) -> DataFrame:
    return standings.with_form(ctx.team_rows)


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-five-match form of each club at every match."""
    return _form(JobContext(spark, data_dir)).select(
        "league_id", "season", "team", "match_id", "matchday", "rolling_points_5", "rolling_gd_5",
        "rolling_goals_for_5", "rolling_goals_against_5")


def season_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running season totals of each club after every match."""
    return _form(JobContext(spark, data_dir)).select(
        "league_id", "season", "team", "match_id", "matchday", "season_points", "season_gd",
        "season_goals_for", "season_goals_against", "games_played", "win_rate")


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive wins ending at every match, restarting each season."""
    return _form(JobContext(spark, data_dir)).select(
        "league_id", "season", "team", "match_id", "matchday", "result", "recent_win_streak")


def season_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """League position after every round among the clubs that played it."""
    return _form(JobContext(spark, data_dir)).select(
        "league_id", "season", "team", "match_id", "matchday", "season_points", "season_gd", "season_position")


def next_result_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-match result of each club row, as a training target."""
    ctx = JobContext(spark, data_dir)
    df = standings.with_next_result(ctx.team_rows)
    return df.filter(df.next_result.isNotNull()).select(
        "league_id", "season", "team", "match_id", "matchday", "next_result",
        "target_win", "target_draw", "target_loss")
