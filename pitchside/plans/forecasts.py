"""Forecast storage, evaluation, title projection and the title-odds views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions import forecast as fc
from pitchside.functions.football import outcome_code
from pitchside.operators import evaluation, projection, standings, views
from pitchside.operators.cleaning import LIVE_SEASON, latest_by, latest_ingest, latest_live_rows
from pitchside.plans.context import JobContext

FORECAST_COLS = ["match_id", "league_id", "season", "matchday", "utc_date", "home_team_name", "away_team_name",
                 "p_home", "p_draw", "p_away", "model_version", "predicted_at"]
HISTORY_COLS = ["league_id", "season", "matchweek", "model_version", "team_name", "win_probability",
                "avg_final_points", "avg_final_rank", "simulations_won", "total_simulations", "top4_probability",
                "relegation_probability", "points_p10", "points_p90", "scored_at"]
SLICE = ["league_id", "season", "matchweek", "model_version"]
PROJECTION_VERSION = "montecarlo-v1"
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


# -- storage -------------------------------------------------------------------

def record_fixture_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest forecast per live fixture; the stored table is upserted by match id."""
    ctx = JobContext(spark, data_dir)
    runs = ctx.tables.fixture_forecasts.select(*FORECAST_COLS)
    ctx.warehouse.merge(runs, "gold", "fixture_predictions", ["league_id", "match_id"], "predicted_at")
    return latest_by(runs, ["league_id", "match_id"], [F.col("predicted_at").desc()])


def record_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-odds history where each slice holds only its newest run; slices overwrite on rerun."""
    ctx = JobContext(spark, data_dir)
    latest = ctx.title_history.select(*HISTORY_COLS)
    ctx.warehouse.write_slices(latest, "gold", "title_prediction_history", SLICE)
    return latest


# -- evaluation ------------------------------------------------------------------

def _scored_versions(ctx: JobContext) -> DataFrame:
    return evaluation.newest_per_version(ctx.tables.fixture_forecasts)


def forecast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-match log loss, Brier, RPS and hit of each model version's newest forecast."""
    ctx = JobContext(spark, data_dir)
    return evaluation.forecast_losses(_scored_versions(ctx), ctx.silver_matches)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean losses and accuracy per league and model version."""
    ctx = JobContext(spark, data_dir)
    losses = evaluation.forecast_losses(_scored_versions(ctx), ctx.silver_matches)
    return evaluation.summarize(losses, ["league_id", "model_version"])


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table per model version, outcome and bin (8 bins), with calibration error."""
    ctx = JobContext(spark, data_dir)
    scored = _scored_versions(ctx).join(evaluation.scored_matches(ctx.silver_matches).drop("matchday"),
                                        ["league_id", "match_id"])
    return evaluation.calibration_table(scored, bins=8)


def paired_bootstrap(spark: SparkSession, data_dir: str, a: str = "blend-v1", b: str = "blend-v2",
                     replicates: int = 2000, seed: int = 0) -> DataFrame:
    """Is version a's log loss lower than b's? Bootstrap interval of the mean paired difference."""
    ctx = JobContext(spark, data_dir)
    losses = evaluation.forecast_losses(_scored_versions(ctx), ctx.silver_matches)
    la = losses.filter(F.col("model_version") == a).select("league_id", "match_id", F.col("log_loss").alias("la"))
    lb = losses.filter(F.col("model_version") == b).select("league_id", "match_id", F.col("log_loss").alias("lb"))
    diffs = la.join(lb, ["league_id", "match_id"]).select(
        (F.col("la") - F.col("lb")).alias("d"), F.concat_ws(":", "league_id", "match_id").alias("_key"))
    out = evaluation.paired_bootstrap(diffs, replicates, seed)
    low, high = F.col("q")[0], F.col("q")[1]
    return out.select(
        F.lit(a).alias("a"), F.lit(b).alias("b"), "n", "mean_diff", low.alias("ci_low"), high.alias("ci_high"),
        F.when(low > 0, "b").when(high < 0, "a").otherwise("unclear").alias("verdict"))


def live_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts on finished live matches, overall and per matchweek, beside a history prior."""
    ctx = JobContext(spark, data_dir)
    scored = ctx.stored_forecasts.drop("matchday").join(evaluation.scored_matches(ctx.silver_matches),
                                                        ["league_id", "match_id"])
    hist = latest_ingest(ctx.tables.historical_matches, ["league_id", "id"]).filter(
        F.col("score_home").isNotNull() & F.col("score_away").isNotNull()).select(
        "league_id", F.col("score_home").alias("home_goals"), F.col("score_away").alias("away_goals"))
    prior = evaluation.outcome_prior(hist, ["league_id"]).select(
        "league_id", F.col("home_share").alias("b_home"), F.col("draw_share").alias("b_draw"),
        F.col("away_share").alias("b_away"))
    df = scored.join(prior, "league_id", "left").select(
        "league_id", "matchday", fc.log_loss("y").alias("ll"), fc.rps("y").alias("rps"),
        fc.brier("y").alias("brier"), fc.correct("y").alias("hit"),
        F.when(F.col("b_home").isNotNull(), fc.log_loss("y", "b_home", "b_draw", "b_away")).alias("b_ll"),
        F.when(F.col("b_home").isNotNull(), fc.correct("y", "b_home", "b_draw", "b_away")).alias("b_hit"))
    metrics = [F.count("*").alias("n"), F.avg("ll").alias("log_loss"), F.avg("rps").alias("rps"),
               F.avg("brier").alias("brier"), F.avg("hit").alias("accuracy"),
               F.avg("b_ll").alias("baseline_log_loss"), F.avg("b_hit").alias("baseline_accuracy")]
    weekly = df.groupBy("league_id", F.col("matchday").alias("matchweek")).agg(*metrics)
    overall = df.groupBy("league_id").agg(*metrics).select("league_id", F.lit(None).cast("bigint").alias("matchweek"),
                                                           *[m for m in weekly.columns[2:]])
    return weekly.unionByName(overall)


def forecast_accuracy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses of all stored forecasts by whole weeks before kickoff, beside the last forecast of the same matches.

    One row per league and lead time, and one over all leagues with a null league_id. A match counts once in
    each row, with its newest forecast of that week."""
    ctx = JobContext(spark, data_dir)
    matches = ctx.silver_matches.filter("home_goals is not null and away_goals is not null").select(
        "league_id", F.col("id").alias("match_id"), "match_date", outcome_code("home_goals", "away_goals").alias("y"))
    ahead = F.unix_micros("match_date") - F.unix_micros("predicted_at")
    made = ctx.tables.fixture_forecasts.join(matches, ["league_id", "match_id"]).filter("predicted_at < match_date").select(
        "league_id", "match_id", F.floor(ahead / F.lit(WEEK_MICROS)).cast("int").alias("weeks_ahead"), "predicted_at", "model_version",
        fc.log_loss("y").alias("log_loss"), fc.rps("y").alias("rps"), fc.brier("y").alias("brier"), fc.correct("y").alias("correct"))
    newest = latest_by(made, ["league_id", "match_id", "weeks_ahead"], [F.desc("predicted_at"), F.desc("model_version")])
    last = Window.partitionBy("league_id", "match_id").orderBy("weeks_ahead")
    both = newest.select("*", *[F.first(c).over(last).alias(f"last_{c}") for c in ("log_loss", "rps")])
    rows = both.withColumn("league_id", F.explode(F.array("league_id", F.lit(None).cast("bigint"))))
    return rows.groupBy("league_id", "weeks_ahead").agg(
        F.count("*").alias("n"), F.avg("log_loss").alias("log_loss"), F.avg("rps").alias("rps"), F.avg("brier").alias("brier"),
        F.avg("correct").alias("accuracy"), F.avg("last_log_loss").alias("last_log_loss"), F.avg("last_rps").alias("last_rps"))


def outcome_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home, draw and away shares of played matches per league and season."""
    ctx = JobContext(spark, data_dir)
    return evaluation.outcome_prior(ctx.played, ["league_id", "season"])


def margin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning-margin pool per league (default pool when a league has no decisive result)."""
    ctx = JobContext(spark, data_dir)
    return evaluation.margin_distribution(ctx.silver_matches, ctx.tables.raw_matches)


def blend_forecasts(spark: SparkSession, data_dir: str, weights: DataFrame | None = None) -> DataFrame:
    """Weighted blend of each match's component forecasts (newest per version), renormalised."""
    ctx = JobContext(spark, data_dir)
    comps = evaluation.newest_per_version(ctx.tables.fixture_forecasts)
    if weights is None:
        comps = comps.withColumn("weight", F.lit(0.5))
    else:
        comps = comps.join(weights.select(F.col("version").alias("model_version"), "weight"), "model_version")
    agg = comps.groupBy("league_id", "match_id").agg(
        *[F.sum(F.col("weight") * F.col(f"p_{o}")).alias(o) for o in ("home", "draw", "away")],
        F.count("*").cast("int").alias("components"))
    total = F.col("home") + F.col("draw") + F.col("away")
    return agg.select("league_id", "match_id", (F.col("home") / total).alias("p_home"),
                      (F.col("draw") / total).alias("p_draw"), (F.col("away") / total).alias("p_away"), "components")


def scoreline_outcome_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome probabilities of remaining fixtures from each club's mean goals, on a Poisson grid."""
    ctx = JobContext(spark, data_dir)
    means = ctx.team_rows.groupBy("league_id", "team").agg(F.avg("goals_for").alias("lam"))
    df = ctx.remaining.join(means.select("league_id", F.col("team").alias("home_team"), F.col("lam").alias("lh")),
                            ["league_id", "home_team"], "left") \
        .join(means.select("league_id", F.col("team").alias("away_team"), F.col("lam").alias("la")),
              ["league_id", "away_team"], "left")
    df = df.select("league_id", "match_id", F.coalesce("lh", F.lit(1.0)).alias("lambda_home"),
                   F.coalesce("la", F.lit(1.0)).alias("lambda_away"))
    ph, pd_, pa = fc.scoreline_outcome_probs("lambda_home", "lambda_away")
    return df.select("*", ph.alias("p_home"), pd_.alias("p_draw"), pa.alias("p_away"))


# -- projection -------------------------------------------------------------------

def _scenarios(ctx: JobContext, n: int = projection.N_SCENARIOS, seed: int = 0):
    table = standings.live_points_table(ctx.silver_matches)
    fx = ctx.remaining.join(ctx.stored_forecasts.select("league_id", "match_id", "p_home", "p_draw"),
                            ["league_id", "match_id"])
    teams = table.select("league_id", "team_name")
    fx = fx.join(teams.withColumnRenamed("team_name", "home_team"), ["league_id", "home_team"], "left_semi") \
        .join(teams.withColumnRenamed("team_name", "away_team"), ["league_id", "away_team"], "left_semi")
    margins = evaluation.margin_distribution(ctx.silver_matches, ctx.tables.raw_matches)
    return table, projection.scenario_finishes(table, fx, margins, n, seed)


def project_title_race(spark: SparkSession, data_dir: str, n: int = projection.N_SCENARIOS,
                       seed: int = 0) -> DataFrame:
    """Monte Carlo final-table projection per league; stored as latest predictions and appended to history."""
    ctx = JobContext(spark, data_dir)
    stored = ctx.warehouse.write(title_projection(ctx, n, seed), "gold", "title_predictions")
    ctx.warehouse.write_slices(title_run(ctx, stored), "gold", "title_prediction_history", SLICE)
    return stored


def title_projection(ctx: JobContext, n: int = projection.N_SCENARIOS, seed: int = 0) -> DataFrame:
    """Title, top-four and relegation chances from the layers of a job."""
    return projection.season_projection(_scenarios(ctx, n, seed)[1], n)


def title_run(ctx: JobContext, stored: DataFrame) -> DataFrame:
    """A projection as a run of the title history, under the latest matchweek played."""
    week = ctx.silver_matches.groupBy("league_id").agg(F.max("matchday").cast("int").alias("matchweek"))
    return stored.join(week, "league_id", "left").select(
        "league_id", F.lit(LIVE_SEASON).cast("int").alias("season"), "matchweek",
        F.lit(PROJECTION_VERSION).alias("model_version"), "team_name", "win_probability", "avg_final_points",
        "avg_final_rank", "simulations_won", "total_simulations", "top4_probability", "relegation_probability",
        "points_p10", "points_p90", F.current_timestamp().alias("scored_at"))


def finish_position_distribution(spark: SparkSession, data_dir: str, n: int = projection.N_SCENARIOS,
                                 seed: int = 0) -> DataFrame:
    """Simulated chance of each club finishing in each position, zero-filled."""
    ctx = JobContext(spark, data_dir)
    table, finishes = _scenarios(ctx, n, seed)
    return projection.finish_distribution(finishes, table, n)


# -- title odds and forecast views ----------------------------------------------------

def title_odds_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered odds of each league's latest projection with total, lead and near-certain top four."""
    return views.title_odds_summary(JobContext(spark, data_dir).tables.title_odds_history)


def title_share_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five title chances plus the rest of the field."""
    return views.title_share_top_k(JobContext(spark, data_dir).tables.title_odds_history)


def odds_history_latest(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Title-odds history of one model version (default: the most recently scored)."""
    return views.odds_history(JobContext(spark, data_dir).tables.title_odds_history, version)


def favourites_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of the latest week's six favourites when two or more weeks are stored."""
    return views.favourites_trend(JobContext(spark, data_dir).tables.title_odds_history)


def fixture_forecast_view(spark: SparkSession, data_dir: str, week: int | None = None) -> DataFrame:
    """A matchweek's stored forecasts with played flag and scores."""
    ctx = JobContext(spark, data_dir)
    return views.forecast_view(ctx.stored_forecasts, latest_live_rows(ctx.tables.raw_matches), week)


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and matchweek: mean probabilities, expected home wins, the most confident call."""
    return views.forecast_outlook(JobContext(spark, data_dir).stored_forecasts)
