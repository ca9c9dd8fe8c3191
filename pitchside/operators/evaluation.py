"""Forecast evaluation: per-match losses, summaries, reliability tables,
paired bootstrap, outcome priors and margin pools."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions import forecast as fc
from pitchside.functions.football import outcome_code

OUTCOMES = ["home", "draw", "away"]
DEFAULT_MARGINS = [1, 1, 1, 2, 2, 3]
PAIRS_PER_BUCKET = 20_000


def newest_per_version(forecasts: DataFrame) -> DataFrame:
    w = Window.partitionBy("league_id", "match_id", "model_version").orderBy(F.col("predicted_at").desc())
    return forecasts.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def scored_matches(silver: DataFrame) -> DataFrame:
    """Finished live matches with both scores and their outcome code."""
    return silver.filter(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()).select(
        "league_id", F.col("id").alias("match_id"), "matchday",
        outcome_code("home_goals", "away_goals").alias("y"))


def forecast_losses(forecasts: DataFrame, silver: DataFrame) -> DataFrame:
    """Log loss, Brier, RPS and hit of each forecast of a finished match."""
    df = forecasts.join(scored_matches(silver).drop("matchday"), ["league_id", "match_id"])
    return df.select(
        "league_id", "match_id", "model_version", "y",
        fc.log_loss("y").alias("log_loss"), fc.brier("y").alias("brier"), fc.rps("y").alias("rps"),
        fc.correct("y").alias("correct"))


def summarize(losses: DataFrame, by: list[str]) -> DataFrame:
    return losses.groupBy(*by).agg(
        F.count("*").alias("n"), F.avg("log_loss").alias("log_loss"), F.avg("rps").alias("rps"),
        F.avg("brier").alias("brier"), F.avg("correct").alias("accuracy"))


def calibration_table(forecasts: DataFrame, bins: int = 8) -> DataFrame:
    """Reliability per (version, outcome, bin) with the version's n-weighted calibration error.

    Bin k holds k/bins <= p < (k+1)/bins (p = 1 in the last bin). The bin is
    found by comparing p with the literal edges, not by flooring p * bins,
    so values on an edge land where the edge comparison puts them.
    """
    stacked = forecasts.select(
        "model_version", "y",
        F.inline(F.array(*[F.struct(F.lit(name).alias("outcome"), F.lit(i).alias("k"), F.col(f"p_{name}").alias("p"))
                           for i, name in enumerate(OUTCOMES)])))
    edges = F.array(*[F.lit(k / bins) for k in range(bins + 1)])
    binned = stacked.withColumn(
        "bin", F.greatest(F.lit(0), F.least(F.size(F.filter(edges, lambda e: e <= F.col("p"))) - 1, F.lit(bins - 1))).cast("int"))
    table = binned.groupBy("model_version", "outcome", "bin").agg(
        F.count("*").alias("n"), F.avg("p").alias("mean_pred"),
        F.avg(F.when(F.col("y") == F.col("k"), 1.0).otherwise(0.0)).alias("observed_rate"))
    w = Window.partitionBy("model_version")
    gap = F.col("n") * F.abs(F.col("mean_pred") - F.col("observed_rate"))
    return table.select(
        "model_version", "outcome", "bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"), "n", "mean_pred", "observed_rate",
        (F.sum(gap).over(w) / F.sum("n").over(w)).alias("calibration_error"))


def paired_bootstrap(diffs: DataFrame, replicates: int = 2000, seed: int = 0) -> DataFrame:
    """Mean of d and the 2.5 / 97.5 percentiles of the means of resamples, drawn with replacement.

    A resample has as many pairs as there are. It first draws how many of
    them come from each of several buckets of pairs, then draws these within
    each bucket, so a bucket returns one partial sum per resample.
    """
    buckets = diffs.count() // PAIRS_PER_BUCKET + 1
    pairs = diffs.select("d", "_key", F.pmod(F.xxhash64("_key"), F.lit(buckets)).alias("bucket"))
    sizes = {r[0]: r[1] for r in pairs.groupBy("bucket").count().collect()}
    order = sorted(sizes)
    total = sum(sizes.values())

    def partial_sums(group: pd.DataFrame) -> pd.DataFrame:
        bucket = int(group["bucket"].iloc[0])
        share = np.array([sizes[b] for b in order]) / total
        drawn = np.random.default_rng(seed).multinomial(total, share, replicates)[:, order.index(bucket)]
        d = group.sort_values("_key")["d"].to_numpy()
        draw = np.random.default_rng([seed, bucket + 1])
        return pd.DataFrame({"r": np.arange(replicates), "s": [d[draw.integers(0, d.size, n)].sum() for n in drawn]})

    sums = pairs.groupBy("bucket").applyInPandas(partial_sums, "r long, s double")
    means = sums.groupBy("r").agg((F.sum("s") / F.lit(max(total, 1))).alias("m"))
    bounds = means.agg(F.percentile("m", F.array(F.lit(0.025), F.lit(0.975))).alias("q"))
    overall = diffs.agg(F.count("*").alias("n"), F.avg("d").alias("mean_diff"))
    # Both sides are single-row aggregates; a constant key joins them.
    return overall.withColumn("_one", F.lit(1)).join(bounds.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")


def calibration_error(forecasts: DataFrame, by: list[str], bins: int = 8) -> DataFrame:
    """The n-weighted calibration error of each group of forecasts."""
    table = calibration_table(forecasts.withColumn("model_version", F.struct(*by)), bins)
    return table.select("model_version.*", "calibration_error").distinct()


def outcome_prior(played: DataFrame, by: list[str]) -> DataFrame:
    y = outcome_code("home_goals", "away_goals")
    return played.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg(F.when(y == 0, 1.0).otherwise(0.0)).alias("home_share"),
        F.avg(F.when(y == 1, 1.0).otherwise(0.0)).alias("draw_share"),
        F.avg(F.when(y == 2, 1.0).otherwise(0.0)).alias("away_share"))


def margin_distribution(silver: DataFrame, leagues: DataFrame) -> DataFrame:
    """Winning-margin pool per league; the default pool where a league has no decisive match."""
    decisive = silver.filter(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
                             & (F.col("home_goals") != F.col("away_goals")))
    counts = decisive.groupBy("league_id", F.abs(F.col("home_goals") - F.col("away_goals")).alias("margin")) \
        .agg(F.count("*").alias("matches")).withColumn("is_default", F.lit(False))
    missing = leagues.select("league_id").distinct().join(counts.select("league_id").distinct(), "league_id",
                                                          "left_anti")
    default = missing.select("league_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("margin"), F.lit(DEFAULT_MARGINS.count(m)).cast("bigint").alias("matches"))
        for m in sorted(set(DEFAULT_MARGINS))]))).withColumn("is_default", F.lit(True))
    pool = counts.unionByName(default)
    w = Window.partitionBy("league_id")
    cum = w.orderBy("margin").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("matches").over(w)
    return pool.select(
        "league_id", F.col("margin").cast("int").alias("margin"), "matches", (F.col("matches") / total).alias("share"),
        (F.sum("matches").over(cum) / total).alias("cumulative_share"), "is_default")
