"""Monte Carlo laws, forecast storage and evaluation on small made-up tables."""

import math

from pyspark.sql import functions as F

from pitchside.operators import evaluation
from pitchside.sources.warehouse import merge_latest


def _standings(spark, rows):
    return spark.createDataFrame([(0, t, p, g) for t, p, g in rows],
                                 "league_id long, team_name string, points bigint, goal_difference bigint")


def _margins(spark):
    return spark.createDataFrame([(0, 1, 0.5), (0, 2, 0.8), (0, 3, 1.0)],
                                 "league_id long, margin int, cumulative_share double")


def test_forecast_store_keeps_played_matches(spark):
    cols = "league_id long, match_id long, p_home double, predicted_at timestamp"
    run1 = spark.createDataFrame([(0, 1, 0.5, None), (0, 2, 0.5, None)], cols) \
        .withColumn("predicted_at", F.to_timestamp(F.lit("2026-09-01 00:00:00")))
    run2 = spark.createDataFrame([(0, 2, 0.1, None), (0, 3, 0.1, None)], cols) \
        .withColumn("predicted_at", F.to_timestamp(F.lit("2026-09-08 00:00:00")))
    stored = merge_latest(None, run1, ["league_id", "match_id"], [F.col("predicted_at").desc()])
    stored = merge_latest(stored, run2, ["league_id", "match_id"], [F.col("predicted_at").desc()])
    assert {r.match_id: r.p_home for r in stored.collect()} == {1: 0.5, 2: 0.1, 3: 0.1}
    again = merge_latest(stored, run2, ["league_id", "match_id"], [F.col("predicted_at").desc()])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, stored.collect()))


def test_calibration_edges_and_error(spark):
    df = spark.createDataFrame([("v", 0, 0.125, 0.375, 0.5), ("v", 1, 1.0, 0.0, 0.0), ("v", 2, 0.3, 0.3, 0.4)],
                               "model_version string, y int, p_home double, p_draw double, p_away double")
    rows = evaluation.calibration_table(df, bins=8).collect()
    home = {r.bin: r for r in rows if r.outcome == "home"}
    assert set(home) == {1, 2, 7}
    assert home[7].lower == 0.875 and home[7].upper == 1.0
    err = rows[0].calibration_error
    total = sum(r.n * abs(r.mean_pred - r.observed_rate) for r in rows) / sum(r.n for r in rows)
    assert math.isclose(err, total)


def test_poisson_bootstrap_interval_brackets_mean(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    d = rng.normal(0.05, 0.3, 400)
    diffs = spark.createDataFrame([(float(x), str(i)) for i, x in enumerate(d)], "d double, _key string")
    r = evaluation.paired_bootstrap(diffs, replicates=400).first()
    low, high = r.q
    se = d.std() / np.sqrt(len(d))
    assert low < r.mean_diff < high
    assert abs((high - low) - 2 * 1.96 * se) < 0.3 * (2 * 1.96 * se)
