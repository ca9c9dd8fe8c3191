"""Laws of the fitted models on the smallest data: probability ranges and sums, save and load."""

import math
import tempfile

import pytest

from pitchside.operators import features, models
from pitchside.plans.context import JobContext


@pytest.fixture(scope="module")
def ctx(spark, sf0001):
    return JobContext(spark, sf0001)


def test_classifier_fixture_probabilities(spark, ctx):
    model = models.fit_result_classifier(ctx.training_frame, params={"n_trees": 5})
    snapshot = features.fixture_snapshot(ctx.remaining, ctx.live_features)
    probs = models.fixture_probs_from_sides(model.predict(snapshot), ["league_id", "match_id"]).collect()
    assert len(probs) == ctx.remaining.count()
    for r in probs:
        assert all(0.0 <= p <= 1.0 for p in (r.p_home, r.p_draw, r.p_away))
        assert math.isclose(r.p_home + r.p_draw + r.p_away, 1.0, abs_tol=1e-9)
    path = tempfile.mkdtemp(prefix="model-") + "/clf"
    model.save(path)
    again = models.ResultClassifier.load(spark, path)
    assert again.labels == ["W", "D", "L"] and again.features == features.FEATURES
    with pytest.raises(FileNotFoundError):
        models.ResultClassifier.load(spark, path + "-missing")


@pytest.fixture(scope="module")
def answers(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    x = rng.integers(0, 20, (900, 3)).astype(float)
    yes = rng.random(900) < 1 / (1 + np.exp(-(0.4 * x[:, 0] - 0.2 * x[:, 1] - 2)))
    return spark.createDataFrame([(*map(float, row), bool(y)) for row, y in zip(x, yes)], "a double, b double, c double, yes boolean").cache()


def test_a_fit_takes_few_jobs(spark, answers):
    spark.sparkContext.setJobGroup("few jobs", "a fit")
    try:
        frame = answers.selectExpr("a", "b", "c", "if(yes, 'W', if(c > 9, 'D', 'L')) AS next_result")
        models.fit_result_classifier(frame, ["a", "b", "c"], {"n_trees": 30})
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("few jobs")) < 10


def test_goals_model_recovers_home_advantage(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    teams = ["A", "B", "C", "D"]
    rows = []
    mid = 0
    for season in (2022, 2023):
        for h in teams:
            for a in teams:
                if h != a:
                    for _ in range(6):
                        mid += 1
                        rows.append((0, mid, season, 1, h, a, int(rng.poisson(1.8)), int(rng.poisson(1.0))))
    m = spark.createDataFrame(rows, "league_id long, match_id long, season long, matchday long, home_team string, "
                                    "away_team string, home_goals int, away_goals int")
    coefs = {(r.term, r.name): r.coef for r in models.fit_goals_model(m, settings=[(0.001, None)]).collect()}
    assert abs(coefs[("home", "home")] - math.log(1.8)) < 0.2
    fx = spark.createDataFrame([(0, 1, "A", "B"), (0, 2, "A", "Nowhere")],
                               "league_id long, match_id long, home_team string, away_team string")
    eg = {r.match_id: r for r in models.expected_goals(fx, coefs_df(spark, coefs)).collect()}
    assert eg[1].exp_home_goals > eg[1].exp_away_goals
    assert math.isclose(eg[2].exp_away_goals, math.exp(coefs[("intercept", "intercept")] + coefs[("opponent", "A")]))


def coefs_df(spark, coefs):
    return spark.createDataFrame([(0, t, n, float(v)) for (t, n), v in coefs.items()],
                                 "league_id long, term string, name string, coef double")


def test_logistic_baseline_probabilities(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    rows = [(0, i, 2020 + i % 3, int(rng.integers(0, 3)), float(rng.normal(0, 100))) for i in range(300)]
    df = spark.createDataFrame(rows, "league_id long, match_id long, season long, y int, x double")
    out = models.logistic_elo_probs(df, [2022]).collect()
    assert len(out) == 100
    assert all(math.isclose(r.p_home + r.p_draw + r.p_away, 1.0, abs_tol=1e-9) for r in out)
