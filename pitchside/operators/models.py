"""Forecast models: the boosted-tree result classifier, the recency-weighted
ridge Poisson goals model and the multinomial logistic Elo baseline.

The classifier has boosted trees for each result against the others, grown
together on the pooled training rows (see ``boosting``) and normalised to
three probabilities.

The two small generalised linear models are fitted per league. Their inputs
are first reduced in Spark to sufficient statistics (weighted goal sums per
team, opponent and venue; one row per match for the logistic baseline), so a
league's group holds at most clubs^2 x 2 rows or one league's matches; each
group is solved by Newton's method in ``applyInPandas``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.boosting import BoostedTrees, fit_boosted_trees
from pitchside.operators.features import FEATURES, RESULTS
from pitchside.operators.ratings import empty_frame
from pitchside.sources.warehouse import missing_path

# Served classifier settings: rounds, depth, learning rate, row and column sampling, seed.
SERVED_TREES = {"n_trees": 200, "max_depth": 2, "learning_rate": 0.03, "subsample": 0.8, "colsample": 0.8,
                "seed": 42}
# Probabilities used when all three class scores of a fixture are zero.
ZERO_TOTAL_FALLBACK = (0.45, 0.25, 0.30)


@dataclass
class ResultClassifier:
    """Boosted trees for each of W, D and L against the others."""
    models: dict[str, BoostedTrees]
    features: list = field(default_factory=lambda: list(FEATURES))
    labels: list = field(default_factory=lambda: list(RESULTS))

    def predict(self, df: DataFrame) -> DataFrame:
        """Adds p_W, p_D, p_L (normalised) to each row."""
        trees = [self.models[lbl] for lbl in self.labels]
        names = [f"p_{lbl}" for lbl in self.labels]

        @F.pandas_udf(", ".join(f"{name} double" for name in names))
        def shares(x: pd.DataFrame) -> pd.DataFrame:
            values = x.to_numpy(float).T
            scores = np.array([t.probability(values) for t in trees])
            return pd.DataFrame((scores / scores.sum(0)).T, columns=names)

        x = F.struct(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(self.features)])
        return df.withColumn("_shares", shares(x)).select(*df.columns, "_shares.*")

    def importances(self) -> dict[str, float]:
        acc = sum(m.importances(len(self.features)) for m in self.models.values())
        return dict(zip(self.features, (acc / max(acc.sum(), 1e-12)).tolist()))

    def save(self, path: str) -> None:
        trees = {lbl: {name: part.tolist() for name, part in vars(m).items()} for lbl, m in self.models.items()}
        text = json.dumps({"labels": self.labels, "features": self.features, "trees": trees})
        SparkSession.getActiveSession().createDataFrame([(text,)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/trees")

    @classmethod
    def load(cls, spark, path: str) -> "ResultClassifier":
        try:
            saved = json.loads(spark.read.text(f"{path}/trees").first()[0])
        except AnalysisException as exc:
            if not missing_path(exc):
                raise
            raise FileNotFoundError(f"no saved result classifier at {path}") from exc
        models = {lbl: BoostedTrees(**{name: np.array(part) for name, part in trees.items()}) for lbl, trees in saved["trees"].items()}
        return cls(models, saved["features"], saved["labels"])


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    """Adds the feature vector; inputs are cast to double in temporary columns."""
    tmp = [f"_x_{c}" for c in features]
    cast = df.select("*", *[F.col(c).cast("double").alias(t) for c, t in zip(features, tmp)])
    out = VectorAssembler(inputCols=tmp, outputCol="features", handleInvalid="keep").transform(cast)
    return out.drop(*tmp)


def fit_result_classifier(frame: DataFrame, features: list[str] | None = None, params: dict | None = None,
                          weight_col: str | None = None) -> ResultClassifier:
    """Fit boosted trees for each result against the others on ``next_result`` (pooled leagues)."""
    features = list(features or FEATURES)
    rows = frame.filter(F.col("next_result").isNotNull()).select(
        *features, *([weight_col] if weight_col else []), *[(F.col("next_result") == lbl).alias(f"is_{lbl}") for lbl in RESULTS])
    trees = fit_boosted_trees(rows, features, [f"is_{lbl}" for lbl in RESULTS], dict(SERVED_TREES, **(params or {})), weight_col)
    return ResultClassifier(dict(zip(RESULTS, trees)), features)


def class_weights(frame: DataFrame) -> DataFrame:
    """Balanced weights n / (3 * count) per next_result class."""
    counts = frame.groupBy("next_result").agg(F.count("*").alias("_c"))
    total = frame.count()
    return frame.join(counts, "next_result").withColumn("weight", F.lit(total) / (F.lit(3.0) * F.col("_c"))) \
        .drop("_c")


def pair_sides(sides: DataFrame, key: list[str]) -> DataFrame:
    """One row per match with both clubs' probabilities (h_*, a_*); matches with only one scored side are left out."""
    agg = sides.groupBy(*key).agg(
        *[F.max(F.when(F.col("is_home"), F.col(f"p_{r}"))).alias(f"h_{r}") for r in RESULTS],
        *[F.max(F.when(~F.col("is_home"), F.col(f"p_{r}"))).alias(f"a_{r}") for r in RESULTS])
    return agg.dropna(subset=[f"{side}_{r}" for side in ("h", "a") for r in RESULTS])


def fixture_probs_from_sides(sides: DataFrame, key: list[str]) -> DataFrame:
    """Averages both sides' views: home = (home W + away L)/2, draw = (D + D)/2, away = (home L + away W)/2."""
    agg = pair_sides(sides, key)
    h = (F.col("h_W") + F.col("a_L")) / 2
    d = (F.col("h_D") + F.col("a_D")) / 2
    a = (F.col("h_L") + F.col("a_W")) / 2
    total = h + d + a
    fb = ZERO_TOTAL_FALLBACK
    return agg.select(*key,
                      F.when(total > 0, h / total).otherwise(F.lit(fb[0])).alias("p_home"),
                      F.when(total > 0, d / total).otherwise(F.lit(fb[1])).alias("p_draw"),
                      F.when(total > 0, a / total).otherwise(F.lit(fb[2])).alias("p_away"))


# -- ridge Poisson goals model ------------------------------------------------------

GOALS_ALPHA = 0.001
GOALS_HALF_LIFE = 0.75
COEF_SCHEMA = "league_id long, setting int, fold long, term string, name string, coef double"


def goal_rows(matches: DataFrame) -> DataFrame:
    """Two rows per match: goals scored by team against opponent, with venue and season."""
    return matches.select("league_id", "season", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                 F.lit(1).alias("is_home"), F.col("home_goals").alias("goals")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                 F.lit(0).alias("is_home"), F.col("away_goals").alias("goals")))))


def goal_stats(matches: DataFrame) -> DataFrame:
    """Sufficient statistics: row count and goal sum per (league, season, team, opponent, venue)."""
    return goal_rows(matches).groupBy("league_id", "season", "team", "opponent", "is_home").agg(
        F.count("*").cast("double").alias("n"), F.sum("goals").cast("double").alias("g"))


def goal_counts(matches: pd.DataFrame) -> pd.DataFrame:
    """The same sums for one league's matches at hand."""
    sides = [matches[["season", team, other, f"{side}_goals"]].set_axis(["season", "team", "opponent", "g"], axis=1).assign(is_home=int(side == "home"))
             for side, team, other in (("home", "home_team", "away_team"), ("away", "away_team", "home_team"))]
    by = ["season", "team", "opponent", "is_home"]
    return pd.concat(sides).groupby(by, as_index=False).agg(n=("g", "size"), g=("g", "sum")).astype({"n": float, "g": float})


def solve_poisson(stats: pd.DataFrame, alpha: float, half_life, max_season) -> pd.DataFrame:
    """Ridge Poisson regression on aggregated rows; returns (term, name, coef)."""
    if stats.empty:
        return empty_frame("term string, name string, coef double")
    if half_life is None:
        w = np.ones(len(stats))
    else:
        w = 0.5 ** ((max_season - stats["season"].to_numpy(dtype=float)) / float(half_life))
    W = stats["n"].to_numpy() * w
    WY = stats["g"].to_numpy() * w
    teams = sorted(set(stats["team"]) | set(stats["opponent"]))
    idx = {t: i for i, t in enumerate(teams)}
    n_t = len(teams)
    p = 2 + 2 * n_t
    rows = np.arange(len(stats))
    X = np.zeros((len(stats), p))
    X[:, 0] = 1.0
    X[rows, 1 + stats["team"].map(idx).to_numpy()] = 1.0
    X[rows, 1 + n_t + stats["opponent"].map(idx).to_numpy()] = 1.0
    X[:, p - 1] = stats["is_home"].to_numpy(dtype=float)
    s = W.sum()
    pen = np.full(p, alpha)
    pen[0] = 0.0
    beta = np.zeros(p)
    beta[0] = np.log(max(WY.sum() / s, 1e-9))
    for _ in range(100):
        mu = np.exp(X @ beta)
        grad = X.T @ (W * mu - WY) / s + pen * beta
        hess = (X.T * (W * mu)) @ X / s + np.diag(pen) + np.eye(p) * 1e-12
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-10:
            break
    names = ["intercept"] + teams + teams + ["home"]
    terms = ["intercept"] + ["team"] * n_t + ["opponent"] * n_t + ["home"]
    return pd.DataFrame({"term": terms, "name": names, "coef": beta})


def fit_goals_model(matches: DataFrame, settings: list[tuple] | None = None,
                    folds: list[int] | None = None) -> DataFrame:
    """Coefficients per league (and per setting and fold).

    ``settings`` rows are (alpha, half_life or None). With ``folds``, each
    fold V fits on seasons < V with max season V - 1; otherwise all seasons
    with the league's max season.
    """
    grid = settings or [(GOALS_ALPHA, GOALS_HALF_LIFE)]
    stats = goal_stats(matches)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        league = pdf["league_id"].iloc[0]
        fold_list = folds if folds is not None else [None]
        for fold in fold_list:
            part = pdf if fold is None else pdf[pdf["season"] < fold]
            if part.empty:
                continue
            max_season = part["season"].max() if fold is None else fold - 1
            for k, (alpha, half_life) in enumerate(grid):
                coefs = solve_poisson(part, alpha, half_life, max_season)
                coefs.insert(0, "fold", -1 if fold is None else fold)
                coefs.insert(0, "setting", k)
                coefs.insert(0, "league_id", league)
                out.append(coefs)
        if not out:
            return empty_frame(COEF_SCHEMA)
        res = pd.concat(out, ignore_index=True)
        return res.astype({"setting": "int32", "fold": "int64"})

    return stats.groupBy("league_id").applyInPandas(run, COEF_SCHEMA)


def expected_goals(fixtures: DataFrame, coefs: DataFrame, key: list[str] | None = None) -> DataFrame:
    """exp of the linear predictor for each side; an unseen team adds 0."""
    key = key or []
    base = coefs.groupBy("league_id", *key).agg(
        F.max(F.when(F.col("term") == "intercept", F.col("coef"))).alias("_b"),
        F.max(F.when(F.col("term") == "home", F.col("coef"))).alias("_h"))
    team = coefs.filter(F.col("term") == "team").select("league_id", *key, F.col("name"), F.col("coef"))
    opp = coefs.filter(F.col("term") == "opponent").select("league_id", *key, F.col("name"), F.col("coef"))

    def attach(df, tbl, col, alias):
        t = tbl.withColumnRenamed("name", col).withColumnRenamed("coef", alias)
        return df.join(t, ["league_id", *key, col], "left").withColumn(alias, F.coalesce(alias, F.lit(0.0)))

    df = fixtures.join(base, ["league_id", *key], "left")
    df = attach(df, team, "home_team", "_th")
    df = attach(df, team, "away_team", "_ta")
    opp_h = opp.withColumnRenamed("name", "home_team").withColumnRenamed("coef", "_oh")
    opp_a = opp.withColumnRenamed("name", "away_team").withColumnRenamed("coef", "_oa")
    df = df.join(opp_h, ["league_id", *key, "home_team"], "left").join(opp_a, ["league_id", *key, "away_team"], "left")
    df = df.fillna(0.0, subset=["_oh", "_oa", "_b", "_h"])
    return df.withColumn("exp_home_goals", F.exp(F.col("_b") + F.col("_th") + F.col("_oa") + F.col("_h"))) \
        .withColumn("exp_away_goals", F.exp(F.col("_b") + F.col("_ta") + F.col("_oh"))) \
        .drop("_b", "_h", "_th", "_ta", "_oh", "_oa")


# -- multinomial logistic baseline on the Elo gap ---------------------------------------

LOGIT_SCHEMA = "league_id long, season long, match_id long, y int, p_home double, p_draw double, p_away double"


def solve_softmax(x: np.ndarray, y: np.ndarray, l2: float = 1.0) -> tuple[np.ndarray, list[int]]:
    """Softmax of a_c + b_c x over the classes present; minimises summed log loss + l2/2 * sum b_c^2."""
    classes = sorted(set(int(v) for v in y))
    k = len(classes)
    Y = np.zeros((len(y), k))
    for j, c in enumerate(classes):
        Y[:, j] = (y == c)
    Z = np.column_stack([np.ones(len(x)), x])
    theta = np.zeros((k, 2))
    pen = np.array([1e-10, l2])
    for _ in range(200):
        eta = Z @ theta.T
        eta -= eta.max(axis=1, keepdims=True)
        P = np.exp(eta)
        P /= P.sum(axis=1, keepdims=True)
        grad = ((P - Y).T @ Z) + theta * pen
        H = np.zeros((2 * k, 2 * k))
        for i in range(k):
            for j in range(k):
                wgt = P[:, i] * ((1.0 if i == j else 0.0) - P[:, j])
                H[2 * i:2 * i + 2, 2 * j:2 * j + 2] = (Z.T * wgt) @ Z
        H += np.diag(np.tile(pen, k))
        step = np.linalg.lstsq(H, grad.ravel(), rcond=None)[0].reshape(k, 2)
        theta -= step
        if np.max(np.abs(step)) < 1e-10:
            break
    return theta, classes


def logistic_elo_probs(rows: DataFrame, test_seasons: list[int]) -> DataFrame:
    """Per league and test season T: fit on seasons before T, predict T's matches.

    ``rows``: (league_id, match_id, season, y, x) with x the pre-match Elo gap.
    A league without earlier seasons gives no rows for T.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for season in test_seasons:
            train = pdf[pdf["season"] < season]
            test = pdf[pdf["season"] == season]
            if train.empty or test.empty:
                continue
            theta, classes = solve_softmax(train["x"].to_numpy(float), train["y"].to_numpy(int))
            z = np.column_stack([np.ones(len(test)), test["x"].to_numpy(float)])
            eta = z @ theta.T
            eta -= eta.max(axis=1, keepdims=True)
            P = np.exp(eta)
            P /= P.sum(axis=1, keepdims=True)
            full = np.zeros((len(test), 3))
            for j, c in enumerate(classes):
                full[:, c] = P[:, j]
            out.append(pd.DataFrame({
                "league_id": test["league_id"].to_numpy(), "season": test["season"].to_numpy(),
                "match_id": test["match_id"].to_numpy(), "y": test["y"].to_numpy().astype("int32"),
                "p_home": full[:, 0], "p_draw": full[:, 1], "p_away": full[:, 2]}))
        if not out:
            return empty_frame(LOGIT_SCHEMA)
        return pd.concat(out, ignore_index=True)

    return rows.select("league_id", "match_id", "season", "y", "x").groupBy("league_id") \
        .applyInPandas(run, LOGIT_SCHEMA)
