"""Model jobs: goals model, result classifier, logistic baseline, blended
fixture forecasts and the classifier's holdout, cross-validation,
importance and ablation reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions import forecast as fc
from pitchside.operators import features, models
from pitchside.operators.cleaning import history_matches
from pitchside.operators.features import FEATURES, RESULTS
from pitchside.operators.ratings import replay_elo as replay
from pitchside.plans.context import JobContext
from pitchside.plans.ratings import elo_fixture_probs
from pitchside.sources.warehouse import cut_lineage

BLEND_VERSION = "pitchside-blend-1"
CLASSIFIER = "result_classifier"
ELO_ONLY = ["elo_rating", "elo_diff", "is_home"]


def goals_coefficients(ctx: JobContext) -> DataFrame:
    coefs = models.fit_goals_model(ctx.played)
    return ctx.warehouse.write(coefs, "models", "goals_coefficients")


def fit_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-league ridge Poisson goals model (saved) and expected goals of remaining fixtures."""
    ctx = JobContext(spark, data_dir)
    coefs = goals_coefficients(ctx)
    return models.expected_goals(ctx.remaining, coefs).select(
        "league_id", "match_id", "home_team", "away_team", "exp_home_goals", "exp_away_goals")


def classifier_path(ctx: JobContext) -> str:
    """Where the classifier of exactly these played matches is saved, so that none is served for other data."""
    return ctx.model_path(f"{CLASSIFIER}-{ctx.played_content}")


def _fit_and_save(ctx: JobContext) -> models.ResultClassifier:
    model = models.fit_result_classifier(ctx.training_frame)
    model.save(classifier_path(ctx))
    return model


def _load_or_fit(ctx: JobContext) -> models.ResultClassifier:
    try:
        return models.ResultClassifier.load(ctx.spark, classifier_path(ctx))
    except FileNotFoundError:
        return _fit_and_save(ctx)


def score_fixture_sides(model: models.ResultClassifier, ctx: JobContext) -> DataFrame:
    snapshot = features.fixture_snapshot(ctx.remaining, ctx.live_features)
    return models.fixture_probs_from_sides(model.predict(snapshot), ["league_id", "match_id"])


def fit_result_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted-tree classifier on pooled training rows, save it, and score remaining fixtures."""
    ctx = JobContext(spark, data_dir)
    _fit_and_save(ctx)
    return score_fixture_sides(_load_or_fit(ctx), ctx)


def logistic_elo_baseline(spark: SparkSession, data_dir: str, test_season: int = 2025) -> DataFrame:
    """Multinomial logistic on the pre-match Elo gap, fitted per league on earlier seasons."""
    ctx = JobContext(spark, data_dir)
    hist = _history_played(ctx)
    rep = replay(hist).filter(F.col("setting") == 0)
    rows = rep.select("league_id", "match_id", "season", "y",
                      (F.col("home_elo_pre") - F.col("away_elo_pre")).alias("x"))
    return models.logistic_elo_probs(rows, [test_season]).drop("season")


def _history_played(ctx: JobContext) -> DataFrame:
    return history_matches(ctx.tables.historical_matches, ctx.names).select(
        "league_id", F.col("id").alias("match_id"), "season", "matchday", "utc_date",
        F.col("home_team_name").alias("home_team"), F.col("away_team_name").alias("away_team"),
        F.col("score_home").cast("int").alias("home_goals"), F.col("score_away").cast("int").alias("away_goals"))


def blend_components(components: list[DataFrame], key: list[str], weights: list[float] | None = None) -> DataFrame:
    """Weighted sum of component probabilities per key, renormalised to one."""
    weights = weights or [1.0 / len(components)] * len(components)
    parts = [c.select(*key, *[(F.col(f"p_{o}") * F.lit(w)).alias(f"p_{o}") for o in ("home", "draw", "away")])
             for c, w in zip(components, weights)]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    agg = stacked.groupBy(*key).agg(*[F.sum(f"p_{o}").alias(f"_{o}") for o in ("home", "draw", "away")])
    total = F.col("_home") + F.col("_draw") + F.col("_away")
    return agg.select(*key, *[(F.col(f"_{o}") / total).alias(f"p_{o}") for o in ("home", "draw", "away")])


def forecast_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend of Elo, goals-model and classifier probabilities for every remaining fixture; stored."""
    ctx = JobContext(spark, data_dir)
    key = ["league_id", "match_id"]
    table = ctx.warehouse.merge(blended_forecasts(ctx), "gold", "fixture_predictions", key, "predicted_at")
    return table.join(ctx.remaining.select(*key), key, "left_semi")


def blended_forecasts(ctx: JobContext) -> DataFrame:
    """The served forecast of every remaining fixture, from the layers of a job."""
    key = ["league_id", "match_id"]
    fixtures = ctx.remaining
    elo = elo_fixture_probs(fixtures, ctx.current_ratings)
    goals = models.expected_goals(fixtures, goals_coefficients(ctx))
    ph, pd_, pa = fc.scoreline_outcome_probs("exp_home_goals", "exp_away_goals")
    goals = goals.select(*key, ph.alias("p_home"), pd_.alias("p_draw"), pa.alias("p_away"))
    trees = score_fixture_sides(_load_or_fit(ctx), ctx)
    blend = blend_components([elo, goals, trees], key)
    raw = ctx.tables.raw_matches.select("league_id", F.col("id").alias("match_id"), "season").distinct()
    return fixtures.join(blend, key, "left").join(raw, key, "left").select(
        "match_id", "league_id", F.col("season").cast("int").alias("season"),
        F.col("matchday").cast("int").alias("matchday"), "utc_date",
        F.col("home_team").alias("home_team_name"), F.col("away_team").alias("away_team_name"),
        "p_home", "p_draw", "p_away", F.lit(BLEND_VERSION).alias("model_version"),
        F.current_timestamp().alias("predicted_at"))


# -- classifier evaluation -----------------------------------------------------------------

def _metrics(pred: DataFrame) -> DataFrame:
    """Accuracy, log loss and macro-F1 of W/D/L predictions (first maximum wins ties)."""
    best = F.greatest("p_W", "p_D", "p_L")
    guess = F.when(F.col("p_W") == best, "W").when(F.col("p_D") == best, "D").otherwise("L")
    p_true = F.when(F.col("next_result") == "W", F.col("p_W")).when(F.col("next_result") == "D", F.col("p_D")) \
        .otherwise(F.col("p_L"))
    df = pred.select("next_result", guess.alias("guess"),
                     (-F.ln(F.least(F.greatest(p_true, F.lit(1e-15)), F.lit(1.0)))).alias("ll"))
    agg = [F.count("*").alias("n"), F.avg((F.col("guess") == F.col("next_result")).cast("double")).alias("accuracy"),
           F.avg("ll").alias("log_loss")]
    for r in RESULTS:
        tp = F.count_if((F.col("guess") == r) & (F.col("next_result") == r))
        agg += [tp.alias(f"tp_{r}"), F.count_if(F.col("guess") == r).alias(f"pp_{r}"),
                F.count_if(F.col("next_result") == r).alias(f"ap_{r}")]
    out = df.agg(*agg)
    f1s = []
    for r in RESULTS:
        prec = F.when(F.col(f"pp_{r}") > 0, F.col(f"tp_{r}") / F.col(f"pp_{r}")).otherwise(0.0)
        rec = F.when(F.col(f"ap_{r}") > 0, F.col(f"tp_{r}") / F.col(f"ap_{r}")).otherwise(0.0)
        f1s.append(F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0))
    return out.select("n", "accuracy", "log_loss", (sum(f1s, F.lit(0.0)) / 3).alias("macro_f1"))


def train_with_holdout(spark: SparkSession, data_dir: str, holdout: int | None = None) -> DataFrame:
    """Train before the holdout season, report holdout metrics, then refit on all rows and save."""
    ctx = JobContext(spark, data_dir)
    frame = cut_lineage(ctx.training_frame)
    season = holdout if holdout is not None else frame.agg(F.max("season")).first()[0]
    train = frame.filter(F.col("season") < season)
    test = frame.filter(F.col("season") == season)
    model = models.fit_result_classifier(train)
    m = _metrics(model.predict(test)).first()
    n_train = train.count()
    _fit_and_save(ctx)
    return spark.createDataFrame(
        [(int(season), n_train, int(m["n"]), m["accuracy"], m["log_loss"], m["macro_f1"])],
        "holdout_season bigint, n_train bigint, n_test bigint, accuracy double, log_loss double, macro_f1 double")


def season_cross_validation(spark: SparkSession, data_dir: str, max_folds: int = 5) -> DataFrame:
    """Accuracy with season-wise folds (a season never straddles folds); folds fit concurrently."""
    ctx = JobContext(spark, data_dir)
    frame = cut_lineage(ctx.training_frame)
    seasons = sorted(r[0] for r in frame.select("season").distinct().collect())
    k = min(max_folds, len(seasons))
    folds = {i + 1: [s for j, s in enumerate(seasons) if j % k == i] for i in range(k)}

    def run(fold: int):
        test_seasons = folds[fold]
        train = frame.filter(~F.col("season").isin(test_seasons))
        test = frame.filter(F.col("season").isin(test_seasons))
        model = models.fit_result_classifier(train)
        m = _metrics(model.predict(test)).first()
        return fold, test_seasons, int(m["n"]), float(m["accuracy"] or 0.0)

    with ThreadPoolExecutor(max_workers=k) as pool:
        results = list(pool.map(run, sorted(folds)))
    df = spark.createDataFrame([(f, [int(s) for s in ss], n, a) for f, ss, n, a in results],
                               "fold int, seasons array<bigint>, n_test bigint, accuracy double")
    w = Window.partitionBy()
    return df.select("*", F.avg("accuracy").over(w).alias("mean_accuracy"),
                     F.stddev_pop("accuracy").over(w).alias("std_accuracy"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean importance of the 13 features over the three one-vs-rest models, descending."""
    ctx = JobContext(spark, data_dir)
    model = _load_or_fit(ctx)
    imp = sorted(model.importances().items(), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(imp)],
                                 "rank int, feature string, importance double")


def feature_ablation(spark: SparkSession, data_dir: str, holdout: int | None = None) -> DataFrame:
    """Holdout scores of trees on all features, on Elo and venue only, and without Elo."""
    ctx = JobContext(spark, data_dir)
    frame = cut_lineage(ctx.training_frame)
    season = holdout if holdout is not None else frame.agg(F.max("season")).first()[0]
    train = frame.filter(F.col("season") < season)
    test = frame.filter(F.col("season") == season)
    variants = {"all_features": FEATURES, "elo_and_venue": ELO_ONLY,
                "without_elo": [f for f in FEATURES if f not in ("elo_rating", "elo_diff")]}

    def run(name: str):
        model = models.fit_result_classifier(train, variants[name])
        m = _metrics(model.predict(test)).first()
        return name, len(variants[name]), int(season), int(m["n"]), m["accuracy"], m["log_loss"], m["macro_f1"]

    with ThreadPoolExecutor(max_workers=len(variants)) as pool:
        rows = list(pool.map(run, list(variants)))
    return spark.createDataFrame(rows, "variant string, n_features int, holdout_season bigint, n_test bigint, "
                                       "accuracy double, log_loss double, macro_f1 double")
