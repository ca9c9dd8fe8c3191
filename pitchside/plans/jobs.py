"""The weekly refresh and the training job as compositions of the layer jobs.

Each step writes its layer to the warehouse and the next step reads what was
written, which cuts lineage at layer boundaries (a lost executor recomputes
from the stored layer, not from the raw landings).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import models, projection, sentiment
from pitchside.plans.context import JobContext
from pitchside.plans.forecasts import SLICE, title_projection, title_run
from pitchside.plans.ingest import missing_seasons
from pitchside.plans.models import blended_forecasts, classifier_path
from pitchside.plans.quality import suite_results
from pitchside.sources import feeds
from pitchside.sources.tables import HISTORICAL_MATCHES

REPORT_SCHEMA = "step string, status string, table_name string, row_count bigint, detail string"


class RunReport:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.rows: list[tuple] = []

    def add(self, step: str, status: str, table: str | None = None, rows: int | None = None, detail: str = ""):
        self.rows.append((step, status, table, rows, detail))

    def stored(self, step: str, df: DataFrame, table: str) -> DataFrame:
        self.add(step, "ok", table, df.count())
        return df

    def frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.rows, REPORT_SCHEMA)


# Layers of the weekly refresh in the order in which they are built, and the tables that hold them.
LAYERS = {
    "silver_matches": ("silver", "matches"), "silver_fixtures": ("silver", "fixtures"),
    "silver_articles": ("silver", "news_articles"), "article_teams": ("silver", "article_teams"),
    "new_scores": ("silver", "sentiment_scores"), "dim_team": ("gold", "dim_team"),
    "dim_matchweek": ("gold", "dim_matchweek"), "team_week_fact": ("gold", "fact_team_sentiment_performance"),
    "fixture_forecasts": ("gold", "fixture_predictions"), "title_odds": ("gold", "title_predictions"),
}


def refresh_matchweek(spark: SparkSession, data_dir: str, force: bool = False,
                      scenarios: int = projection.N_SCENARIOS) -> DataFrame:
    """Weekly refresh: builds every layer from the ones before it, tests them all and publishes them together.

    Nothing is published if a test that halts fails in any league, unless forced; earlier tables then stay
    current. Each layer is written once, and the steps after it read what was written. Results of the tests
    are stored either way. Returns the rows of each layer per league and whether they were published."""
    ctx = JobContext(spark, data_dir)
    wh, staged, layers = ctx.warehouse, {}, {}

    def layer(name: str, df: DataFrame) -> DataFrame:
        staged[name] = wh.stage(df, *LAYERS[name])
        layers[name] = wh.open(staged[name])
        return layers[name]

    ctx.silver_matches = layer("silver_matches", ctx.silver_matches)
    ctx.silver_fixtures = layer("silver_fixtures", ctx.silver_fixtures)
    ctx.silver_articles = layer("silver_articles", ctx.silver_articles)
    ctx.attributed = layer("article_teams", ctx.attributed)

    todo = sentiment.unscored(ctx.silver_articles, ctx.tables.sentiment_scores)
    texts = sentiment.scorer_text(todo).dropDuplicates(["article_url"])
    earlier = wh.read(*LAYERS["new_scores"])
    if earlier is not None:  # what an earlier run scored keeps its score
        texts = texts.join(earlier.select("article_url"), "article_url", "left_anti")
    staged["new_scores"] = wh.stage_merge(ctx.scored(texts), *LAYERS["new_scores"], ["article_url"], "scored_at",
                                          landed=ctx.current_scores)
    ctx.current_scores = wh.open(staged["new_scores"])
    layers["new_scores"] = todo.join(ctx.current_scores, "article_url", "left_semi")

    ctx.dim_team = layer("dim_team", ctx.dim_team)
    ctx.dim_matchweek = layer("dim_matchweek", ctx.dim_matchweek)
    ctx.fact = layer("team_week_fact", ctx.fact)

    key = ["league_id", "match_id"]
    staged["fixture_forecasts"] = wh.stage_merge(blended_forecasts(ctx), *LAYERS["fixture_forecasts"], key, "predicted_at",
                                                 landed=ctx.stored_forecasts)
    forecasts = wh.open(staged["fixture_forecasts"])
    ctx.stored_forecasts = layers["fixture_forecasts"] = forecasts.join(ctx.remaining.select(*key), key, "left_semi")
    run = title_run(ctx, layer("title_odds", title_projection(ctx, scenarios)))

    ctx.tables.override("fixture_forecasts", forecasts)
    ctx.tables.override("title_odds_history", ctx.tables.title_odds_history.unionByName(run.select(*ctx.tables.title_odds_history.columns)))
    results = wh.write(suite_results(ctx), "quality", "refresh_results")
    published = force or results.filter("halts").isEmpty()
    if published:
        wh.publish(*staged.values())
        wh.write_slices(run, "gold", "title_prediction_history", SLICE)

    counts = [df.groupBy("league_id").agg(F.count("*").alias("rows")).withColumn("layer", F.lit(name)) for name, df in layers.items()]
    leagues = ctx.tables.raw_matches.select("league_id").distinct().withColumn("layer", F.explode(F.array(*[F.lit(name) for name in LAYERS])))
    return leagues.join(reduce(DataFrame.unionByName, counts), ["league_id", "layer"], "left").select(
        "league_id", "layer", F.coalesce("rows", F.lit(0)).alias("rows"), F.lit(published).alias("published"))


def train_models(spark: SparkSession, data_dir: str, holdout: int | None = None) -> DataFrame:
    """Training job: merge history payloads, backfill missing seasons from result files, build features,
    fit and evaluate on a holdout season, refit on everything and save the classifier."""
    from pitchside.plans import models as mplans
    ctx = JobContext(spark, data_dir)
    wh = ctx.warehouse
    report = RunReport(spark)

    rows, rejects = feeds.read_history_feed(ctx.tables.feed_payloads, "history")
    wh.write(rejects, "bronze", "history_feed_rejects")
    table = ("training", "historical_matches", ["league_id", "id"], "ingested_at")
    history = report.stored("history", wh.merge(rows.select(*HISTORICAL_MATCHES.fieldNames()), *table, landed=ctx.tables.historical_matches),
                            "training.historical_matches")
    history = wh.merge(missing_seasons(ctx, history), *table)
    report.add("backfill_results_csv", "ok", "training.historical_matches", history.count())

    ctx.tables.override("historical_matches", history)
    frame = report.stored("training_features", wh.write(ctx.training_frame, "training", "training_features"),
                          "training.training_features")
    season_h = holdout if holdout is not None else frame.agg(F.max("season")).first()[0]
    model = models.fit_result_classifier(frame.filter(F.col("season") < season_h))
    m = mplans._metrics(model.predict(frame.filter(F.col("season") == season_h))).first()
    report.add("holdout", "ok", None, int(m["n"]),
               f"season {season_h}: accuracy {m['accuracy']:.4f}, log loss {m['log_loss']:.4f}, "
               f"macro-F1 {m['macro_f1']:.4f}")
    final = models.fit_result_classifier(frame)
    final.save(classifier_path(ctx))
    report.add("save_model", "ok", "models." + mplans.CLASSIFIER, frame.count())
    return report.frame()

