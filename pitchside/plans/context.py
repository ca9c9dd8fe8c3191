"""Shared inputs of the named jobs: landed tables, name maps and the warehouse.

A ``JobContext`` is built once per job from a data folder; the frames it
hands out are lazy, so a job only scans the tables and columns it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import cleaning
from pitchside.session import prepare_session
from pitchside.sources.tables import Tables
from pitchside.sources.warehouse import Warehouse


class JobContext:
    def __init__(self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None):
        self.spark = prepare_session(spark)
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self._warehouse = warehouse

    @property
    def warehouse(self) -> Warehouse:
        if self._warehouse is None:
            self._warehouse = Warehouse.for_data(self.spark, self.data_dir)
        return self._warehouse

    # -- name maps -------------------------------------------------------
    @cached_property
    def names(self) -> DataFrame:
        """API and news spelling -> canonical name (what silver tables use)."""
        return cleaning.name_variants(self.tables.team_name_lookup, include_canonical=False)

    # -- silver frames (lazy, not stored) --------------------------------
    @cached_property
    def silver_matches(self) -> DataFrame:
        return cleaning.silver_matches(self.tables.raw_matches, self.names)

    @cached_property
    def silver_fixtures(self) -> DataFrame:
        return cleaning.silver_fixtures(self.tables.raw_matches, self.names)

    @cached_property
    def silver_articles(self) -> DataFrame:
        return cleaning.silver_articles(self.tables.raw_news_articles, self.names)

    @cached_property
    def played(self) -> DataFrame:
        return cleaning.played_matches(self.tables.historical_matches, self.tables.raw_matches, self.names)

    @cached_property
    def team_rows(self) -> DataFrame:
        return cleaning.team_rows(self.played)

    @cached_property
    def remaining(self) -> DataFrame:
        return cleaning.remaining_fixtures(self.tables.raw_matches, self.names)

    # -- attribution, scores and gold (lazy) ------------------------------
    @cached_property
    def attributed(self) -> DataFrame:
        from pitchside.operators.attribution import attribute_articles
        return attribute_articles(self.silver_articles, self.tables.team_aliases, self.silver_fixtures)

    @cached_property
    def current_scores(self) -> DataFrame:
        from pitchside.operators.sentiment import current_scores
        return current_scores(self.tables.sentiment_scores)

    @cached_property
    def team_week_sentiment(self) -> DataFrame:
        from pitchside.operators.sentiment import team_week_sentiment
        return team_week_sentiment(self.attributed, self.current_scores)

    @cached_property
    def dim_team(self) -> DataFrame:
        from pitchside.operators.standings import dim_team
        return dim_team(self.tables.raw_matches, self.names)

    @cached_property
    def dim_matchweek(self) -> DataFrame:
        from pitchside.operators.standings import dim_matchweek
        return dim_matchweek(self.tables.raw_matches)

    @cached_property
    def fact(self) -> DataFrame:
        from pitchside.operators.fact import team_week_fact
        return team_week_fact(self.silver_matches, self.team_week_sentiment, self.dim_team, self.dim_matchweek)

    @cached_property
    def stored_forecasts(self) -> DataFrame:
        """Newest stored forecast per live fixture (runs applied in time order)."""
        from pitchside.operators.cleaning import latest_by
        from pyspark.sql import functions as F
        return latest_by(self.tables.fixture_forecasts, ["league_id", "match_id"], [F.col("predicted_at").desc()])

    @cached_property
    def title_history(self) -> DataFrame:
        from pitchside.operators.views import latest_runs
        return latest_runs(self.tables.title_odds_history)

    # -- ratings and features (lazy) --------------------------------------
    @cached_property
    def replayed(self) -> DataFrame:
        """Served-setting Elo replay over all played matches."""
        from pyspark.sql import functions as F
        from pitchside.operators.ratings import replay_elo
        return replay_elo(self.played).filter(F.col("setting") == 0)

    @cached_property
    def current_ratings(self) -> DataFrame:
        from pitchside.operators.ratings import current_ratings
        return current_ratings(self.replayed)

    @cached_property
    def training_frame(self) -> DataFrame:
        from pitchside.operators.features import training_frame
        return training_frame(self.team_rows, self.replayed)

    @cached_property
    def feature_pairs(self) -> DataFrame:
        from pitchside.operators.features import feature_pairs
        return feature_pairs(self.training_frame)

    @cached_property
    def live_features(self) -> DataFrame:
        from pitchside.operators.features import live_features
        return live_features(self.fact, self.current_ratings)

    def scored(self, texts: DataFrame) -> DataFrame:
        """Scores texts as rows of the score table: with the scorer trained on hand labels if one is saved, else by word lists."""
        from pyspark.ml import PipelineModel
        from pyspark.sql import functions as F
        from pitchside.operators import scoring, sentiment_model
        saved = self.warehouse.read("models", "sentiment_scorer")
        if saved is None:
            return scoring.scored_rows(texts)
        rows = sentiment_model.predicted(PipelineModel.load(saved.first()[0]), texts.select("article_url", "text"))
        return rows.select("article_url", F.col("predicted_label").alias("sentiment_label"), F.col("confidence").alias("sentiment_score"),
                           F.lit(sentiment_model.MODEL_NAME).alias("model_name"), F.current_timestamp().alias("scored_at"))

    @cached_property
    def played_content(self) -> str:
        """Names the played matches by count and content, so that models and results are reused for the same data only."""
        from pyspark.sql import functions as F
        columns = ["league_id", "match_id", "season", "matchday", "home_team", "away_team", "home_goals", "away_goals"]
        row = F.xxhash64(*columns, F.isnull("matchday")).cast("decimal(38,0)")
        return "{}-{}".format(*self.played.agg(F.count("*"), F.sum(row)).first())

    def model_path(self, name: str) -> str:
        return self.warehouse.table_dir("models", name)
