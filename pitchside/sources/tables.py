"""Declared schemas of the landed tables and a typed reader.

Every input is read with its declared ``StructType``; nothing is inferred.
A missing optional table (stored forecasts, scores) reads as an empty frame
of the right type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_MATCHES = _schema(
    ("id", _L), ("league_id", _L), ("matchday", _L), ("status", _S), ("stage", _S), ("utc_date", _TS),
    ("home_team_id", _L), ("home_team_name", _S), ("home_team_short", _S), ("home_team_tla", _S),
    ("home_team_crest", _S),
    ("away_team_id", _L), ("away_team_name", _S), ("away_team_short", _S), ("away_team_tla", _S),
    ("away_team_crest", _S),
    ("score_winner", _S), ("score_home", _L), ("score_away", _L), ("score_home_ht", _L), ("score_away_ht", _L),
    ("season", _L), ("competition_code", _S), ("last_updated", _S), ("ingested_at", _TS),
)

HISTORICAL_MATCHES = _schema(
    ("id", _L), ("league_id", _L), ("matchday", _L), ("status", _S), ("utc_date", _TS),
    ("home_team_id", _L), ("home_team_name", _S), ("home_team_short", _S),
    ("away_team_id", _L), ("away_team_name", _S), ("away_team_short", _S),
    ("score_home", _L), ("score_away", _L), ("score_winner", _S), ("season", _L), ("season_label", _S),
    ("ingested_at", _TS),
)

RESULTS_CSV_LINES = _schema(("file_name", _S), ("line_no", _L), ("line", _S))

FEED_PAYLOADS = _schema(
    ("payload_id", _L), ("source", _S), ("league_id", _L), ("request", _S), ("fetched_at", _TS), ("body", _S),
)

RAW_NEWS_ARTICLES = _schema(
    ("url", _S), ("league_id", _L), ("title", _S), ("description", _S), ("content", _S), ("source_name", _S),
    ("source_id", _S), ("author", _S), ("published_at", _S), ("url_to_image", _S), ("team_query", _S),
    ("url_hash", _S), ("ingested_at", _TS),
)

SENTIMENT_SCORES = _schema(
    ("article_url", _S), ("sentiment_label", _S), ("sentiment_score", _D), ("model_name", _S), ("scored_at", _TS),
)

TEAM_NAME_LOOKUP = _schema(("api_name", _S), ("league_id", _L), ("news_name", _S), ("canonical_name", _S))

TEAM_ALIASES = _schema(("alias", _S), ("league_id", _L), ("canonical_name", _S))

FIXTURE_FORECASTS = _schema(
    ("match_id", _L), ("league_id", _L), ("season", _I), ("matchday", _I), ("utc_date", _TS),
    ("home_team_name", _S), ("away_team_name", _S), ("p_home", _D), ("p_draw", _D), ("p_away", _D),
    ("model_version", _S), ("predicted_at", _TS),
)

TITLE_ODDS_HISTORY = _schema(
    ("season", _I), ("league_id", _L), ("matchweek", _I), ("model_version", _S), ("team_name", _S),
    ("win_probability", _D), ("avg_final_points", _D), ("avg_final_rank", _D), ("simulations_won", _I),
    ("total_simulations", _I), ("top4_probability", _D), ("relegation_probability", _D), ("points_p10", _D),
    ("points_p90", _D), ("scored_at", _TS),
)

SENTIMENT_LABELS = _schema(("label_id", _L), ("text", _S), ("label", _S), ("labelled_at", _TS))

SCHEMAS: dict[str, T.StructType] = {
    "raw_matches": RAW_MATCHES,
    "historical_matches": HISTORICAL_MATCHES,
    "results_csv_lines": RESULTS_CSV_LINES,
    "feed_payloads": FEED_PAYLOADS,
    "raw_news_articles": RAW_NEWS_ARTICLES,
    "sentiment_scores": SENTIMENT_SCORES,
    "team_name_lookup": TEAM_NAME_LOOKUP,
    "team_aliases": TEAM_ALIASES,
    "fixture_forecasts": FIXTURE_FORECASTS,
    "title_odds_history": TITLE_ODDS_HISTORY,
    "sentiment_labels": SENTIMENT_LABELS,
}

# Tables a job may run without: they read as empty frames when absent.
OPTIONAL = {"sentiment_scores", "fixture_forecasts", "title_odds_history"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    schema = SCHEMAS[name]
    path = table_path(data_dir, name)
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a missing optional table is an empty one
        if name in OPTIONAL and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class Tables:
    """Lazy accessor for the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.data_dir, name)

    def override(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (e.g. a freshly merged table) wherever ``name`` is read."""
        self.overrides[name] = df.select(*SCHEMAS[name].fieldNames())
