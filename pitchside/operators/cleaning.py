"""Silver-layer cleaning: name maps, latest-row dedup and the typed match,
fixture and article tables.

Every key, window and join carries ``league_id``: club names are only unique
within a league. The name maps are small per-league dimension tables; the
planner broadcasts them when their measured size allows and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.football import outcome_code, points_for, result_code
from pitchside.functions.timeparse import parse_publication_time

LIVE_SEASON = 2026


# -- name maps ---------------------------------------------------------------

def name_variants(lookup: DataFrame, include_canonical: bool = True) -> DataFrame:
    """(league_id, variant, canonical_name): every spelling of a club, least canonical wins.

    With ``include_canonical`` the canonical spelling is itself a variant
    (the public name map); without it only API and news spellings map, which
    is what the silver tables use.
    """
    cols = ["api_name", "news_name"] + (["canonical_name"] if include_canonical else [])
    pairs = lookup.select(
        "league_id", "canonical_name",
        F.explode(F.array(*[F.col(c) for c in cols])).alias("variant"))
    return (pairs.filter(F.col("variant").isNotNull())
            .groupBy("league_id", "variant")
            .agg(F.min("canonical_name").alias("canonical_name")))


def canonicalize(df: DataFrame, names: DataFrame, *columns: str) -> DataFrame:
    """Replace each named column by its canonical club name; unknown names pass through.

    ``names`` is the output of ``name_variants(..., include_canonical=False)``.
    """
    for col in columns:
        m = names.select(F.col("league_id").alias("_lg"), F.col("variant").alias("_variant"),
                         F.col("canonical_name").alias("_canon"))
        df = (df.join(m, (df["league_id"] == m["_lg"]) & (df[col] == m["_variant"]), "left")
              .withColumn(col, F.coalesce(F.col("_canon"), F.col(col)))
              .drop("_lg", "_variant", "_canon"))
    return df


# -- dedup ---------------------------------------------------------------------

def latest_by(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (``DISTINCT ON`` semantics)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_ingest(df: DataFrame, key: list[str]) -> DataFrame:
    """Newest ``ingested_at`` per key; rows equal there are copies, so the pick is stable."""
    return latest_by(df, key, [F.col("ingested_at").desc()])


# -- silver tables -------------------------------------------------------------

def silver_matches(raw_matches: DataFrame, names: DataFrame) -> DataFrame:
    """Finished live matches: latest FINISHED row per match, canonical names, results per side."""
    fin = latest_ingest(raw_matches.filter(F.col("status") == "FINISHED"), ["league_id", "id"])
    fin = canonicalize(fin, names, "home_team_name", "away_team_name")
    hg, ag = F.col("score_home").cast("int"), F.col("score_away").cast("int")
    return fin.select(
        "league_id", "id", "matchday", "status",
        F.col("utc_date").alias("match_date"),
        F.col("home_team_name").alias("home_team"), F.col("away_team_name").alias("away_team"),
        "home_team_id", "away_team_id",
        hg.alias("home_goals"), ag.alias("away_goals"),
        F.col("score_home_ht").cast("int").alias("home_goals_ht"),
        F.col("score_away_ht").cast("int").alias("away_goals_ht"),
        "score_winner", "season",
        result_code(hg, ag).alias("home_result"), result_code(ag, hg).alias("away_result"),
        points_for(result_code(hg, ag)).alias("home_points"),
        points_for(result_code(ag, hg)).alias("away_points"),
        (hg - ag).alias("home_gd"), (ag - hg).alias("away_gd"),
    )


def silver_fixtures(raw_matches: DataFrame, names: DataFrame) -> DataFrame:
    """Every live fixture with a matchday and kickoff, any status, canonical names."""
    fx = latest_ingest(raw_matches.filter(F.col("matchday").isNotNull() & F.col("utc_date").isNotNull()),
                       ["league_id", "id"])
    fx = canonicalize(fx, names, "home_team_name", "away_team_name")
    return fx.select(
        "league_id", "id", "matchday", "status", F.col("utc_date").alias("match_date"),
        F.col("home_team_name").alias("home_team"), F.col("away_team_name").alias("away_team"), "season")


def titled(raw_articles: DataFrame) -> DataFrame:
    return raw_articles.filter(F.col("title").isNotNull() & (F.trim(F.col("title")) != ""))


def silver_articles(raw_articles: DataFrame, names: DataFrame) -> DataFrame:
    """Bronze news cleaned: non-blank title, newest load per url, canonical searched club, typed time."""
    latest = latest_ingest(titled(raw_articles), ["league_id", "url"]).filter(F.col("team_query").isNotNull())
    latest = latest.withColumn("team_name", F.col("team_query"))
    latest = canonicalize(latest, names, "team_name")
    return latest.select(
        "league_id", F.col("url").alias("article_url"), "title", "description", "content", "source_name",
        parse_publication_time("published_at").alias("published_at"),
        "team_name", F.col("team_query").alias("original_team_query"), "ingested_at")


def latest_live_rows(raw_matches: DataFrame) -> DataFrame:
    """The newest landing of every live match, whatever its status."""
    return latest_ingest(raw_matches, ["league_id", "id"])


def remaining_fixtures(raw_matches: DataFrame, names: DataFrame, season: int = LIVE_SEASON) -> DataFrame:
    """Live fixtures whose newest row is not FINISHED (postponed and in-play count as remaining)."""
    rem = latest_live_rows(raw_matches).filter((F.col("season") == season) & (F.col("status") != "FINISHED"))
    rem = canonicalize(rem, names, "home_team_name", "away_team_name")
    return rem.select(
        "league_id", F.col("id").alias("match_id"), "matchday", "utc_date", "status",
        F.col("home_team_name").alias("home_team"), F.col("away_team_name").alias("away_team"))


def history_matches(historical: DataFrame, names: DataFrame) -> DataFrame:
    """Deduplicated past-season matches with scores and canonical names."""
    hist = latest_ingest(historical, ["league_id", "id"])
    hist = hist.filter(F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    return canonicalize(hist, names, "home_team_name", "away_team_name")


def played_matches(historical: DataFrame, raw_matches: DataFrame, names: DataFrame) -> DataFrame:
    """Scored history plus finished live matches (bag union, in memory only, never stored together)."""
    hist = history_matches(historical, names).select(
        "league_id", F.col("id").alias("match_id"), "season", "matchday", "utc_date",
        F.col("home_team_name").alias("home_team"), F.col("away_team_name").alias("away_team"),
        F.col("score_home").cast("int").alias("home_goals"), F.col("score_away").cast("int").alias("away_goals"),
        F.lit("history").alias("source"))
    live = silver_matches(raw_matches, names).filter(
        F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()).select(
        "league_id", F.col("id").alias("match_id"), "season", "matchday", F.col("match_date").alias("utc_date"),
        "home_team", "away_team", "home_goals", "away_goals", F.lit("live").alias("source"))
    return hist.unionByName(live)


def team_rows(matches: DataFrame) -> DataFrame:
    """Two rows per played match, one per club, from a single scan (inline of two structs)."""
    def side(is_home: bool, team: str, opp: str, gf: str, ga: str) -> Column:
        return F.struct(
            F.lit(is_home).alias("is_home"), F.col(team).alias("team"), F.col(opp).alias("opponent"),
            F.col(gf).alias("goals_for"), F.col(ga).alias("goals_against"))

    rows = matches.select(
        "league_id", "season", "match_id", "matchday",
        outcome_code("home_goals", "away_goals").alias("y"),
        F.inline(F.array(side(True, "home_team", "away_team", "home_goals", "away_goals"),
                         side(False, "away_team", "home_team", "away_goals", "home_goals"))))
    res = result_code("goals_for", "goals_against")
    return rows.select(
        "league_id", "season", "match_id", "matchday", "team", "opponent", "is_home",
        "goals_for", "goals_against", points_for(res).alias("points"), res.alias("result"), "y")
