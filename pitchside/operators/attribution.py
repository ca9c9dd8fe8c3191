"""Which clubs an article is about, and which fixture its news precedes.

Each article is joined with one row, the alias list of its league (clubs x a
handful of spellings), and looks its names up there. The planner broadcasts
these lists where they are small, and splits a hot league where they are not.

The as-of lookups (next fixture at or after publication, last fixture
before it) join each mention to its club's sorted fixture list, one row per
(league, club), and pick the element with a higher-order filter. No
article x fixture pairs are emitted and the join is an equi-join that
adaptive execution can split when one club is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FALLBACK_POSITION = 100000
# Word characters for whole-word matching: letters, digits and underscore.
_WORD = r"[\p{L}\p{Nd}_]"


def article_text(articles: DataFrame) -> DataFrame:
    return articles.withColumn(
        "txt", F.lower(F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))))


def league_aliases(aliases: DataFrame) -> DataFrame:
    """One row per league: its distinct lower-cased aliases with their whole-word patterns.

    A league has a bounded number of clubs and spellings, whatever its number of articles."""
    al = aliases.select("league_id", F.lower("alias").alias("alias"), "canonical_name").distinct()
    pattern = F.concat(F.lit(f"(?<!{_WORD})\\Q"), F.col("alias"), F.lit(f"\\E(?!{_WORD})"))
    return al.groupBy("league_id").agg(F.sort_array(F.collect_list(F.struct(
        "canonical_name", "alias", pattern.alias("pattern")))).alias("aliases"))


def mentions(articles: DataFrame, aliases: DataFrame) -> DataFrame:
    """(league_id, article_url, team_name, first_pos, fallback[, published_at]) per club an article names.

    A club is named when one of its aliases occurs as a whole word; its
    first_pos is the least position of any of its aliases as a plain
    substring. An article naming no club falls back to its searched club at
    100000. Each article meets one row, the alias list of its league.
    """
    carry = ["published_at"] if "published_at" in articles.columns else []
    arts = article_text(articles).select("league_id", "article_url", "team_name", "txt", *carry)
    found = arts.join(league_aliases(aliases), "league_id", "left").withColumn("_found", F.filter(
        F.coalesce("aliases", F.array().cast("array<struct<canonical_name: string, alias: string, pattern: string>>")),
        lambda a: F.instr(F.col("txt"), a["alias"]) > 0))
    named = F.array_distinct(F.transform(F.filter("_found", lambda a: F.regexp_like(F.col("txt"), a["pattern"])),
                                         lambda a: a["canonical_name"]))
    each = found.select("*", F.explode_outer(named).alias("_named"))
    position = F.array_min(F.transform(F.filter("_found", lambda a: a["canonical_name"] == F.col("_named")),
                                       lambda a: F.instr(F.col("txt"), a["alias"])))
    fallback = F.col("_named").isNull()
    return each.select(
        "league_id", "article_url", F.coalesce("_named", "team_name").alias("team_name"),
        F.when(fallback, F.lit(FALLBACK_POSITION)).otherwise(position).cast("int").alias("first_pos"),
        fallback.alias("fallback"), *carry)


def team_fixture_lists(fixtures: DataFrame) -> DataFrame:
    """One row per (league, club): its fixtures sorted by kickoff then id."""
    sides = fixtures.select("league_id", F.col("home_team").alias("team_name"), "id", "matchday", "match_date") \
        .unionByName(fixtures.select("league_id", F.col("away_team").alias("team_name"), "id", "matchday",
                                     "match_date"))
    return sides.groupBy("league_id", "team_name").agg(
        F.array_sort(F.collect_list(F.struct("match_date", "id", "matchday"))).alias("fixtures"))


def attach_fixtures(rows: DataFrame, fixtures: DataFrame, published_col: str = "published_at") -> DataFrame:
    """Adds the club's next fixture at or after publication and its last fixture before it."""
    lists = team_fixture_lists(fixtures)
    joined = rows.join(lists, ["league_id", "team_name"], "left")
    pub = F.col(published_col)
    nxt = F.when(pub.isNotNull(), F.get(F.filter("fixtures", lambda f: f["match_date"] >= pub), F.lit(0)))
    prev = F.when(pub.isNotNull(), F.try_element_at(F.filter("fixtures", lambda f: f["match_date"] < pub), F.lit(-1)))
    return joined.withColumn("_next", nxt).withColumn("_prev", prev).select(
        *rows.columns,
        F.col("_next.id").alias("next_fixture_id"), F.col("_next.matchday").alias("next_matchweek"),
        F.col("_next.match_date").alias("next_kickoff"),
        F.col("_prev.id").alias("previous_fixture_id"), F.col("_prev.match_date").alias("previous_kickoff"))


def assign_polarity(rows: DataFrame) -> DataFrame:
    """How an article's sentiment counts for each club it concerns.

    One club: +1. Two clubs sharing a next or previous fixture (head to
    head): +1 for the first mentioned, -1 for the other. Two otherwise: +1
    and 0. Three or more (round-ups): 0 for all.
    """
    w = Window.partitionBy("league_id", "article_url")
    rank_w = w.orderBy("first_pos", "team_name")

    def shared(col: str):
        return (F.count(col).over(w) == 2) & (F.min(col).over(w) == F.max(col).over(w))

    df = rows.withColumn("teams_mentioned", F.count("*").over(w)) \
        .withColumn("_rank", F.row_number().over(rank_w)) \
        .withColumn("_shared", F.coalesce(shared("next_fixture_id") | shared("previous_fixture_id"), F.lit(False)))
    n, r, s = F.col("teams_mentioned"), F.col("_rank"), F.col("_shared")
    polarity = (F.when(n == 1, 1)
                .when((n == 2) & s, F.when(r == 1, 1).otherwise(-1))
                .when(n == 2, F.when(r == 1, 1).otherwise(0))
                .otherwise(0))
    return df.withColumn("is_head_to_head", (n == 2) & s).withColumn("polarity", polarity.cast("int")) \
        .drop("_rank", "_shared")


def attribute_articles(articles: DataFrame, aliases: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Clubs named by each article, their polarity and the fixture the news precedes."""
    m = mentions(articles, aliases)
    with_fx = attach_fixtures(m, fixtures)
    scored = assign_polarity(with_fx)
    return scored.select(
        "league_id", "article_url", "team_name", "first_pos", "teams_mentioned", "is_head_to_head", "polarity",
        "next_fixture_id", "next_matchweek", "next_kickoff", "previous_fixture_id", "published_at")
