"""The report views by hand, over three made-up clubs of which one misses the second matchweek."""

import tempfile

import pytest
from builders import article
from pyspark.sql import functions as F

from pitchside.operators import fact as facts
from pitchside.operators import scoring, sentiment, standings, views
from pitchside.sources.tables import RAW_NEWS_ARTICLES
from pitchside.sources.warehouse import Warehouse

COLUMNS = ("league_id long, team_name string, matchweek_number long, result string, goals_for int, goals_against int, points int, goal_difference int, "
           "avg_sentiment_score double, article_count long, cumulative_points long, cumulative_gd long")
ROWS = [
    (1, "Ashby", 1, "W", 2, 0, 3, 2, 0.4, 10, 3, 2), (1, "Ashby", 2, "L", 0, 1, 0, -1, -0.2, 3, 3, 1), (1, "Ashby", 3, "W", 1, 0, 3, 1, 0.1, 8, 6, 2),
    (1, "Birch", 1, "L", 0, 2, 0, -2, 0.4, 9, 0, -2), (1, "Birch", 2, "W", 1, 0, 3, 1, 0.3, 12, 3, -1), (1, "Birch", 3, "D", 2, 2, 1, 0, 0.0, 0, 4, -1),
    (1, "Colby", 1, "W", 3, 1, 3, 2, -0.5, 8, 3, 2), (1, "Colby", 3, "L", 0, 1, 0, -1, 0.2, 20, 3, 1),
]


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_standings_and_records(fact):
    assert rows(standings.current_standings(fact), "team_name", "last_matchweek", "current_points", "current_gd") == [
        ("Ashby", 3, 6, 2), ("Birch", 3, 4, -1), ("Colby", 3, 3, 1)]
    assert rows(views.team_record(fact).drop("league_id"), "*") == [
        ("Ashby", 3, 2, 0, 1, 3, 1, 6, 2, ["W", "L", "W"]), ("Birch", 3, 1, 1, 1, 3, 4, 4, -1, ["L", "W", "D"]), ("Colby", 2, 1, 0, 1, 3, 2, 3, 1, ["W", "L"])]
    assert rows(views.team_series(fact, "aSHBY"), "team_name", "matchweek_number") == [("Ashby", 1), ("Ashby", 2), ("Ashby", 3)]


def test_table_and_totals_of_each_matchweek(spark, fact):
    clubs = spark.createDataFrame([(1, "Ashby", "Ash", "ASH", "a.png")], "league_id long, team_name string, short_name string, tla string, crest_url string")
    table = views.matchweek_table(fact, clubs)
    assert rows(table, "matchweek_number", "position", "team_name") == [
        (1, 1, "Ashby"), (1, 2, "Colby"), (1, 3, "Birch"), (2, 1, "Ashby"), (2, 2, "Birch"), (3, 1, "Ashby"), (3, 2, "Birch"), (3, 3, "Colby")]
    assert {r.team_name: r.tla for r in table.collect()} == {"Ashby": "ASH", "Birch": None, "Colby": None}
    assert rows(views.matchweek_totals(fact).drop("league_id"), "*") == [(1, 3, 5, 27, 0.1), (2, 2, 1, 15, 0.05), (3, 3, 3, 28, 0.1)]


def test_sentiment_views(fact):
    assert rows(views.sentiment_extremes(fact, 1), "matchweek_number", "list", "team_name") == [
        (1, "most_negative", "Colby"), (1, "most_positive", "Ashby"), (2, "most_negative", "Ashby"), (2, "most_positive", "Birch"),
        (3, "most_negative", "Birch"), (3, "most_positive", "Colby")]
    assert rows(views.covered_sentiment(fact), "team_name", "matchweek_number", "league_view_ok", "team_view_ok") == [
        ("Ashby", 1, False, False), ("Ashby", 3, False, False), ("Birch", 1, False, False), ("Birch", 2, False, False),
        ("Colby", 1, False, False), ("Colby", 3, False, False)]
    assert {r.team_name: r.team_view_ok for r in views.covered_sentiment(fact, 0).collect()} == {"Ashby": True, "Birch": True, "Colby": False}
    cells = views.sentiment_matrix(fact)
    assert {r.team_name: (r.club_order, round(r.row_mean, 9)) for r in cells.collect()} == {"Birch": (1, 0.35), "Ashby": (2, 0.25), "Colby": (3, -0.15)}
    assert [r.sentiment for r in cells.filter("team_name = 'Ashby'").orderBy("matchweek_number").collect()] == [0.4, None, 0.1]


def test_next_week_is_not_found_over_a_gap(fact):
    found = {(r.team_name, r.matchweek_number): (r.next_sentiment, r.next_article_count) for r in facts.next_week_pairs(fact).collect()}
    assert found == {("Ashby", 1): (-0.2, 3), ("Ashby", 2): (0.1, 8), ("Ashby", 3): (None, None), ("Birch", 1): (0.3, 12), ("Birch", 2): (0.0, 0),
                     ("Birch", 3): (None, None), ("Colby", 1): (None, None), ("Colby", 3): (None, None)}


def test_texts_to_score(spark):
    news = [article("both", "  Late ", " winner\n", "2026-08-20T09:00:00Z", "Ashby"), article("blank", "Draw", " \t ", "2026-08-20T09:00:00Z", "Ashby"),
            article("none", " ", None, "2026-08-20T09:00:00Z", "Ashby"), article("long", "x" * 600, "y", "2026-08-20T09:00:00Z", "Ashby")]
    articles = spark.createDataFrame(news, RAW_NEWS_ARTICLES).withColumnRenamed("url", "article_url")
    assert rows(sentiment.scorer_text(articles), "article_url", "text") == [("blank", "Draw"), ("both", "Late   winner"), ("long", "x" * 500)]
    scores = spark.createDataFrame([("both",), ("both",), ("elsewhere",)], "article_url string")
    assert rows(sentiment.unscored(articles, scores), "article_url") == [("blank",), ("long",), ("none",)]


def test_classification_metrics(spark):
    pairs = [("POSITIVE", "POSITIVE")] * 3 + [("POSITIVE", "NEUTRAL")] + [("NEGATIVE", "POSITIVE")] * 2
    found = scoring.classification_metrics(spark.createDataFrame(pairs, "label string, pred string")).collect()
    assert len(found) == 9
    assert {(r.true_label, r.predicted_label): r["count"] for r in found if r["count"]} == {
        ("POSITIVE", "POSITIVE"): 3, ("POSITIVE", "NEUTRAL"): 1, ("NEGATIVE", "POSITIVE"): 2}
    classes = {r.true_label: (r.support, r.precision, r.recall, round(r.f1, 9)) for r in found}
    assert classes == {"POSITIVE": (4, 0.6, 0.75, round(2 / 3, 9)), "NEGATIVE": (2, 0.0, 0.0, 0.0), "NEUTRAL": (0, 0.0, 0.0, 0.0)}
    assert (found[0].accuracy, round(found[0].macro_f1, 9)) == (0.5, round(2 / 9, 9))


def test_labels_must_be_known(spark):
    labelled = lambda *labels: spark.createDataFrame([(i, "text", label) for i, label in enumerate(labels)], "label_id long, text string, label string")
    assert rows(scoring.clean_labels(labelled(" positive\n", None, "Neutral")), "label_id", "label") == [(0, "POSITIVE"), (2, "NEUTRAL")]
    for bad, message in ((labelled("POSITIVE", "happy"), "HAPPY"), (labelled(None), "no labelled rows")):
        with pytest.raises(scoring.LabelError, match=message):
            scoring.clean_labels(bad)


def test_slices_are_replaced_alone_and_may_lack_newer_columns(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="slices-"))
    old = spark.createDataFrame([(1, "m1", 0.5), (2, "m1", 0.6), (2, "m2", 0.7)], "matchweek int, model_version string, win_probability double")
    warehouse.write_slices(old, "gold", "history", ["matchweek", "model_version"])
    new = old.filter("matchweek = 2 and model_version = 'm1'").withColumn("win_probability", F.lit(0.9)).withColumn("points_p10", F.lit(40.0))
    stored = warehouse.write_slices(new, "gold", "history", ["matchweek", "model_version"])
    assert sorted(map(str, stored.select("matchweek", "model_version", "win_probability", "points_p10").collect())) == sorted(map(str, spark.createDataFrame(
        [(1, "m1", 0.5, None), (2, "m1", 0.9, 40.0), (2, "m2", 0.7, None)], "matchweek int, model_version string, win_probability double, points_p10 double").collect()))
