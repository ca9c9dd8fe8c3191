"""Summaries by hand, the bootstrap against a direct one, and articles at the edge of a season."""

from datetime import datetime

import numpy as np
import pytest

from pitchside.operators.attribution import attribute_articles
from pitchside.operators.evaluation import paired_bootstrap


@pytest.mark.parametrize("n", [1, 5, 400])
def test_bootstrap_bounds(spark, n):
    d = np.random.default_rng(n).normal(0.1, 1, n)
    rows = spark.createDataFrame([(float(x), str(i)) for i, x in enumerate(d)], "d double, _key string")
    got = paired_bootstrap(rows).first()
    means = np.random.default_rng(0).choice(d, (20_000, n)).mean(1)
    low, high = np.percentile(means, [2.5, 97.5])
    assert got.n == n and abs(got.mean_diff - d.mean()) < 1e-9
    assert abs(got.q[0] - low) <= 0.15 * (high - low) + 1e-9 and abs(got.q[1] - high) <= 0.15 * (high - low) + 1e-9


def test_bootstrap_without_pairs(spark):
    assert paired_bootstrap(spark.createDataFrame([], "d double, _key string")).first().n == 0


def test_article_after_the_last_fixture(spark):
    """Made-up clubs: the second article comes after all fixtures; aliases count where they stand within words, too."""
    articles = spark.createDataFrame([(1, "a", "Redtown win, says Reds coach", None, "X", datetime(2026, 1, 1)), (1, "b", "Bluebay", None, "X", datetime(2026, 9, 1)),
                                      (2, "c", "No club", None, "Y", None)],
                                     "league_id long, article_url string, title string, description string, team_name string, published_at timestamp")
    aliases = spark.createDataFrame([(1, "Reds", "Redtown FC"), (1, "Red", "Redtown FC"), (1, "bluebay", "Bluebay")], "league_id long, alias string, canonical_name string")
    fixtures = spark.createDataFrame([(1, 7, 3, datetime(2026, 2, 1), "Redtown FC", "Bluebay")],
                                     "league_id long, id long, matchday long, match_date timestamp, home_team string, away_team string")
    got = {r.article_url: r for r in attribute_articles(articles, aliases, fixtures).collect()}
    assert (got["a"].team_name, got["a"].first_pos, got["a"].next_fixture_id) == ("Redtown FC", 1, 7)
    assert (got["b"].next_fixture_id, got["b"].previous_fixture_id) == (None, 7)
    assert (got["c"].team_name, got["c"].first_pos) == ("Y", 100000)
