"""End-to-end cleaning, attribution and the gold fact on a hand-computed league."""

import pytest
from builders import golden_aliases, golden_articles, golden_lookup, golden_matches, golden_scores

from pitchside.operators import attribution, cleaning, fact, sentiment, standings


@pytest.fixture(scope="module")
def golden(spark):
    names = cleaning.name_variants(golden_lookup(spark), include_canonical=False)
    raw = golden_matches(spark)
    silver = cleaning.silver_matches(raw, names)
    fixtures = cleaning.silver_fixtures(raw, names)
    articles = cleaning.silver_articles(golden_articles(spark), names)
    attributed = attribution.attribute_articles(articles, golden_aliases(spark), fixtures)
    scores = sentiment.current_scores(golden_scores(spark))
    tws = sentiment.team_week_sentiment(attributed, scores)
    table = fact.team_week_fact(silver, tws, standings.dim_team(raw, names), standings.dim_matchweek(raw))
    return {"attributed": attributed, "fact": table}


def test_polarity_and_next_fixture(golden):
    rows = {(r.article_url, r.team_name): r for r in golden["attributed"].collect()}
    assert rows[("u1", "Arsenal")].polarity == 1 and rows[("u1", "Chelsea")].polarity == -1
    assert rows[("u1", "Arsenal")].is_head_to_head
    assert {r.polarity for k, r in rows.items() if k[0] == "u3"} == {0}
    assert rows[("u4", "Arsenal")].next_matchweek == 3 and rows[("u4", "Everton")].polarity == -1
    assert rows[("u5", "Everton")].first_pos == 100000 and rows[("u5", "Everton")].next_fixture_id == 2
    assert rows[("u6", "Chelsea")].polarity == 1 and rows[("u6", "Everton")].polarity == 0
    assert not rows[("u6", "Chelsea")].is_head_to_head


def test_fact_matches_hand_computed_table(golden):
    expected = {
        ("Arsenal", 1): ("W", 3, 0.9, 1, 3, 2), ("Chelsea", 1): ("L", 0, -0.9, 1, 0, -2),
        ("Everton", 1): ("D", 1, 0.0, 1, 1, 0), ("Liverpool", 1): ("D", 1, 0.0, 0, 1, 0),
        ("Arsenal", 2): ("W", 3, 0.0, 0, 6, 3), ("Chelsea", 2): ("L", 0, 0.5, 1, 0, -5),
        ("Everton", 2): ("L", 0, 0.0, 0, 1, -1), ("Liverpool", 2): ("W", 3, -0.8, 1, 4, 3),
    }
    got = {(r.team_name, r.matchweek_number): (r.result, r.points, round(r.avg_sentiment_score, 9), r.article_count,
                                               r.cumulative_points, r.cumulative_gd)
           for r in golden["fact"].collect()}
    assert got == expected


def test_fact_keys_come_from_dimensions(golden):
    rows = golden["fact"].collect()
    assert {r.team_key for r in rows if r.team_name == "Arsenal"} == {1}
    assert all(r.matchweek_key == r.matchweek_number for r in rows)
