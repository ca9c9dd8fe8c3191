"""Small input tables built inside the tests (club names and texts are made up)."""

from __future__ import annotations

from datetime import datetime, timezone

from pitchside.sources.tables import (RAW_MATCHES, RAW_NEWS_ARTICLES, SENTIMENT_SCORES, TEAM_ALIASES,
                                      TEAM_NAME_LOOKUP)

CLUBS = ["Arsenal", "Chelsea", "Everton", "Liverpool"]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def raw_match(id_, md, status, kickoff, home, away, hg=None, ag=None, league=0, ingested="2026-09-01T00:00:00",
              season=2026):
    row = {f.name: None for f in RAW_MATCHES.fields}
    row.update(id=id_, league_id=league, matchday=md, status=status, stage="REGULAR_SEASON", utc_date=ts(kickoff),
               home_team_id=hash(home) % 1000, home_team_name=home, home_team_short=home.split()[0],
               home_team_tla=home[:3].upper(), home_team_crest="", away_team_id=hash(away) % 1000,
               away_team_name=away, away_team_short=away.split()[0], away_team_tla=away[:3].upper(),
               away_team_crest="", score_home=hg, score_away=ag, score_home_ht=None, score_away_ht=None,
               season=season, competition_code="LG", last_updated="", ingested_at=ts(ingested),
               score_winner=None if hg is None else ("HOME_TEAM" if hg > ag else "AWAY_TEAM" if hg < ag else "DRAW"))
    return tuple(row[f.name] for f in RAW_MATCHES.fields)


def golden_matches(spark):
    rows = [
        raw_match(1, 1, "FINISHED", "2026-08-22T15:00:00", "Arsenal FC", "Chelsea FC", 2, 0),
        raw_match(2, 1, "FINISHED", "2026-08-23T15:00:00", "Liverpool FC", "Everton FC", 1, 1),
        raw_match(3, 2, "FINISHED", "2026-08-30T15:00:00", "Chelsea FC", "Liverpool FC", 0, 3),
        raw_match(4, 2, "FINISHED", "2026-08-30T15:00:00", "Everton FC", "Arsenal FC", 0, 1),
        raw_match(5, 3, "TIMED", "2026-09-13T15:00:00", "Arsenal FC", "Liverpool FC"),
        raw_match(6, 3, "TIMED", "2026-09-13T15:00:00", "Chelsea FC", "Everton FC"),
    ]
    return spark.createDataFrame(rows, RAW_MATCHES)


def golden_lookup(spark):
    rows = [(f"{c} FC", 0, c, c) for c in CLUBS]
    return spark.createDataFrame(rows, TEAM_NAME_LOOKUP)


def golden_aliases(spark):
    return spark.createDataFrame([(c, 0, c) for c in CLUBS], TEAM_ALIASES)


def article(url, title, description, published, query, league=0, ingested="2026-09-01T00:00:00"):
    row = {f.name: None for f in RAW_NEWS_ARTICLES.fields}
    row.update(url=url, league_id=league, title=title, description=description, content="",
               source_name="Test Wire", published_at=published, team_query=query, ingested_at=ts(ingested))
    return tuple(row[f.name] for f in RAW_NEWS_ARTICLES.fields)


def golden_articles(spark):
    rows = [
        article("u1", "Arsenal confident ahead of Chelsea clash", None, "2026-08-20T09:00:00Z", "Arsenal"),
        article("u2", "Liverpool injury crisis deepens", "Slot has few options", "2026-08-25T09:00:00Z", "Liverpool"),
        article("u3", "Saturday gossip: Arsenal, Chelsea and Liverpool target striker", None,
                "2026-08-26T09:00:00Z", "Arsenal"),
        article("u4", "Arsenal beat Everton with a late goal", None, "2026-08-30T20:00:00Z", "Arsenal"),
        article("u5", "Weekend preview", "What to look out for", "2026-08-21T09:00:00Z", "Everton"),
        article("u6", "Chelsea sign Everton winger", None, "2026-08-24T09:00:00Z", "Chelsea"),
    ]
    return spark.createDataFrame(rows, RAW_NEWS_ARTICLES)


def golden_scores(spark):
    rows = [("u1", "POSITIVE", 0.9), ("u2", "NEGATIVE", 0.8), ("u3", "POSITIVE", 0.7), ("u4", "POSITIVE", 0.6),
            ("u5", "NEUTRAL", 0.5), ("u6", "POSITIVE", 0.5)]
    return spark.createDataFrame([(u, lbl, s, "trio-sentiment-v2", ts("2026-09-01T00:00:00")) for u, lbl, s in rows],
                                 SENTIMENT_SCORES)
