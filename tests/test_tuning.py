"""Tuning losses against plain loops over a made-up history, and both clubs' features side by side."""

import math
import random

import pytest
from test_ratings_and_features import _matches

from pitchside.operators import features, models
from pitchside.operators.cleaning import team_rows
from pitchside.operators.ratings import replay_elo


def history(seed=3):
    draw, rows = random.Random(seed), []
    for league, clubs in ((0, "ABCDEF"), (1, "UVWX")):
        for season in (2022, 2023, 2024):
            for day in range(1, 9):
                order = draw.sample(clubs, len(clubs))
                for home, away in zip(order[::2], order[1::2]):
                    rows.append((league, len(rows), season, day, home, away, draw.randint(0, 4), draw.randint(0, 3)))
    return rows


def loss(y, p):
    return -math.log(p[y]), ((p[0] - (y == 0)) ** 2 + (p[0] + p[1] - (y < 2)) ** 2) / 2


def outcome(row):
    return 0 if row[6] > row[7] else 1 if row[6] == row[7] else 2


def means(pairs):
    return [pytest.approx(sum(p) / len(pairs)) for p in zip(*pairs)]


def test_pairs_hold_both_clubs_features(spark):
    rows = history()
    matches = _matches(spark, rows)
    frame = features.training_frame(team_rows(matches), replay_elo(matches))
    pairs = features.feature_pairs(frame).collect()
    inner = [r for r in rows if 1 < r[3] < 8]  # each club plays every matchday
    assert {(p.league_id, p.match_id, p.matchday, p.home_team, p.away_team, p.y) for p in pairs} == {(r[0], r[1], r[3], r[4], r[5], outcome(r)) for r in inner}
    before = {(r.league_id, r.season, r.team, r.matchday): r for r in frame.collect()}
    for p in pairs:
        assert p.home_elo_diff == -p.away_elo_diff
        for side in ("home", "away"):
            row = before[p.league_id, p.season, p[f"{side}_team"], p.matchday - 1]
            assert all(p[f"{side}_{c}"] == row[c] for c in features.FEATURES if c != "is_home")
