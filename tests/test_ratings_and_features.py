"""Elo replay against a plain loop; form features and targets on a small made-up history."""

import math

import pytest
from pyspark.sql import functions as F

from pitchside.operators import cleaning, features, ratings, standings


def _matches(spark, rows):
    return spark.createDataFrame(rows, "league_id long, match_id long, season long, matchday long, home_team string, "
                                       "away_team string, home_goals int, away_goals int")


def brute_force_elo(rows, k=32, adv=90, reg=0.0, start=1500, new=1450):
    out, rating, season, first = {}, {}, None, min(r[2] for r in rows)
    for r in sorted(rows, key=lambda r: (r[2], r[3], r[1])):
        _, mid, s, _, h, a, hg, ag = r
        if season is not None and s != season:
            rating = {t: 1500 + (1 - reg) * (v - 1500) for t, v in rating.items()}
        season = s
        for t in (h, a):
            rating.setdefault(t, start if s == first else new)
        e = 1 / (1 + 10 ** ((rating[a] - rating[h] - adv) / 400))
        act = 1.0 if hg > ag else 0.5 if hg == ag else 0.0
        d = k * math.log(max(abs(hg - ag), 1) + 1) * (act - e)
        pre = (rating[h], rating[a])
        rating[h] += d
        rating[a] -= d
        out[mid] = pre + (rating[h], rating[a])
    return out, rating


HISTORY = [
    (0, 1, 2024, 1, "A", "B", 2, 0), (0, 2, 2024, 1, "C", "D", 1, 1), (0, 3, 2024, 2, "B", "C", 0, 3),
    (0, 4, 2024, 2, "D", "A", 2, 2), (0, 5, 2025, 1, "A", "E", 1, 0), (0, 6, 2025, 1, "B", "C", 4, 1),
    (0, 7, 2025, 2, "E", "B", 0, 0), (1, 8, 2025, 1, "X", "Y", 0, 2),
]


def test_replay_matches_plain_loop(spark):
    got = {r.match_id: (r.home_elo_pre, r.away_elo_pre, r.home_elo_post, r.away_elo_post)
           for r in ratings.replay_elo(_matches(spark, HISTORY)).collect()}
    for league in (0, 1):
        expected, _ = brute_force_elo([r for r in HISTORY if r[0] == league])
        for mid, vals in expected.items():
            assert all(math.isclose(a, b) for a, b in zip(got[mid], vals))


def test_rating_sum_law(spark):
    cur = ratings.current_ratings(ratings.replay_elo(_matches(spark, HISTORY)).filter("setting = 0"))
    total = cur.filter("league_id = 0").agg(F.sum("elo_rating")).first()[0]
    assert math.isclose(total, 4 * 1500 + 1450)


def test_grid_replay_equals_single_replays(spark):
    grid = [(32.0, 0.0, 0.5, 1500.0, 1400.0), (32.0, 90.0, 0.0, 1500.0, 1450.0)]
    rep = ratings.replay_elo(_matches(spark, HISTORY), grid).filter("league_id = 0").collect()
    for i, (k, adv, reg, start, new) in enumerate(grid):
        expected, _ = brute_force_elo([r for r in HISTORY if r[0] == 0], k, adv, reg, start, new)
        for r in rep:
            if r.setting == i:
                assert math.isclose(r.home_elo_post, expected[r.match_id][2])


SMALL = [(0, 1, 2023, 1, "A", "B", 2, 0), (0, 2, 2023, 2, "B", "A", 1, 1), (0, 3, 2023, 3, "B", "A", 3, 0)]


def test_form_and_targets_hand_values(spark):
    rows = cleaning.team_rows(_matches(spark, SMALL).withColumn("utc_date", F.lit(None).cast("timestamp")))
    form = standings.with_form(rows).filter("team = 'A'").orderBy("matchday").collect()
    assert [r.season_points for r in form] == [3, 4, 4]
    assert [r.season_gd for r in form] == [2, 2, -1]
    assert [r.recent_win_streak for r in form] == [1, 0, 0]
    targets = standings.with_next_result(rows).filter("team = 'A'").orderBy("matchday").collect()
    assert [r.next_result for r in targets] == ["D", "L", None]


def test_training_rows_are_n_minus_two_and_leak_free(spark):
    base = [(0, i, 2023, i, "A" if i % 2 else "B", "B" if i % 2 else "A", i % 3, 1) for i in range(1, 9)]
    m = _matches(spark, base)
    rep = ratings.replay_elo(m).filter("setting = 0")
    frame = features.training_frame(cleaning.team_rows(m), rep)
    assert frame.filter("team = 'A'").count() == 6
    changed = base[:-1] + [(0, 8, 2023, 8, "B", "A", 9, 0)]
    m2 = _matches(spark, changed)
    frame2 = features.training_frame(cleaning.team_rows(m2), ratings.replay_elo(m2).filter("setting = 0"))
    cols = ["rolling_points_5", "season_points", "win_rate", "season_position", "recent_win_streak"]
    early = lambda f: sorted(tuple(r) for r in f.filter("matchday <= 5").select("team", "matchday", *cols).collect())
    assert early(frame) == early(frame2)


@pytest.mark.parametrize("partitions", [1, 5])
def test_tables_do_not_depend_on_partitioning(spark, sf001, partitions):
    from pitchside.plans.tables import league_tables_by_matchweek
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        rows = sorted(tuple(r) for r in league_tables_by_matchweek(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    reference = sorted(tuple(r) for r in league_tables_by_matchweek(spark, sf001).collect())
    assert rows == reference
