"""Column functions: time parsing, label maps, forecast losses, Poisson grid, Elo expectation."""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from pitchside.functions import forecast as fc
from pitchside.functions.football import elo_expected
from pitchside.functions.labels import normalize_label
from pitchside.functions.timeparse import parse_publication_time, publication_format


def test_publication_formats(spark):
    texts = ["Sat, 05 Sep 2026 19:08:30 GMT", "2026-09-05T20:08:30+01:00", "2026-09-05T19:08:30Z",
             "20260815T113000Z", "", "not a date", None, "0000-00-00", " 2026-09-05T19:08:30Z ",
             "Sat, 05 Sep 2026 21:08:30 +0200", "2026-02-30T10:00:00Z", "2026-09-05T19:08:30.250Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_publication_time("t").alias("ts"), publication_format("t").alias("f")).collect()
    got = {r.t: r.ts for r in rows}
    same = datetime(2026, 9, 5, 19, 8, 30)
    assert got["Sat, 05 Sep 2026 19:08:30 GMT"] == same
    assert got["2026-09-05T20:08:30+01:00"] == same
    assert got["2026-09-05T19:08:30Z"] == same
    assert got[" 2026-09-05T19:08:30Z "] == same
    assert got["Sat, 05 Sep 2026 21:08:30 +0200"] == same
    assert got["20260815T113000Z"] == datetime(2026, 8, 15, 11, 30)
    assert got["2026-09-05T19:08:30.250Z"] == datetime(2026, 9, 5, 19, 8, 30, 250000)
    for junk in ["", "not a date", None, "0000-00-00", "2026-02-30T10:00:00Z"]:
        assert got[junk] is None


def test_label_normalisation(spark):
    rows = [("LABEL_0", "duo-sentiment-v1"), ("LABEL_1", "duo-sentiment-v1"), ("LABEL_1", "trio-sentiment-v2"),
            ("LABEL_2", "trio-sentiment-v2"), ("positive", "trio-sentiment-v2"), ("label_0", "trio-sentiment-v2"),
            ("NEUTRAL", "duo-sentiment-v1")]
    df = spark.createDataFrame(rows, "label string, model string")
    got = [r[0] for r in df.select(normalize_label("label", "model")).collect()]
    assert got == ["NEGATIVE", "POSITIVE", "NEUTRAL", "POSITIVE", "POSITIVE", "LABEL_0", "NEUTRAL"]


def test_forecast_losses_examples(spark):
    df = spark.createDataFrame([(0, 0.5, 0.3, 0.2), (0, 0.6, 0.3, 0.1), (1, 0.2, 0.3, 0.5), (0, 0.0, 0.5, 0.5),
                                (1, 0.4, 0.4, 0.2)], "y int, p_home double, p_draw double, p_away double")
    r = df.select(fc.rps("y").alias("rps"), fc.brier("y").alias("brier"), fc.log_loss("y").alias("ll"),
                  fc.correct("y").alias("hit")).collect()
    assert math.isclose(r[0].rps, 0.145)
    assert math.isclose(r[1].brier, 0.26)
    assert math.isclose(r[0].ll, -math.log(0.5)) and math.isclose(r[2].ll, -math.log(0.3))
    assert math.isclose(r[3].ll, -math.log(1e-15))
    assert [x.hit for x in r] == [1, 1, 0, 0, 0]


def test_scoreline_probs_match_brute_force(spark):
    lams = [(1.3, 0.9), (0.2, 2.5), (0.0, 1.0), (3.0, 3.0)]
    df = spark.createDataFrame(lams, "lh double, la double")
    h, d, a = fc.scoreline_outcome_probs("lh", "la")
    got = df.select(h.alias("h"), d.alias("d"), a.alias("a")).collect()
    for (lh, la), r in zip(lams, got):
        ph = np.array([math.exp(-lh) * lh ** i / math.factorial(i) for i in range(11)])
        pa = np.array([math.exp(-la) * la ** j / math.factorial(j) for j in range(11)])
        grid = np.outer(ph, pa)
        tot = grid.sum()
        assert math.isclose(r.h, np.tril(grid, -1).sum() / tot, abs_tol=1e-12)
        assert math.isclose(r.d, np.trace(grid) / tot, abs_tol=1e-12)
        assert math.isclose(r.a, np.triu(grid, 1).sum() / tot, abs_tol=1e-12)


def test_elo_expectation(spark):
    df = spark.createDataFrame([(1900.0, 1500.0)], "h double, a double")
    assert math.isclose(df.select(elo_expected("h", "a", 0.0)).first()[0], 10 / 11)


def test_hashed_uniform_is_deterministic_and_spread(spark):
    df = spark.range(20000).select(fc.hashed_uniform(F.lit(7), F.col("id")).alias("u"))
    stats = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0 and abs(stats[2] - 0.5) < 0.02
    again = spark.range(20000).repartition(7).select(fc.hashed_uniform(F.lit(7), F.col("id")).alias("u"))
    assert sorted(r.u for r in df.collect()) == sorted(r.u for r in again.collect())


def test_publication_formats_round_trip(spark):
    import random
    from datetime import timedelta, timezone
    rng = random.Random(11)
    base = datetime(2026, 1, 1, tzinfo=timezone.utc)
    instants = [base + timedelta(seconds=rng.randrange(0, 365 * 86400)) for _ in range(200)]
    rows = []
    for t in instants:
        offset = timedelta(hours=rng.choice([-5, 0, 1, 2]))
        local = t.astimezone(timezone(offset))
        rows += [(t.strftime("%Y%m%dT%H%M%SZ"), t), (t.strftime("%a, %d %b %Y %H:%M:%S GMT"), t),
                 (local.isoformat(), t), (t.strftime("%Y-%m-%dT%H:%M:%SZ"), t)]
    df = spark.createDataFrame([(s,) for s, _ in rows], "s string")
    parsed = [r[0] for r in df.select(parse_publication_time("s")).collect()]
    assert parsed == [t.replace(tzinfo=None) for _, t in rows]
