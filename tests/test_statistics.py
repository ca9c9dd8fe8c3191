"""Rank correlation and its p-value against direct computations."""

import math

import numpy as np

from pitchside.operators.statistics import spearman, t_test_p_value


def _ranks(v):
    order = np.argsort(v, kind="mergesort")
    ranks = np.empty(len(v))
    ranks[order] = np.arange(1, len(v) + 1)
    for val in set(v):
        idx = [i for i, x in enumerate(v) if x == val]
        ranks[idx] = np.mean(ranks[idx])
    return ranks


def test_spearman_with_ties(spark):
    x = [0.1, 0.4, 0.4, -0.2, 0.9, 0.0, 0.3, 0.3, 0.5, -0.1]
    y = [3, 1, 3, 0, 3, 1, 0, 1, 3, 0]
    df = spark.createDataFrame([(0, "r", a, float(b)) for a, b in zip(x, y)], "league_id long, g string, x double, y double")
    r = spearman(df, ["league_id", "g"]).first()
    expected = np.corrcoef(_ranks(x), _ranks(y))[0, 1]
    assert r.n == 10 and math.isclose(r.rho, expected, rel_tol=1e-9)
    assert math.isclose(r.p_value, t_test_p_value(expected, 10))


def test_p_value_reference_points():
    # t = 2.0 with 10 degrees of freedom has a two-sided p of about 0.0734.
    rho = 2.0 / math.sqrt(10 + 4.0)
    assert abs(t_test_p_value(rho, 12) - 0.07339) < 1e-4
    assert t_test_p_value(0.0, 20) == 1.0


def test_too_few_rows_or_constant_side_give_nulls(spark):
    small = spark.createDataFrame([(0, "r", float(i), float(i)) for i in range(5)], "league_id long, g string, x double, y double")
    assert spearman(small, ["league_id", "g"]).first().rho is None
    flat = spark.createDataFrame([(0, "r", float(i), 1.0) for i in range(12)], "league_id long, g string, x double, y double")
    assert spearman(flat, ["league_id", "g"]).first().p_value is None
