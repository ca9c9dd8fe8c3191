"""Rank correlation with a two-sided Student-t p-value.

Average ranks come from windows partitioned by (group, relationship), which
are bounded by one league's club-matchweeks; the correlation is Spark's
``corr`` over the ranks. Only the p-value, one value per aggregated row,
runs in Python.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

MIN_ROWS = 8


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularised incomplete beta function."""
    tiny, qab, qap, qam = 1e-300, a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_test_p_value(rho: float, n: int) -> float:
    """Two-sided p-value of a correlation rho over n rows (Student t, n - 2 degrees of freedom)."""
    df = n - 2
    if abs(rho) >= 1.0:
        return 0.0
    t2 = rho * rho * df / (1.0 - rho * rho)
    return regularized_beta(df / 2.0, 0.5, df / (df + t2))


def _p_values(rho: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(r) else t_test_p_value(float(r), int(k)) for r, k in zip(rho, n)],
                     dtype="float64")


def p_value_column(rho: F.Column, n: F.Column) -> F.Column:
    return pandas_udf(_p_values, "double")(rho, n)


def average_rank(col: str, part: list[str]) -> F.Column:
    """1-based rank where tied values share the mean of their positions."""
    first = F.rank().over(Window.partitionBy(*part).orderBy(col))
    ties = F.count("*").over(Window.partitionBy(*part, col))
    return first + (ties - 1) / 2.0


def spearman(pairs: DataFrame, group: list[str]) -> DataFrame:
    """n, rho and p per group from (group..., x, y); null rho and p below 8 rows or with a constant side."""
    ranked = pairs.select(*group, "x", "y", average_rank("x", group).alias("rx"), average_rank("y", group).alias("ry"))
    agg = ranked.groupBy(*group).agg(
        F.count("*").alias("n"), F.sum("rx").alias("_sx"), F.sum("ry").alias("_sy"),
        F.sum(F.col("rx") * F.col("rx")).alias("_sxx"), F.sum(F.col("ry") * F.col("ry")).alias("_syy"),
        F.sum(F.col("rx") * F.col("ry")).alias("_sxy"),
        F.countDistinct("x").alias("_dx"), F.countDistinct("y").alias("_dy"))
    n = F.col("n")
    cov = n * F.col("_sxy") - F.col("_sx") * F.col("_sy")
    var = (n * F.col("_sxx") - F.col("_sx") ** 2) * (n * F.col("_syy") - F.col("_sy") ** 2)
    agg = agg.withColumn("_rho", F.try_divide(cov, F.sqrt(var))) \
        .drop("_sx", "_sy", "_sxx", "_syy", "_sxy")
    ok = (F.col("n") >= MIN_ROWS) & (F.col("_dx") >= 2) & (F.col("_dy") >= 2)
    out = agg.withColumn("rho", F.when(ok, F.col("_rho")))
    return out.withColumn("p_value", F.when(ok, p_value_column(F.col("rho"), F.col("n")))).drop("_rho", "_dx", "_dy")
