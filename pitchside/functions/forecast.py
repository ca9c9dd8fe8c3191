"""Forecast scoring and probability helpers as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_LOSS_CLIP = 1e-15
MAX_GOALS = 10


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def prob_of_outcome(y: Column | str, p_home="p_home", p_draw="p_draw", p_away="p_away") -> Column:
    y = _c(y)
    return F.when(y == 0, _c(p_home)).when(y == 1, _c(p_draw)).when(y == 2, _c(p_away))


def log_loss(y, p_home="p_home", p_draw="p_draw", p_away="p_away") -> Column:
    p = prob_of_outcome(y, p_home, p_draw, p_away)
    return -F.ln(F.least(F.greatest(p, F.lit(LOG_LOSS_CLIP)), F.lit(1.0)))


def brier(y, p_home="p_home", p_draw="p_draw", p_away="p_away") -> Column:
    y = _c(y)
    o = [F.when(y == k, F.lit(1.0)).otherwise(F.lit(0.0)) for k in range(3)]
    ps = [_c(p_home), _c(p_draw), _c(p_away)]
    return sum(((p - ok) * (p - ok) for p, ok in zip(ps, o)), F.lit(0.0))


def rps(y, p_home="p_home", p_draw="p_draw", p_away="p_away") -> Column:
    """Ranked probability score over the ordered outcomes home, draw, away."""
    y = _c(y)
    oh = F.when(y == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    od = F.when(y == 1, F.lit(1.0)).otherwise(F.lit(0.0))
    c1 = _c(p_home) - oh
    c2 = _c(p_home) + _c(p_draw) - oh - od
    return (c1 * c1 + c2 * c2) / F.lit(2.0)


def argmax3(p_home="p_home", p_draw="p_draw", p_away="p_away") -> Column:
    """Index of the largest probability; the first wins ties (home, draw, away)."""
    h, d, a = _c(p_home), _c(p_draw), _c(p_away)
    return F.when((h >= d) & (h >= a), F.lit(0)).when(d >= a, F.lit(1)).otherwise(F.lit(2))


def correct(y, p_home="p_home", p_draw="p_draw", p_away="p_away") -> Column:
    return F.when(argmax3(p_home, p_draw, p_away) == _c(y), F.lit(1)).otherwise(F.lit(0))


def _factorial(k: Column) -> Column:
    # k is an integer in 0..MAX_GOALS; a literal table keeps it exact and cheap.
    table = F.array(*[F.lit(float(math.factorial(i))) for i in range(MAX_GOALS + 1)])
    return F.element_at(table, k.cast("int") + 1)


def _total(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda s, x: s + x)


def scoreline_outcome_probs(lam_home: Column | str, lam_away: Column | str,
                            max_goals: int = MAX_GOALS) -> tuple[Column, Column, Column]:
    """Home/draw/away probabilities from independent Poisson scores on a 0..max grid.

    The grid is a higher-order expression over ``sequence(0, max)`` so it
    stays inside the JVM; the three sums are divided by the grid total.
    """
    lh, la = _c(lam_home), _c(lam_away)
    goals = F.sequence(F.lit(0), F.lit(max_goals))
    ph = F.transform(goals, lambda i: F.exp(-lh) * F.pow(lh, i) / _factorial(i))
    pa = F.transform(goals, lambda j: F.exp(-la) * F.pow(la, j) / _factorial(j))
    # Mass of away scores strictly below each home score.
    away_below = F.transform(goals, lambda i: _total(F.slice(pa, 1, i)))
    home_win = _total(F.zip_with(ph, away_below, lambda x, y: x * y))
    draw = _total(F.zip_with(ph, pa, lambda x, y: x * y))
    total = _total(ph) * _total(pa)
    away_win = total - home_win - draw
    return home_win / total, draw / total, away_win / total


def hashed_uniform(*parts: Column) -> Column:
    """A reproducible uniform draw in [0, 1) from the given key columns.

    Derived from xxhash64 of the key, so a draw depends only on (seed,
    replicate, row key, purpose) and never on partitioning.
    """
    h = F.xxhash64(*parts)
    # Keep 53 bits so the division is exact in a double.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
