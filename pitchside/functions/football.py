"""Match arithmetic: results, points, outcome codes and Elo expectations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Served Elo settings: K factor, home advantage, season regression, start
# rating of the first season's clubs, start rating of later newcomers, draw rate.
ELO_K = 32.0
ELO_HOME_ADVANTAGE = 90.0
ELO_REGRESSION = 0.0
ELO_START = 1500.0
ELO_NEW_TEAM = 1450.0
ELO_DRAW_RATE = 0.22


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def result_code(goals_for: Column | str, goals_against: Column | str) -> Column:
    """W / D / L; a missing score is a loss (a finished match without scores counts as L)."""
    gf, ga = _c(goals_for), _c(goals_against)
    return F.when(gf > ga, F.lit("W")).when(gf == ga, F.lit("D")).otherwise(F.lit("L"))


def points_for(result: Column | str) -> Column:
    r = _c(result)
    return F.when(r == "W", F.lit(3)).when(r == "D", F.lit(1)).otherwise(F.lit(0))


def outcome_code(home_goals: Column | str, away_goals: Column | str) -> Column:
    """0 home win, 1 draw, 2 away win."""
    h, a = _c(home_goals), _c(away_goals)
    return F.when(h > a, F.lit(0)).when(h == a, F.lit(1)).when(h < a, F.lit(2))


def elo_expected(home: Column | str, away: Column | str, advantage: Column | float = ELO_HOME_ADVANTAGE) -> Column:
    """Home side's expected score 1 / (1 + 10^((away - home - advantage)/400))."""
    adv = advantage if isinstance(advantage, Column) else F.lit(float(advantage))
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (_c(away) - _c(home) - adv) / F.lit(400.0)))


def elo_outcome_probs(expected: Column, draw_rate: Column | float = ELO_DRAW_RATE) -> tuple[Column, Column, Column]:
    """((1-d)E, d, (1-d)(1-E))."""
    d = draw_rate if isinstance(draw_rate, Column) else F.lit(float(draw_rate))
    return (F.lit(1.0) - d) * expected, d, (F.lit(1.0) - d) * (F.lit(1.0) - expected)
