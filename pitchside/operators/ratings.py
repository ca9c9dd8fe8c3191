"""Elo ratings replayed through each league's match history.

Each rating update depends on both clubs' current state, so no window can
express it; the replay is sequential within a league. It runs as one
``applyInPandas`` group per league (a league's history is bounded by its
seasons x fixtures, a few thousand rows), so parallelism comes from leagues.
Several parameter settings are replayed together as NumPy vectors, which is
how the tuning grid is evaluated without replicating the matches per setting.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.football import (ELO_HOME_ADVANTAGE, ELO_K, ELO_NEW_TEAM, ELO_REGRESSION, ELO_START)

SERVED = (ELO_K, ELO_HOME_ADVANTAGE, ELO_REGRESSION, ELO_START, ELO_NEW_TEAM)

REPLAY_SCHEMA = ("league_id long, setting int, match_id long, season long, matchday long, home_team string, "
                 "away_team string, y int, home_elo_pre double, away_elo_pre double, home_elo_post double, "
                 "away_elo_post double")

CHECKPOINT_SCHEMA = "league_id long, season long, checkpoint int, team string, elo_rating double"

MATCH_COLS = ["league_id", "match_id", "season", "matchday", "home_team", "away_team", "home_goals", "away_goals"]


def _ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["season", "matchday", "match_id"], kind="mergesort", na_position="last") \
        .reset_index(drop=True)


class _Replay:
    """Vectorised Elo state for S settings over one league's clubs."""

    def __init__(self, settings: np.ndarray, teams: list[str], first_season):
        self.k, self.adv, self.reg, self.start, self.new = (settings[:, i] for i in range(5))
        self.index = {t: i for i, t in enumerate(teams)}
        self.r = np.full((settings.shape[0], len(teams)), np.nan)
        self.first_season = first_season
        self.season = None

    def enter_season(self, season):
        if self.season is not None and season != self.season:
            self.r = 1500.0 + (1.0 - self.reg)[:, None] * (self.r - 1500.0)
        self.season = season

    def rate(self, team):
        j = self.index[team]
        if np.isnan(self.r[0, j]):
            self.r[:, j] = self.start if self.season == self.first_season else self.new
        return j

    def play(self, home, away, hg, ag):
        h, a = self.rate(home), self.rate(away)
        rh, ra = self.r[:, h].copy(), self.r[:, a].copy()
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh - self.adv) / 400.0))
        actual = 1.0 if hg > ag else (0.5 if hg == ag else 0.0)
        delta = self.k * np.log(max(abs(hg - ag), 1) + 1.0) * (actual - expected)
        self.r[:, h] = rh + delta
        self.r[:, a] = ra - delta
        return rh, ra, self.r[:, h].copy(), self.r[:, a].copy()


def replayed_ratings(pdf: pd.DataFrame, settings: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
    """One league's matches in order, and home and away ratings before and after each, for every setting."""
    pdf = _ordered(pdf)
    teams = sorted(set(pdf["home_team"]) | set(pdf["away_team"]))
    state = _Replay(settings, teams, pdf["season"].min())
    ratings = np.empty((4, len(pdf), settings.shape[0]))
    for i, row in enumerate(pdf.itertuples(index=False)):
        state.enter_season(row.season)
        ratings[:, i, :] = state.play(row.home_team, row.away_team, row.home_goals, row.away_goals)
    return pdf, ratings


def replay_frame(pdf: pd.DataFrame, settings: np.ndarray, keep_seasons: set | None = None) -> pd.DataFrame:
    """Pre- and post-match ratings of every match for every setting (pandas, one league)."""
    pdf, ratings = replayed_ratings(pdf, settings)
    n, n_set = len(pdf), settings.shape[0]
    keep = np.ones(n, dtype=bool) if keep_seasons is None else pdf["season"].isin(keep_seasons).to_numpy()
    if not keep.any():
        return empty_frame(REPLAY_SCHEMA)
    kept = pdf[keep]
    y = np.where(kept["home_goals"] > kept["away_goals"], 0, np.where(kept["home_goals"] == kept["away_goals"], 1, 2))

    def rep(col: str) -> np.ndarray:
        return np.repeat(kept[col].to_numpy(), n_set)

    return pd.DataFrame({
        "league_id": rep("league_id"), "setting": np.tile(np.arange(n_set, dtype=np.int32), int(keep.sum())),
        "match_id": rep("match_id"), "season": rep("season"), "matchday": rep("matchday"),
        "home_team": rep("home_team"), "away_team": rep("away_team"),
        "y": np.repeat(y.astype(np.int32), n_set),
        "home_elo_pre": ratings[0, keep, :].ravel(), "away_elo_pre": ratings[1, keep, :].ravel(),
        "home_elo_post": ratings[2, keep, :].ravel(), "away_elo_post": ratings[3, keep, :].ravel()})


_PANDAS_TYPES = {"long": "int64", "int": "int32", "double": "float64", "string": "object"}


def empty_frame(schema: str) -> pd.DataFrame:
    """A typed empty frame for a DDL schema string."""
    fields = [f.strip().split(" ") for f in schema.split(",")]
    return pd.DataFrame({name: pd.Series([], dtype=_PANDAS_TYPES[kind]) for name, kind in fields})


def replay_elo(matches: DataFrame, settings: list[tuple] | None = None,
               keep_seasons: list[int] | None = None) -> DataFrame:
    """Replay ratings per league. ``settings`` rows are (k, advantage, regression, start, new_team)."""
    grid = np.array(settings or [SERVED], dtype=float)
    keep = set(keep_seasons) if keep_seasons is not None else None

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return replay_frame(pdf, grid, keep)

    return matches.select(*MATCH_COLS).groupBy("league_id").applyInPandas(run, REPLAY_SCHEMA)


def checkpoint_ratings(matches: DataFrame, checkpoints: list[int]) -> DataFrame:
    """Each club's rating at every (season, checkpoint round) with served settings.

    The snapshot is taken after the season's last match with matchday <= c;
    a club of the season not yet rated reads 1500.
    """
    grid = np.array([SERVED], dtype=float)
    cps = sorted(checkpoints)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        teams = sorted(set(pdf["home_team"]) | set(pdf["away_team"]))
        state = _Replay(grid, teams, pdf["season"].min())
        rows = []
        for season, part in pdf.groupby("season", sort=True):
            season_teams = sorted(set(part["home_team"]) | set(part["away_team"]))
            max_md = part["matchday"].max()
            state.enter_season(season)
            pending = [c for c in cps if pd.notna(max_md) and max_md > c]
            for row in part.itertuples(index=False):
                while pending and pd.notna(row.matchday) and row.matchday > pending[0]:
                    rows.extend(_snapshot(state, row.league_id, season, pending.pop(0), season_teams))
                state.play(row.home_team, row.away_team, row.home_goals, row.away_goals)
            for c in pending:
                rows.extend(_snapshot(state, part["league_id"].iloc[0], season, c, season_teams))
        if not rows:
            return empty_frame(CHECKPOINT_SCHEMA)
        return pd.DataFrame(rows, columns=["league_id", "season", "checkpoint", "team", "elo_rating"])

    return matches.select(*MATCH_COLS).groupBy("league_id").applyInPandas(run, CHECKPOINT_SCHEMA)


def _snapshot(state: _Replay, league_id, season, checkpoint, teams):
    out = []
    for t in teams:
        v = state.r[0, state.index[t]]
        out.append((league_id, season, checkpoint, t, 1500.0 if np.isnan(v) else float(v)))
    return out


def current_ratings(replayed: DataFrame) -> DataFrame:
    """Post-match rating after each club's last played match (served setting)."""
    def side(p: str) -> DataFrame:
        return replayed.select("league_id", F.col(f"{p}_team").alias("team_name"), "season", "matchday", "match_id",
                               F.col(f"{p}_elo_post").alias("elo"))
    sides = side("home").unionByName(side("away"))
    order = F.struct(F.col("season"), F.coalesce(F.col("matchday"), F.lit(1 << 40)), F.col("match_id"))
    return sides.groupBy("league_id", "team_name").agg(F.max_by("elo", order).alias("elo_rating"))


def elo_grid(advantages, regressions, new_team_elos, k: float = ELO_K, start: float = ELO_START) -> list[tuple]:
    return [(k, float(a), float(r), start, float(n)) for a, r, n in itertools.product(advantages, regressions,
                                                                                         new_team_elos)]
