"""Compares a query with its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

TABLES = ["raw_matches", "historical_matches", "results_csv_lines", "feed_payloads", "raw_news_articles",
          "sentiment_scores", "team_name_lookup", "team_aliases", "fixture_forecasts", "title_odds_history",
          "sentiment_labels"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("SET enable_progress_bar=false")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, sql: str, data_dir: str, places: int = 6):
    """Same columns and the same bag of rows as the DuckDB result (floats within 1e-9)."""
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    got = sorted((tuple(_norm(v, 12) for v in r) for r in df.collect()),
                 key=lambda r: _key(tuple(_norm(v, places) for v in r)))
    exp = sorted((tuple(_norm(v, 12) for v in r) for r in expected),
                 key=lambda r: _key(tuple(_norm(v, places) for v in r)))
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
