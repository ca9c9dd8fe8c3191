-- Latest projection's title odds sum to one; every unplayed live fixture has a stored forecast.
WITH latest AS (
    SELECT * FROM title_odds_history
    QUALIFY scored_at = max(scored_at) OVER (PARTITION BY league_id, season, matchweek, model_version)
), pick AS (
    SELECT league_id, arg_max(season, (season, matchweek, scored_at, model_version)) AS s,
           arg_max(matchweek, (season, matchweek, scored_at, model_version)) AS w,
           arg_max(scored_at, (season, matchweek, scored_at, model_version)) AS t,
           arg_max(model_version, (season, matchweek, scored_at, model_version)) AS v
    FROM latest GROUP BY league_id
), totals AS (
    SELECT l.league_id, sum(win_probability) AS total FROM latest l JOIN pick p ON p.league_id = l.league_id
      AND l.season = p.s AND l.matchweek = p.w AND l.scored_at = p.t AND l.model_version = p.v GROUP BY l.league_id
), leagues AS (
    SELECT league_id FROM raw_matches UNION SELECT league_id FROM raw_news_articles UNION SELECT league_id FROM title_odds_history
), live AS (
    SELECT * FROM raw_matches
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), uncovered AS (
    SELECT league_id, count(*) AS n FROM live
    WHERE season = 2026 AND status <> 'FINISHED'
      AND NOT EXISTS (SELECT 1 FROM fixture_forecasts f WHERE f.league_id = live.league_id AND f.match_id = live.id)
    GROUP BY league_id
)
SELECT g.league_id, 'probability_total' AS check_name,
       abs(coalesce(t.total, 0.0) - 1.0) <= 0.01 AS passed,
       CAST(CASE WHEN abs(coalesce(t.total, 0.0) - 1.0) <= 0.01 THEN 0 ELSE 1 END AS BIGINT) AS failing_rows
FROM leagues g LEFT JOIN totals t USING (league_id)
UNION ALL
SELECT g.league_id, 'forecast_coverage', coalesce(u.n, 0) = 0, CAST(coalesce(u.n, 0) AS BIGINT)
FROM leagues g LEFT JOIN uncovered u USING (league_id)
