-- The lowest matchweek with an unplayed stored forecast, per league, with played flags and scores.
WITH f AS (
    SELECT * FROM fixture_forecasts
    QUALIFY row_number() OVER (PARTITION BY league_id, match_id ORDER BY predicted_at DESC) = 1
), latest AS (
    SELECT * FROM raw_matches
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), j AS (
    SELECT f.*, coalesce(l.status = 'FINISHED', false) AS played, l.score_home, l.score_away
    FROM f LEFT JOIN latest l ON l.league_id = f.league_id AND l.id = f.match_id
), wk AS (
    SELECT league_id, min(matchday) AS week FROM j WHERE NOT played GROUP BY league_id
)
SELECT j.league_id, j.matchday,
       CAST(row_number() OVER (PARTITION BY j.league_id ORDER BY utc_date, match_id) AS INT) AS kickoff_order,
       match_id, utc_date, home_team_name, away_team_name, p_home, p_draw, p_away, played,
       CASE WHEN played THEN score_home END AS home_goals, CASE WHEN played THEN score_away END AS away_goals
FROM j JOIN wk ON wk.league_id = j.league_id AND j.matchday = wk.week
