-- Checks on the newest live match rows of each league.
WITH latest AS (
    SELECT * FROM raw_matches
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), names AS (
    SELECT league_id, api_name AS name FROM team_name_lookup
    UNION SELECT league_id, news_name FROM team_name_lookup
), flagged AS (
    SELECT l.*, nh.name IS NULL AS home_unknown, na.name IS NULL AS away_unknown
    FROM latest l
    LEFT JOIN names nh ON nh.league_id = l.league_id AND nh.name = l.home_team_name
    LEFT JOIN names na ON na.league_id = l.league_id AND na.name = l.away_team_name
), clubs AS (
    SELECT league_id, count(DISTINCT club) AS n FROM (
        SELECT league_id, home_team_name AS club FROM latest UNION ALL SELECT league_id, away_team_name FROM latest)
    WHERE club IS NOT NULL GROUP BY league_id
), sizes AS (
    SELECT m.league_id, count_if(m.c <> c.n / 2) AS bad FROM (
        SELECT league_id, matchday, count(*) AS c FROM latest WHERE matchday IS NOT NULL GROUP BY ALL) m
    JOIN clubs c USING (league_id) GROUP BY m.league_id
), agg AS (
    SELECT league_id,
           count_if(home_team_name IS NULL OR away_team_name IS NULL OR matchday IS NULL OR utc_date IS NULL
                    OR status IS NULL) AS not_null,
           count_if(status NOT IN ('SCHEDULED', 'TIMED', 'LIVE', 'IN_PLAY', 'PAUSED', 'FINISHED', 'POSTPONED',
                                   'SUSPENDED', 'CANCELLED', 'AWARDED')) AS status_in_set,
           count_if((home_team_name IS NOT NULL AND home_unknown) OR (away_team_name IS NOT NULL AND away_unknown)) AS roster,
           count_if(matchday < 1 OR matchday > 38) AS matchday_range,
           count_if(score_home < 0 OR score_away < 0 OR score_home_ht < 0 OR score_away_ht < 0) AS score_range,
           CASE WHEN count(*) < 10 OR count(*) > 400 THEN 1 ELSE 0 END AS row_count
    FROM flagged GROUP BY league_id
), wide AS (
    SELECT a.*, coalesce(s.bad, 0) AS matchday_size FROM agg a LEFT JOIN sizes s USING (league_id)
)
SELECT league_id, check_name, failing_rows = 0 AS passed, CAST(failing_rows AS BIGINT) AS failing_rows
FROM wide UNPIVOT (failing_rows FOR check_name IN (not_null, status_in_set, roster, matchday_range, score_range,
                                                   row_count, matchday_size))
