-- Live season rows in history and other seasons among live landings, per league.
WITH h AS (SELECT league_id, count_if(season = 2026) AS n FROM historical_matches GROUP BY league_id),
     l AS (SELECT league_id, count_if(season <> 2026) AS n FROM raw_matches GROUP BY league_id),
     lg AS (SELECT league_id FROM h UNION SELECT league_id FROM l)
SELECT lg.league_id, c.check_name, c.n = 0 AS passed, CAST(c.n AS BIGINT) AS failing_rows
FROM lg, LATERAL (SELECT 'live_season_in_history' AS check_name, coalesce((SELECT n FROM h WHERE h.league_id = lg.league_id), 0) AS n
                  UNION ALL
                  SELECT 'other_season_in_live', coalesce((SELECT n FROM l WHERE l.league_id = lg.league_id), 0)) c
