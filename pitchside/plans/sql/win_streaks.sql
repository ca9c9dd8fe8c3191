-- Consecutive wins ending at every match, per club and season.
WITH names AS (
    SELECT league_id, variant, min(canonical_name) AS canonical_name
    FROM (SELECT league_id, api_name AS variant, canonical_name FROM team_name_lookup
          UNION ALL
          SELECT league_id, news_name AS variant, canonical_name FROM team_name_lookup)
    GROUP BY league_id, variant
), hist AS (
    SELECT * FROM historical_matches
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), fin AS (
    SELECT * FROM raw_matches WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), played AS (
    SELECT league_id, id AS match_id, season, matchday, home_team_name AS h, away_team_name AS a,
           score_home AS hg, score_away AS ag FROM hist WHERE score_home IS NOT NULL AND score_away IS NOT NULL
    UNION ALL
    SELECT league_id, id, season, matchday, home_team_name, away_team_name, score_home, score_away
    FROM fin WHERE score_home IS NOT NULL AND score_away IS NOT NULL
), rows AS (
    SELECT p.league_id, p.season, coalesce(n.canonical_name, p.h) AS team, p.match_id, p.matchday,
           CASE WHEN hg > ag THEN 'W' WHEN hg = ag THEN 'D' ELSE 'L' END AS result
    FROM played p LEFT JOIN names n ON n.league_id = p.league_id AND n.variant = p.h
    UNION ALL
    SELECT p.league_id, p.season, coalesce(n.canonical_name, p.a), p.match_id, p.matchday,
           CASE WHEN ag > hg THEN 'W' WHEN ag = hg THEN 'D' ELSE 'L' END
    FROM played p LEFT JOIN names n ON n.league_id = p.league_id AND n.variant = p.a
), numbered AS (
    SELECT *, row_number() OVER w AS rn,
           max(CASE WHEN result <> 'W' THEN rn_inner END) OVER w AS last_miss
    FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season, team ORDER BY matchday NULLS LAST, match_id) AS rn_inner
          FROM rows)
    WINDOW w AS (PARTITION BY league_id, season, team ORDER BY matchday NULLS LAST, match_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT league_id, season, team, match_id, matchday, result, CAST(rn - coalesce(last_miss, 0) AS INT) AS recent_win_streak
FROM numbered
