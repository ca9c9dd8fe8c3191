-- Finished live matches: newest FINISHED landing per match, canonical names,
-- results, points and goal difference per side.
WITH names AS (
    SELECT league_id, variant, min(canonical_name) AS canonical_name
    FROM (SELECT league_id, api_name AS variant, canonical_name FROM team_name_lookup
          UNION ALL
          SELECT league_id, news_name AS variant, canonical_name FROM team_name_lookup)
    GROUP BY league_id, variant
), fin AS (
    SELECT * FROM raw_matches WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), m AS (
    SELECT f.*, coalesce(h.canonical_name, f.home_team_name) AS home_team,
           coalesce(a.canonical_name, f.away_team_name) AS away_team,
           CAST(score_home AS INT) AS hg, CAST(score_away AS INT) AS ag
    FROM fin f
    LEFT JOIN names h ON h.league_id = f.league_id AND h.variant = f.home_team_name
    LEFT JOIN names a ON a.league_id = f.league_id AND a.variant = f.away_team_name
)
SELECT league_id, id, matchday, status, utc_date AS match_date, home_team, away_team,
       home_team_id, away_team_id, hg AS home_goals, ag AS away_goals,
       CAST(score_home_ht AS INT) AS home_goals_ht, CAST(score_away_ht AS INT) AS away_goals_ht,
       score_winner, season,
       CASE WHEN hg > ag THEN 'W' WHEN hg = ag THEN 'D' ELSE 'L' END AS home_result,
       CASE WHEN ag > hg THEN 'W' WHEN ag = hg THEN 'D' ELSE 'L' END AS away_result,
       CASE WHEN hg > ag THEN 3 WHEN hg = ag THEN 1 ELSE 0 END AS home_points,
       CASE WHEN ag > hg THEN 3 WHEN ag = hg THEN 1 ELSE 0 END AS away_points,
       hg - ag AS home_gd, ag - hg AS away_gd
FROM m
