-- Live league table after every matchweek that has a finished match.
WITH names AS (
    SELECT league_id, variant, min(canonical_name) AS canonical_name
    FROM (SELECT league_id, api_name AS variant, canonical_name FROM team_name_lookup
          UNION ALL
          SELECT league_id, news_name AS variant, canonical_name FROM team_name_lookup)
    GROUP BY league_id, variant
), fin AS (
    SELECT * FROM raw_matches WHERE status = 'FINISHED' AND matchday IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), sides AS (
    SELECT f.league_id, f.matchday, coalesce(h.canonical_name, f.home_team_name) AS team_name,
           f.score_home AS gf, f.score_away AS ga
    FROM fin f LEFT JOIN names h ON h.league_id = f.league_id AND h.variant = f.home_team_name
    UNION ALL
    SELECT f.league_id, f.matchday, coalesce(a.canonical_name, f.away_team_name),
           f.score_away, f.score_home
    FROM fin f LEFT JOIN names a ON a.league_id = f.league_id AND a.variant = f.away_team_name
), weeks AS (
    SELECT DISTINCT league_id, matchday AS matchweek FROM sides
), agg AS (
    SELECT w.league_id, w.matchweek, s.team_name,
           count(*) AS played,
           sum(CASE WHEN s.gf > s.ga THEN 3 WHEN s.gf = s.ga THEN 1 ELSE 0 END) AS points,
           sum(coalesce(s.gf, 0)) AS goals_for,
           sum(coalesce(s.ga, 0)) AS goals_against,
           sum(coalesce(s.gf - s.ga, 0)) AS goal_difference
    FROM weeks w JOIN sides s ON s.league_id = w.league_id AND s.matchday <= w.matchweek
    GROUP BY ALL
)
SELECT league_id, matchweek, team_name, played, CAST(points AS BIGINT) AS points,
       CAST(goals_for AS BIGINT) AS goals_for, CAST(goals_against AS BIGINT) AS goals_against,
       CAST(goal_difference AS BIGINT) AS goal_difference,
       CAST(row_number() OVER (PARTITION BY league_id, matchweek
            ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_name) AS INT) AS rank
FROM agg
