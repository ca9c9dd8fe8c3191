-- Table of every league season from played matches.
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
    SELECT h.league_id, h.id AS match_id, h.season, h.matchday, h.utc_date,
           coalesce(nh.canonical_name, h.home_team_name) AS home_team,
           coalesce(na.canonical_name, h.away_team_name) AS away_team,
           CAST(h.score_home AS INT) AS home_goals, CAST(h.score_away AS INT) AS away_goals, 'history' AS source
    FROM hist h
    LEFT JOIN names nh ON nh.league_id = h.league_id AND nh.variant = h.home_team_name
    LEFT JOIN names na ON na.league_id = h.league_id AND na.variant = h.away_team_name
    WHERE h.score_home IS NOT NULL AND h.score_away IS NOT NULL
    UNION ALL
    SELECT f.league_id, f.id, f.season, f.matchday, f.utc_date,
           coalesce(nh.canonical_name, f.home_team_name), coalesce(na.canonical_name, f.away_team_name),
           CAST(f.score_home AS INT), CAST(f.score_away AS INT), 'live'
    FROM fin f
    LEFT JOIN names nh ON nh.league_id = f.league_id AND nh.variant = f.home_team_name
    LEFT JOIN names na ON na.league_id = f.league_id AND na.variant = f.away_team_name
    WHERE f.score_home IS NOT NULL AND f.score_away IS NOT NULL
), team_rows AS (
    SELECT league_id, season, match_id, matchday, home_team AS team, away_team AS opponent, true AS is_home,
           home_goals AS goals_for, away_goals AS goals_against,
           CASE WHEN home_goals > away_goals THEN 0 WHEN home_goals = away_goals THEN 1 ELSE 2 END AS y
    FROM played
    UNION ALL
    SELECT league_id, season, match_id, matchday, away_team, home_team, false, away_goals, home_goals,
           CASE WHEN home_goals > away_goals THEN 0 WHEN home_goals = away_goals THEN 1 ELSE 2 END
    FROM played
), rows AS (
    SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END AS result,
           CAST(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS INT) AS points
    FROM team_rows
), agg AS (
    SELECT league_id, season, team, count(*) AS played, CAST(sum(points) AS BIGINT) AS points,
           CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_for - goals_against) AS BIGINT) AS goal_difference
    FROM rows GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY league_id, season ORDER BY points DESC, goal_difference DESC, team) AS INT) AS rank,
       row_number() OVER (PARTITION BY league_id, season ORDER BY points DESC, goal_difference DESC, team) = 1 AS is_champion
FROM agg
