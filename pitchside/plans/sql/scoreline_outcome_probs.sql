-- Outcome probabilities of remaining fixtures from each club's mean goals on a 0..10 Poisson grid.
WITH names AS (
    SELECT league_id, variant, min(canonical_name) AS canonical_name
    FROM (SELECT league_id, api_name AS variant, canonical_name FROM team_name_lookup
          UNION ALL SELECT league_id, news_name, canonical_name FROM team_name_lookup)
    GROUP BY league_id, variant
), hist AS (
    SELECT * FROM historical_matches
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), fin AS (
    SELECT * FROM raw_matches WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), played AS (
    SELECT league_id, home_team_name AS h, away_team_name AS a, score_home AS hg, score_away AS ag
    FROM hist WHERE score_home IS NOT NULL AND score_away IS NOT NULL
    UNION ALL
    SELECT league_id, home_team_name, away_team_name, score_home, score_away
    FROM fin WHERE score_home IS NOT NULL AND score_away IS NOT NULL
), goals AS (
    SELECT p.league_id, coalesce(n.canonical_name, p.h) AS team, p.hg AS g
    FROM played p LEFT JOIN names n ON n.league_id = p.league_id AND n.variant = p.h
    UNION ALL
    SELECT p.league_id, coalesce(n.canonical_name, p.a), p.ag
    FROM played p LEFT JOIN names n ON n.league_id = p.league_id AND n.variant = p.a
), means AS (
    SELECT league_id, team, avg(g) AS lam FROM goals GROUP BY ALL
), latest AS (
    SELECT * FROM raw_matches
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), fx AS (
    SELECT f.league_id, f.id AS match_id, coalesce(mh.lam, 1.0) AS lambda_home, coalesce(ma.lam, 1.0) AS lambda_away
    FROM latest f
    LEFT JOIN names nh ON nh.league_id = f.league_id AND nh.variant = f.home_team_name
    LEFT JOIN names na ON na.league_id = f.league_id AND na.variant = f.away_team_name
    LEFT JOIN means mh ON mh.league_id = f.league_id AND mh.team = coalesce(nh.canonical_name, f.home_team_name)
    LEFT JOIN means ma ON ma.league_id = f.league_id AND ma.team = coalesce(na.canonical_name, f.away_team_name)
    WHERE f.season = 2026 AND f.status <> 'FINISHED'
), grid AS (
    SELECT fx.*, i, j,
           exp(-lambda_home) * pow(lambda_home, i) / CAST(factorial(CAST(i AS INTEGER)) AS DOUBLE) * exp(-lambda_away) * pow(lambda_away, j) / CAST(factorial(CAST(j AS INTEGER)) AS DOUBLE) AS p
    FROM fx, range(11) a(i), range(11) b(j)
)
SELECT league_id, match_id, lambda_home, lambda_away,
       sum(p) FILTER (WHERE i > j) / sum(p) AS p_home, sum(p) FILTER (WHERE i = j) / sum(p) AS p_draw,
       sum(p) FILTER (WHERE i < j) / sum(p) AS p_away
FROM grid GROUP BY league_id, match_id, lambda_home, lambda_away
