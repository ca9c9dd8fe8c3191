-- One row per canonical club of the live fixtures with its newest metadata and a key by name.
WITH names AS (
    SELECT league_id, variant, min(canonical_name) AS canonical_name
    FROM (SELECT league_id, api_name AS variant, canonical_name FROM team_name_lookup
          UNION ALL
          SELECT league_id, news_name AS variant, canonical_name FROM team_name_lookup)
    GROUP BY league_id, variant
), sides AS (
    SELECT league_id, home_team_name AS name, home_team_id AS team_id, home_team_short AS short_name,
           home_team_tla AS tla, home_team_crest AS crest_url, ingested_at FROM raw_matches
    UNION ALL
    SELECT league_id, away_team_name, away_team_id, away_team_short, away_team_tla, away_team_crest, ingested_at
    FROM raw_matches
), canon AS (
    SELECT s.*, coalesce(n.canonical_name, s.name) AS team_name
    FROM sides s LEFT JOIN names n ON n.league_id = s.league_id AND n.variant = s.name
), newest AS (
    SELECT * FROM canon
    QUALIFY row_number() OVER (PARTITION BY league_id, team_name
                               ORDER BY ingested_at DESC, short_name DESC, crest_url DESC, team_id DESC) = 1
)
SELECT league_id, CAST(row_number() OVER (PARTITION BY league_id ORDER BY team_name) AS INT) AS team_key,
       team_id, team_name, short_name, tla, crest_url
FROM newest
