-- Every live fixture with a matchday and kickoff, newest landing, canonical names.
WITH names AS (
    SELECT league_id, variant, min(canonical_name) AS canonical_name
    FROM (SELECT league_id, api_name AS variant, canonical_name FROM team_name_lookup
          UNION ALL
          SELECT league_id, news_name AS variant, canonical_name FROM team_name_lookup)
    GROUP BY league_id, variant
), fx AS (
    SELECT * FROM raw_matches WHERE matchday IS NOT NULL AND utc_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
)
SELECT f.league_id, f.id, f.matchday, f.status, f.utc_date AS match_date,
       coalesce(h.canonical_name, f.home_team_name) AS home_team,
       coalesce(a.canonical_name, f.away_team_name) AS away_team, f.season
FROM fx f
LEFT JOIN names h ON h.league_id = f.league_id AND h.variant = f.home_team_name
LEFT JOIN names a ON a.league_id = f.league_id AND a.variant = f.away_team_name
