-- Every known spelling of each club (API, news, canonical), least canonical name wins.
SELECT league_id, variant, min(canonical_name) AS canonical_name
FROM (SELECT league_id, api_name AS variant, canonical_name FROM team_name_lookup
      UNION ALL SELECT league_id, news_name, canonical_name FROM team_name_lookup
      UNION ALL SELECT league_id, canonical_name, canonical_name FROM team_name_lookup)
GROUP BY league_id, variant
