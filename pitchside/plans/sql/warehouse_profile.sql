-- Landing rows, history coverage per season and articles per league.
WITH names AS (
    SELECT league_id, variant, min(canonical_name) AS canonical_name
    FROM (SELECT league_id, api_name AS variant, canonical_name FROM team_name_lookup
          UNION ALL SELECT league_id, news_name, canonical_name FROM team_name_lookup)
    GROUP BY league_id, variant
), clubs AS (
    SELECT s.league_id, s.season, count(DISTINCT coalesce(n.canonical_name, s.club)) AS v
    FROM (SELECT league_id, season, home_team_name AS club FROM historical_matches
          UNION ALL SELECT league_id, season, away_team_name FROM historical_matches) s
    LEFT JOIN names n ON n.league_id = s.league_id AND n.variant = s.club
    GROUP BY ALL
)
SELECT league_id, 'raw_match_rows' AS metric, CAST(NULL AS BIGINT) AS season, count(*) AS value FROM raw_matches GROUP BY ALL
UNION ALL SELECT league_id, 'live_fixtures', NULL, count(DISTINCT id) FROM raw_matches GROUP BY ALL
UNION ALL SELECT league_id, 'history_matches', season, count(DISTINCT id) FROM historical_matches GROUP BY ALL
UNION ALL SELECT league_id, 'history_clubs', season, v FROM clubs
UNION ALL SELECT league_id, 'history_min_matchday', season, min(matchday) FROM historical_matches GROUP BY ALL HAVING min(matchday) IS NOT NULL
UNION ALL SELECT league_id, 'history_max_matchday', season, max(matchday) FROM historical_matches GROUP BY ALL HAVING max(matchday) IS NOT NULL
UNION ALL SELECT league_id, 'article_rows', NULL, count(*) FROM raw_news_articles GROUP BY ALL
UNION ALL SELECT league_id, 'article_urls', NULL, count(DISTINCT url) FROM raw_news_articles GROUP BY ALL
