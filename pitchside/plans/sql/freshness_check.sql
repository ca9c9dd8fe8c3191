-- Age of the newest load per league and source against the newest load overall.
WITH s AS (
    SELECT league_id, 'matches' AS source, max(ingested_at) AS newest_ingest FROM raw_matches GROUP BY ALL
    UNION ALL
    SELECT league_id, 'news', max(ingested_at) FROM raw_news_articles GROUP BY ALL
), a AS (
    SELECT *, (epoch_us(max(newest_ingest) OVER ()) - epoch_us(newest_ingest)) / 3600000000.0 AS age_hours FROM s
)
SELECT league_id, source, newest_ingest, age_hours,
       CASE WHEN age_hours > CASE source WHEN 'matches' THEN 720 ELSE 336 END THEN 'error'
            WHEN age_hours > CASE source WHEN 'matches' THEN 192 ELSE 48 END THEN 'warn' ELSE 'ok' END AS state
FROM a
