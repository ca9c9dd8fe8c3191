-- First-seen bronze row per url among in-season rows with a non-empty url.
WITH p AS (
    SELECT *, CASE
        WHEN regexp_full_match(trim(published_at), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
          THEN CAST(try_cast(trim(published_at) AS TIMESTAMPTZ) AS TIMESTAMPTZ)
        WHEN regexp_full_match(trim(published_at), '\d{8}T\d{6}Z')
          THEN CAST(try_strptime(trim(published_at), '%Y%m%dT%H%M%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC'
        WHEN regexp_full_match(trim(published_at), '[A-Za-z]{3}, \d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} GMT')
          THEN CAST(try_strptime(trim(published_at), '%a, %d %b %Y %H:%M:%S GMT') AS TIMESTAMP) AT TIME ZONE 'UTC'
      END AS ts
    FROM raw_news_articles
)
SELECT url, league_id, title, description, content, source_name, source_id, author, published_at, url_to_image,
       team_query, url_hash, ingested_at
FROM p
WHERE url IS NOT NULL AND url <> '' AND ts IS NOT NULL AND CAST(timezone('UTC', ts) AS DATE) >= DATE '2026-08-01'
QUALIFY row_number() OVER (PARTITION BY league_id, url ORDER BY ingested_at, team_query, url_hash IS NOT NULL) = 1
