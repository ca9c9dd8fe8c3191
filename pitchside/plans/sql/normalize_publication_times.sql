-- Each distinct publication text with its UTC time and recognised format (null for junk).
WITH d AS (SELECT DISTINCT published_at FROM raw_news_articles WHERE published_at IS NOT NULL), p AS (
    SELECT published_at, CASE
        WHEN regexp_full_match(trim(published_at), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
          THEN 'iso'
        WHEN regexp_full_match(trim(published_at), '\d{8}T\d{6}Z') THEN 'compact'
        WHEN regexp_full_match(trim(published_at), '[A-Za-z]{3}, \d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} GMT')
          THEN 'rfc822'
      END AS fmt
    FROM d
), t AS (
    SELECT published_at, fmt, CASE fmt
        WHEN 'iso' THEN CAST(try_cast(trim(published_at) AS TIMESTAMPTZ) AS TIMESTAMPTZ)
        WHEN 'compact' THEN CAST(try_strptime(trim(published_at), '%Y%m%dT%H%M%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC'
        WHEN 'rfc822' THEN CAST(try_strptime(trim(published_at), '%a, %d %b %Y %H:%M:%S GMT') AS TIMESTAMP) AT TIME ZONE 'UTC'
      END AS published_utc
    FROM p
)
SELECT published_at, published_utc, CASE WHEN published_utc IS NOT NULL THEN fmt END AS format FROM t
