-- Winning-margin pool per league, the default pool where a league has no decisive finished match.
WITH fin AS (
    SELECT * FROM raw_matches WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), counts AS (
    SELECT league_id, CAST(abs(score_home - score_away) AS INT) AS margin, count(*) AS matches, false AS is_default
    FROM fin WHERE score_home IS NOT NULL AND score_away IS NOT NULL AND score_home <> score_away GROUP BY ALL
), missing AS (
    SELECT DISTINCT league_id FROM raw_matches WHERE league_id NOT IN (SELECT league_id FROM counts)
), pool AS (
    SELECT * FROM counts
    UNION ALL
    SELECT league_id, m.margin, m.matches, true FROM missing,
           (VALUES (1, 3), (2, 2), (3, 1)) m(margin, matches)
)
SELECT league_id, margin, CAST(matches AS BIGINT) AS matches, matches / sum(matches) OVER (PARTITION BY league_id) AS share,
       sum(matches) OVER (PARTITION BY league_id ORDER BY margin) / sum(matches) OVER (PARTITION BY league_id) AS cumulative_share,
       is_default
FROM pool
