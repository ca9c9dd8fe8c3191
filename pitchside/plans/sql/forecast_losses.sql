-- Per-match losses of each model version's newest forecast of a finished match.
WITH f AS (
    SELECT * FROM fixture_forecasts
    QUALIFY row_number() OVER (PARTITION BY league_id, match_id, model_version ORDER BY predicted_at DESC) = 1
), fin AS (
    SELECT * FROM raw_matches WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), m AS (
    SELECT league_id, id AS match_id,
           CASE WHEN score_home > score_away THEN 0 WHEN score_home = score_away THEN 1 ELSE 2 END AS y
    FROM fin WHERE score_home IS NOT NULL AND score_away IS NOT NULL
), j AS (
    SELECT f.league_id, f.match_id, f.model_version, CAST(m.y AS INT) AS y, p_home, p_draw, p_away,
           CASE m.y WHEN 0 THEN p_home WHEN 1 THEN p_draw ELSE p_away END AS py
    FROM f JOIN m USING (league_id, match_id)
)
SELECT league_id, match_id, model_version, y, -ln(least(greatest(py, 1e-15), 1.0)) AS log_loss,
       (p_home - (y = 0)::INT) ^ 2 + (p_draw - (y = 1)::INT) ^ 2 + (p_away - (y = 2)::INT) ^ 2 AS brier,
       ((p_home - (y = 0)::INT) ^ 2 + (p_home + p_draw - (y = 0)::INT - (y = 1)::INT) ^ 2) / 2 AS rps,
       CASE WHEN (CASE WHEN p_home >= p_draw AND p_home >= p_away THEN 0 WHEN p_draw >= p_away THEN 1 ELSE 2 END) = y
            THEN 1 ELSE 0 END AS correct
FROM j
