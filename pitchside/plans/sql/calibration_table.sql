-- Reliability per model version, outcome and bin (8 bins, literal edges), with calibration error.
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
    SELECT f.*, m.y, CASE m.y WHEN 0 THEN p_home WHEN 1 THEN p_draw ELSE p_away END AS py
    FROM f JOIN m USING (league_id, match_id)
), losses AS (
    SELECT league_id, match_id, model_version, y, p_home, p_draw, p_away,
           -ln(least(greatest(py, 1e-15), 1.0)) AS log_loss,
           (p_home - (y = 0)::INT) ^ 2 + (p_draw - (y = 1)::INT) ^ 2 + (p_away - (y = 2)::INT) ^ 2 AS brier,
           ((p_home - (y = 0)::INT) ^ 2 + (p_home + p_draw - (y = 0)::INT - (y = 1)::INT) ^ 2) / 2 AS rps,
           CASE WHEN (CASE WHEN p_home >= p_draw AND p_home >= p_away THEN 0 WHEN p_draw >= p_away THEN 1 ELSE 2 END) = y
                THEN 1 ELSE 0 END AS correct
    FROM j
), stacked AS (
    SELECT model_version, y, 'home' AS outcome, 0 AS k, p_home AS p FROM losses
    UNION ALL SELECT model_version, y, 'draw', 1, p_draw FROM losses
    UNION ALL SELECT model_version, y, 'away', 2, p_away FROM losses
), binned AS (
    SELECT *, CAST(least((SELECT count(*) FROM range(9) e(i) WHERE i / 8.0 <= p) - 1, 7) AS INT) AS bin FROM stacked
), t AS (
    SELECT model_version, outcome, bin, count(*) AS n, avg(p) AS mean_pred,
           avg(CASE WHEN y = k THEN 1.0 ELSE 0.0 END) AS observed_rate
    FROM binned GROUP BY ALL
)
SELECT model_version, outcome, bin, bin / 8.0 AS lower, (bin + 1) / 8.0 AS upper, n, mean_pred, observed_rate,
       sum(n * abs(mean_pred - observed_rate)) OVER (PARTITION BY model_version) / sum(n) OVER (PARTITION BY model_version)
         AS calibration_error
FROM t
