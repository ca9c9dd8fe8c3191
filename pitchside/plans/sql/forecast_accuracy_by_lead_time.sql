-- Forecast losses by whole weeks before kickoff, beside the last forecast of the same matches.
WITH fin AS (
    SELECT * FROM raw_matches WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
), made AS (
    SELECT f.*, (epoch_us(m.utc_date) - epoch_us(f.predicted_at)) // 604800000000 AS weeks_ahead,
           CASE WHEN score_home > score_away THEN 0 WHEN score_home = score_away THEN 1 ELSE 2 END AS y
    FROM fixture_forecasts f JOIN fin m ON m.league_id = f.league_id AND m.id = f.match_id
    WHERE score_home IS NOT NULL AND score_away IS NOT NULL AND m.utc_date > f.predicted_at
), losses AS (
    SELECT *, -ln(least(greatest(CASE y WHEN 0 THEN p_home WHEN 1 THEN p_draw ELSE p_away END, 1e-15), 1.0)) AS log_loss,
           (p_home - (y = 0)::INT) ^ 2 + (p_draw - (y = 1)::INT) ^ 2 + (p_away - (y = 2)::INT) ^ 2 AS brier,
           ((p_home - (y = 0)::INT) ^ 2 + (p_home + p_draw - (y = 0)::INT - (y = 1)::INT) ^ 2) / 2 AS rps,
           (CASE WHEN p_home >= p_draw AND p_home >= p_away THEN 0 WHEN p_draw >= p_away THEN 1 ELSE 2 END = y)::INT AS correct
    FROM made
), newest AS (
    SELECT * FROM losses
    QUALIFY row_number() OVER (PARTITION BY league_id, match_id, weeks_ahead ORDER BY predicted_at DESC, model_version DESC) = 1
), last AS (
    SELECT league_id, match_id, log_loss AS last_log_loss, rps AS last_rps FROM losses
    QUALIFY row_number() OVER (PARTITION BY league_id, match_id ORDER BY predicted_at DESC, model_version DESC) = 1
)
SELECT league_id, CAST(weeks_ahead AS INT) AS weeks_ahead, count(*) AS n, avg(log_loss) AS log_loss, avg(rps) AS rps, avg(brier) AS brier,
       avg(correct) AS accuracy, avg(last_log_loss) AS last_log_loss, avg(last_rps) AS last_rps
FROM newest JOIN last USING (league_id, match_id)
GROUP BY GROUPING SETS ((league_id, weeks_ahead), (weeks_ahead))
