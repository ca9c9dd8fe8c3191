-- Equal-weight blend of each match's newest forecast per version, renormalised.
WITH f AS (
    SELECT * FROM fixture_forecasts
    QUALIFY row_number() OVER (PARTITION BY league_id, match_id, model_version ORDER BY predicted_at DESC) = 1
), s AS (
    SELECT league_id, match_id, sum(0.5 * p_home) AS h, sum(0.5 * p_draw) AS d, sum(0.5 * p_away) AS a,
           CAST(count(*) AS INT) AS components
    FROM f GROUP BY ALL
)
SELECT league_id, match_id, h / (h + d + a) AS p_home, d / (h + d + a) AS p_draw, a / (h + d + a) AS p_away, components
FROM s
