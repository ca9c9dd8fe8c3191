-- Ordered odds of each league's latest projection with total, favourite's lead and near-certain top four.
WITH runs AS (
    SELECT league_id, arg_max(scored_at, (scored_at, model_version)) AS s_at,
           arg_max(model_version, (scored_at, model_version)) AS s_v
    FROM title_odds_history GROUP BY league_id
), proj AS (
    SELECT h.* FROM title_odds_history h JOIN runs r ON r.league_id = h.league_id
    WHERE h.scored_at = r.s_at AND h.model_version = r.s_v
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY league_id ORDER BY win_probability DESC, team_name) AS INT) AS rank
    FROM proj
)
SELECT league_id, rank, team_name, win_probability, top4_probability,
       sum(win_probability) OVER (PARTITION BY league_id) AS total_probability,
       max(CASE WHEN rank = 1 THEN win_probability END) OVER (PARTITION BY league_id)
         - max(CASE WHEN rank = 2 THEN win_probability END) OVER (PARTITION BY league_id) AS favourite_lead,
       count(*) FILTER (WHERE top4_probability > 0.9) OVER (PARTITION BY league_id) AS near_certain_top4
FROM ranked
