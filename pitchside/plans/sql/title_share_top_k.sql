-- Top five title chances of the latest projection plus the rest of the field.
WITH runs AS (
    SELECT league_id, arg_max(scored_at, (scored_at, model_version)) AS s_at,
           arg_max(model_version, (scored_at, model_version)) AS s_v
    FROM title_odds_history GROUP BY league_id
), proj AS (
    SELECT h.* FROM title_odds_history h JOIN runs r ON r.league_id = h.league_id
    WHERE h.scored_at = r.s_at AND h.model_version = r.s_v
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY league_id ORDER BY win_probability DESC, team_name) AS INT) AS pos
    FROM proj
)
SELECT league_id, pos AS position, team_name AS label, win_probability AS share FROM ranked WHERE pos <= 5
UNION ALL
SELECT league_id, 6, 'Rest of the field', sum(win_probability) FROM ranked WHERE pos > 5 GROUP BY league_id
