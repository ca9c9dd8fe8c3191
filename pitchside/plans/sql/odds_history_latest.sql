-- History of each league's most recently scored model version, newest run per slice.
WITH latest AS (
    SELECT * FROM title_odds_history
    QUALIFY scored_at = max(scored_at) OVER (PARTITION BY league_id, season, matchweek, model_version)
), pick AS (
    SELECT league_id, arg_max(model_version, (scored_at, model_version)) AS v FROM title_odds_history GROUP BY league_id
)
SELECT l.league_id, season, matchweek, model_version, team_name, win_probability, top4_probability, scored_at
FROM latest l JOIN pick p ON p.league_id = l.league_id AND l.model_version = p.v
