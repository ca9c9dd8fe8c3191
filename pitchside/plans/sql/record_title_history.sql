-- Each history slice keeps only the rows of its newest run.
SELECT league_id, season, matchweek, model_version, team_name, win_probability, avg_final_points, avg_final_rank,
       simulations_won, total_simulations, top4_probability, relegation_probability, points_p10, points_p90, scored_at
FROM title_odds_history
QUALIFY scored_at = max(scored_at) OVER (PARTITION BY league_id, season, matchweek, model_version)
