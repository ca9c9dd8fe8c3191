-- Newest forecast per live fixture.
SELECT match_id, league_id, season, matchday, utc_date, home_team_name, away_team_name, p_home, p_draw, p_away,
       model_version, predicted_at
FROM fixture_forecasts
QUALIFY row_number() OVER (PARTITION BY league_id, match_id ORDER BY predicted_at DESC) = 1
