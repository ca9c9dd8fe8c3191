-- Matchweek dimension from the newest landing of every fixture.
WITH latest AS (
    SELECT * FROM raw_matches
    QUALIFY row_number() OVER (PARTITION BY league_id, id ORDER BY ingested_at DESC) = 1
)
SELECT league_id, matchday AS matchweek_key, matchday AS matchweek_number, min(utc_date) AS start_date,
       max(utc_date) AS end_date, count(*) AS total_matches, count_if(status = 'FINISHED') AS matches_played,
       count_if(status = 'FINISHED') = count(*) AS is_complete
FROM latest WHERE matchday IS NOT NULL GROUP BY league_id, matchday
