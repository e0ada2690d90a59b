-- Each race's entrants and winner (smallest id among position-1 rows, NULL if none).
SELECT race_id, min(series_id) AS series_id, min(season) AS season, min(round) AS round,
       CAST(count(*) AS BIGINT) AS entrants, min(CASE WHEN position = 1 THEN driver_id END) AS winner_driver_id
FROM race_results GROUP BY race_id
