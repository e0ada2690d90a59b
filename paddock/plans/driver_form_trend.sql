SELECT race_id, series_id, season, round, driver_id,
       count(*) OVER form AS previous_starts,
       avg(points) OVER form AS form
FROM race_results
WINDOW form AS (PARTITION BY series_id, driver_id ORDER BY season, round, race_id
                ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
