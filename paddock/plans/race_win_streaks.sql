-- Runs of 2+ consecutive race wins by one driver within a series, across seasons.
WITH races AS (
    SELECT series_id, race_id, min(season) AS season, min(round) AS round FROM race_results GROUP BY ALL
),
seq AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY season, round, race_id) AS n FROM races
),
wins AS (
    SELECT DISTINCT series_id, race_id, driver_id FROM race_results WHERE position = 1 AND driver_id IS NOT NULL
),
isl AS (
    SELECT w.series_id, w.driver_id, w.race_id, s.season, s.n,
           s.n - row_number() OVER (PARTITION BY w.series_id, w.driver_id ORDER BY s.n) AS g
    FROM wins w JOIN seq s USING (series_id, race_id)
)
SELECT series_id, driver_id, arg_min(race_id, n) AS start_race_id, arg_max(race_id, n) AS end_race_id,
       CAST(arg_min(season, n) AS INTEGER) AS start_season, CAST(arg_max(season, n) AS INTEGER) AS end_season,
       CAST(count(*) AS BIGINT) AS wins
FROM isl GROUP BY series_id, driver_id, g HAVING count(*) >= 2
