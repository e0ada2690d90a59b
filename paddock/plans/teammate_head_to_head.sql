-- Teammate pairs per series season and how often each finished ahead.
WITH r AS (
    SELECT DISTINCT race_id, series_id, season, constructor_id, driver_id, position
    FROM race_results WHERE driver_id IS NOT NULL AND constructor_id IS NOT NULL
),
per_race AS (
    SELECT a.series_id, a.season, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, a.race_id,
           max(CASE WHEN a.position < b.position THEN 1 ELSE 0 END) AS aa,
           max(CASE WHEN b.position < a.position THEN 1 ELSE 0 END) AS bb
    FROM r a JOIN r b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id
                     AND a.driver_id < b.driver_id
    GROUP BY ALL
)
SELECT series_id, season, constructor_id, driver_a, driver_b, CAST(count(*) AS BIGINT) AS races_together,
       CAST(sum(aa) AS BIGINT) AS a_ahead, CAST(sum(bb) AS BIGINT) AS b_ahead
FROM per_race GROUP BY ALL
