-- Champions under the modern 25-18-15-12-10-8-6-4-2-1 scale beside the actual champions.
WITH per AS (
    SELECT series_id, season, driver_id, sum(CAST(points AS DECIMAL(18, 2))) AS actual,
           sum(CASE WHEN position BETWEEN 1 AND 10
                    THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] ELSE 0 END) AS rescored
    FROM race_results WHERE driver_id IS NOT NULL GROUP BY ALL
),
a AS (
    SELECT series_id, season, driver_id FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, season ORDER BY actual DESC NULLS LAST, driver_id) rn
        FROM per) WHERE rn = 1
),
b AS (
    SELECT series_id, season, driver_id, rescored FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, season ORDER BY rescored DESC NULLS LAST, driver_id) rn
        FROM per) WHERE rn = 1
)
SELECT a.series_id, a.season, a.driver_id AS actual_driver_id, b.driver_id AS rescored_driver_id,
       CAST(b.rescored AS DOUBLE) AS rescored_points, a.driver_id IS DISTINCT FROM b.driver_id AS changed
FROM a JOIN b USING (series_id, season)
