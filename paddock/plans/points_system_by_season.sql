-- Points scale per series season and position: results, most common points (ties to the
-- larger value) and the number of distinct points values.
WITH per_value AS (
    SELECT series_id, season, position, points, count(*) AS n
    FROM race_results WHERE position IS NOT NULL GROUP BY ALL
)
SELECT series_id, season, CAST(position AS INTEGER) AS position, CAST(sum(n) AS BIGINT) AS results,
       arg_max(points, (n, points)) AS typical_points,
       CAST(count(points) AS BIGINT) AS distinct_values
FROM per_value GROUP BY series_id, season, position
