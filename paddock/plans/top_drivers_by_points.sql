-- Ten career points leaders grouped by stored name.
SELECT d.given_name AS first_name, d.family_name AS last_name,
       CAST(sum(CAST(r.points AS DECIMAL(18, 2))) AS DOUBLE) AS total_points
FROM race_results r JOIN drivers d ON r.driver_id = d.driver_id
GROUP BY d.given_name, d.family_name
ORDER BY sum(CAST(r.points AS DECIMAL(18, 2))) DESC NULLS LAST, first_name ASC NULLS LAST,
         last_name ASC NULLS LAST
LIMIT 10
