-- Mean points per start for driver names with 50+ starts.
WITH agg AS (
    SELECT d.given_name AS first_name, d.family_name AS last_name,
           CAST(sum(CAST(r.points AS DECIMAL(18, 2))) * 100 AS BIGINT) AS cents, count(*) AS races
    FROM race_results r JOIN drivers d ON r.driver_id = d.driver_id
    GROUP BY d.given_name, d.family_name HAVING count(*) >= 50
)
SELECT first_name, last_name, (CAST(sign(cents) * ((2 * abs(cents) * 100 + (100 * races)) // (2 * (100 * races))) AS DOUBLE) / 100) AS avg_points_per_race,
       CAST(races AS BIGINT) AS races
FROM agg
