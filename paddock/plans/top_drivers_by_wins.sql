-- Ten driver names with the most wins.
SELECT d.given_name AS first_name, d.family_name AS last_name, CAST(count(*) AS BIGINT) AS wins
FROM race_results r JOIN drivers d ON r.driver_id = d.driver_id
WHERE r.position = 1
GROUP BY d.given_name, d.family_name
ORDER BY wins DESC, first_name ASC NULLS LAST, last_name ASC NULLS LAST
LIMIT 10
