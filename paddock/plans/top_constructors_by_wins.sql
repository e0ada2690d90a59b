-- Ten constructor names with the most first places.
SELECT c.name AS constructor_name, CAST(count(*) AS BIGINT) AS wins
FROM race_results r JOIN constructors c ON r.constructor_id = c.constructor_id
WHERE r.position = 1
GROUP BY c.name
ORDER BY wins DESC, constructor_name ASC NULLS LAST
LIMIT 10
