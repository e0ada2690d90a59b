-- Name pairs held by two or more driver ids.
SELECT given_name, family_name, CAST(count(DISTINCT driver_id) AS BIGINT) AS driver_count,
       list(DISTINCT driver_id ORDER BY driver_id) AS driver_ids
FROM drivers
WHERE given_name IS NOT NULL AND family_name IS NOT NULL AND driver_id IS NOT NULL
GROUP BY given_name, family_name HAVING count(DISTINCT driver_id) >= 2
