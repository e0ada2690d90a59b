-- Repeated non-NULL key values.
SELECT 'drivers' AS table_name, 'driver_id' AS column_name, driver_id AS value, CAST(count(*) AS BIGINT) AS n_records
FROM drivers WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1
UNION ALL
SELECT 'constructors', 'constructor_id', constructor_id, CAST(count(*) AS BIGINT)
FROM constructors WHERE constructor_id IS NOT NULL GROUP BY constructor_id HAVING count(*) > 1
UNION ALL
SELECT 'races', 'race_id', race_id, CAST(count(*) AS BIGINT)
FROM races WHERE race_id IS NOT NULL GROUP BY race_id HAVING count(*) > 1
