-- Result rows whose driver, constructor or race key has no dimension row.
SELECT 'driver_id' AS column_name, race_id, driver_id, driver_id AS value
FROM race_results r WHERE driver_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driver_id = r.driver_id)
UNION ALL
SELECT 'constructor_id', race_id, driver_id, constructor_id
FROM race_results r WHERE constructor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM constructors c WHERE c.constructor_id = r.constructor_id)
UNION ALL
SELECT 'race_id', race_id, driver_id, race_id
FROM race_results r WHERE race_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM races x WHERE x.race_id = r.race_id)
