-- The sixteen data tests with failure counts.
SELECT *, failures = 0 AS passed FROM (
SELECT 'stg_drivers' AS model, 'driver_id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE driver_id IS NULL) AS BIGINT) AS failures FROM drivers
UNION ALL
SELECT 'stg_drivers', 'driver_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_constructors' AS model, 'constructor_id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE constructor_id IS NULL) AS BIGINT) AS failures FROM constructors
UNION ALL
SELECT 'stg_constructors', 'constructor_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT constructor_id FROM constructors WHERE constructor_id IS NOT NULL GROUP BY constructor_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_races' AS model, 'race_id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE race_id IS NULL) AS BIGINT) AS failures FROM races
UNION ALL
SELECT 'stg_races', 'race_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT race_id FROM races WHERE race_id IS NOT NULL GROUP BY race_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_races' AS model, 'season' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE season IS NULL) AS BIGINT) AS failures FROM races
UNION ALL
SELECT 'stg_results' AS model, 'race_id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE race_id IS NULL) AS BIGINT) AS failures FROM race_results
UNION ALL
SELECT 'stg_results' AS model, 'driver_id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE driver_id IS NULL) AS BIGINT) AS failures FROM race_results
UNION ALL
SELECT 'stg_results' AS model, 'constructor_id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE constructor_id IS NULL) AS BIGINT) AS failures FROM race_results
UNION ALL
SELECT 'fact_results' AS model, 'race_id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE race_id IS NULL) AS BIGINT) AS failures FROM race_results
UNION ALL
SELECT 'fact_results' AS model, 'driver_id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE driver_id IS NULL) AS BIGINT) AS failures FROM race_results
UNION ALL
SELECT 'fact_results' AS model, 'constructor_id' AS column_name, 'not_null' AS test, CAST(count(*) FILTER (WHERE constructor_id IS NULL) AS BIGINT) AS failures FROM race_results
UNION ALL
SELECT 'fact_results', 'driver_id', 'relationships', CAST(count(*) AS BIGINT) FROM race_results r WHERE r.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers p WHERE p.driver_id = r.driver_id)
UNION ALL
SELECT 'fact_results', 'constructor_id', 'relationships', CAST(count(*) AS BIGINT) FROM race_results r WHERE r.constructor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM constructors p WHERE p.constructor_id = r.constructor_id)
UNION ALL
SELECT 'fact_results', 'race_id', 'relationships', CAST(count(*) AS BIGINT) FROM race_results r WHERE r.race_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM races p WHERE p.race_id = r.race_id)
)
