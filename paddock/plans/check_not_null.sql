-- Rows whose declared key columns are NULL.
SELECT 'drivers' AS table_name, 'driver_id' AS column_name, CAST(driver_id AS VARCHAR) AS row_key
FROM drivers WHERE driver_id IS NULL
UNION ALL SELECT 'constructors', 'constructor_id', constructor_id FROM constructors WHERE constructor_id IS NULL
UNION ALL SELECT 'races', 'race_id', race_id FROM races WHERE race_id IS NULL
UNION ALL SELECT 'races', 'season', race_id FROM races WHERE season IS NULL
UNION ALL SELECT 'race_results', 'race_id', race_id FROM race_results WHERE race_id IS NULL
UNION ALL SELECT 'race_results', 'driver_id', race_id FROM race_results WHERE driver_id IS NULL
UNION ALL SELECT 'race_results', 'constructor_id', race_id FROM race_results WHERE constructor_id IS NULL
