-- Races held with results per circuit and the driver who won there most.
WITH held AS (
    SELECT DISTINCT x.race_id, x.circuit_id, x.circuit_name
    FROM races x WHERE x.race_id IN (SELECT race_id FROM race_results)
),
per AS (SELECT circuit_id, count(DISTINCT race_id) AS races FROM held GROUP BY circuit_id),
names AS (
    SELECT circuit_id, circuit_name FROM (
        SELECT circuit_id, circuit_name, row_number() OVER (PARTITION BY circuit_id ORDER BY n DESC, circuit_name) rn
        FROM (SELECT circuit_id, circuit_name, count(DISTINCT race_id) AS n FROM held
              WHERE circuit_name IS NOT NULL GROUP BY ALL)) WHERE rn = 1
),
wins AS (
    SELECT x.circuit_id, r.driver_id, count(*) AS wins
    FROM race_results r JOIN races x ON r.race_id = x.race_id
    WHERE r.position = 1 AND r.driver_id IS NOT NULL GROUP BY ALL
),
top AS (
    SELECT circuit_id, driver_id, wins FROM (
        SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY wins DESC, driver_id) rn FROM wins)
    WHERE rn = 1
)
SELECT p.circuit_id, n.circuit_name, CAST(p.races AS BIGINT) AS races, t.driver_id AS top_driver_id,
       CAST(coalesce(t.wins, 0) AS BIGINT) AS top_wins
FROM per p LEFT JOIN names n USING (circuit_id) LEFT JOIN top t USING (circuit_id)
