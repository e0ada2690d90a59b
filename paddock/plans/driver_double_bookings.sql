-- Drivers with results at several circuits on one day.
SELECT driver_id, race_date, count(DISTINCT circuit_id) AS circuits, list_sort(list(DISTINCT race_id)) AS race_ids
FROM race_results JOIN races USING (race_id) WHERE race_date IS NOT NULL
GROUP BY driver_id, race_date HAVING count(DISTINCT circuit_id) >= 2
