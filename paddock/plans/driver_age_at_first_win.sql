-- Age in days at each driver's first dated win.
WITH wins AS (
    SELECT r.driver_id, r.race_id, x.race_date
    FROM race_results r JOIN races x ON r.race_id = x.race_id
    WHERE r.position = 1 AND x.race_date IS NOT NULL
),
first AS (
    SELECT driver_id, race_id, race_date FROM (
        SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY race_date, race_id) rn FROM wins)
    WHERE rn = 1
)
SELECT f.driver_id, f.race_id AS first_win_race_id, f.race_date AS first_win_date, d.dob,
       CAST(f.race_date - d.dob AS INTEGER) AS age_days
FROM first f JOIN drivers d ON f.driver_id = d.driver_id
WHERE d.dob IS NOT NULL
