WITH d AS (
    SELECT translate(driver_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS f,
           min(driver_id) AS k FROM drivers GROUP BY f HAVING count(DISTINCT driver_id) = 1
), c AS (
    SELECT translate(constructor_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS f,
           min(constructor_id) AS k FROM constructors GROUP BY f HAVING count(DISTINCT constructor_id) = 1
), m AS (
    SELECT r.*, r.driver_id IN (SELECT driver_id FROM drivers) AS d_exact, d.k AS dk,
           r.constructor_id IN (SELECT constructor_id FROM constructors) AS c_exact, c.k AS ck
    FROM race_results r
    LEFT JOIN d ON d.f = translate(r.driver_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    LEFT JOIN c ON c.f = translate(r.constructor_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
SELECT race_id, series_id, season, round,
       CASE WHEN d_exact THEN driver_id ELSE coalesce(dk, driver_id) END AS driver_id,
       CASE WHEN c_exact THEN constructor_id ELSE coalesce(ck, constructor_id) END AS constructor_id,
       position, points, status,
       CASE WHEN d_exact THEN 'exact' WHEN dk IS NOT NULL THEN 'case' ELSE 'none' END AS driver_match,
       CASE WHEN c_exact THEN 'exact' WHEN ck IS NOT NULL THEN 'case' ELSE 'none' END AS constructor_match
FROM m
QUALIFY row_number() OVER (
    PARTITION BY race_id, CASE WHEN d_exact THEN driver_id ELSE coalesce(dk, driver_id) END
    ORDER BY d_exact DESC, m.driver_id) = 1
