-- Mean share of the field that drivers left behind in successive seasons of a series, by age.
WITH fields AS (SELECT race_id, position, count(*) AS n FROM race_results GROUP BY ALL),
sizes AS (SELECT race_id, sum(n) AS n FROM fields GROUP BY ALL HAVING sum(n) >= 2),
worth AS (
    SELECT a.race_id, a.position,
           (coalesce(sum(b.n) FILTER (b.position > a.position), 0) + (a.n - 1) / 2) / (any_value(s.n) - 1) AS score
    FROM fields a JOIN fields b USING (race_id) JOIN sizes s USING (race_id) GROUP BY a.race_id, a.position, a.n
),
seasons AS (
    SELECT series_id, driver_id, season, avg(score) AS score
    FROM race_results JOIN worth USING (race_id, position) GROUP BY ALL
)
SELECT (b.season - year(d.dob))::INTEGER AS age, count(*) AS steps, avg(a.score) AS score_before, avg(b.score) AS score_after
FROM seasons a JOIN seasons b ON a.series_id = b.series_id AND a.driver_id = b.driver_id AND b.season = a.season + 1
JOIN drivers d ON d.driver_id = a.driver_id WHERE d.dob IS NOT NULL GROUP BY ALL
