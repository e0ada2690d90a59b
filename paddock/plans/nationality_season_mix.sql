-- Distinct drivers and starts per season year and nationality.
SELECT r.season, d.nationality, CAST(count(DISTINCT r.driver_id) AS BIGINT) AS drivers,
       CAST(count(*) AS BIGINT) AS starts
FROM race_results r JOIN drivers d ON r.driver_id = d.driver_id
GROUP BY r.season, d.nationality
