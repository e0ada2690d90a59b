-- Frequency of each stored status per decade.
WITH agg AS (
    SELECT CAST(season - season % 10 AS INTEGER) AS decade, status, count(*) AS n FROM race_results GROUP BY ALL
)
SELECT decade, status, CAST(n AS BIGINT) AS results,
       (CAST(sign(n) * ((2 * abs(n) * 10000 + (sum(n) OVER (PARTITION BY decade))) // (2 * (sum(n) OVER (PARTITION BY decade)))) AS DOUBLE) / 10000) AS share
FROM agg
