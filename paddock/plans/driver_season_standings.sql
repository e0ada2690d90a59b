-- Final driver standings of every series season.
WITH agg AS (
    SELECT series_id, season, driver_id, sum(CAST(points AS DECIMAL(18, 2))) AS total,
           count(*) FILTER (WHERE position = 1) AS wins,
           count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
           count(*) AS starts,
           count(*) FILTER (WHERE status IS NOT NULL AND status <> 'Finished') AS dnfs
    FROM race_results GROUP BY ALL
)
SELECT series_id, season, driver_id, CAST(total AS DOUBLE) AS points, CAST(wins AS BIGINT) AS wins,
       CAST(podiums AS BIGINT) AS podiums, CAST(starts AS BIGINT) AS starts, CAST(dnfs AS BIGINT) AS dnfs,
       CAST(rank() OVER (PARTITION BY series_id, season ORDER BY total DESC NULLS LAST) AS BIGINT) AS standing
FROM agg
