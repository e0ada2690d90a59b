-- Retirement share of starts per series season.
WITH agg AS (
    SELECT series_id, season, count(*) AS starts,
           count(*) FILTER (WHERE status IS NOT NULL AND status <> 'Finished') AS dnfs,
           count(*) FILTER (WHERE status IS NULL) AS unknown_status
    FROM race_results GROUP BY ALL
)
SELECT series_id, season, CAST(starts AS BIGINT) AS starts, CAST(dnfs AS BIGINT) AS dnfs,
       CAST(unknown_status AS BIGINT) AS unknown_status, (CAST(sign(dnfs) * ((2 * abs(dnfs) * 10000 + (starts)) // (2 * (starts))) AS DOUBLE) / 10000) AS dnf_rate
FROM agg
