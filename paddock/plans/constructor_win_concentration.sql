-- Concentration of race wins among constructors per series season.
WITH per AS (
    SELECT series_id, season, constructor_id, count(*) AS wins FROM race_results WHERE position = 1 GROUP BY ALL
),
agg AS (
    SELECT series_id, season, sum(wins) AS total, sum(wins * wins) AS sq, max(wins) AS top_wins,
           arg_min(constructor_id, (-wins, constructor_id)) FILTER (WHERE constructor_id IS NOT NULL) AS top_id
    FROM per GROUP BY ALL
)
SELECT series_id, season, CAST(total AS BIGINT) AS total_wins, (CAST(sign(sq) * ((2 * abs(sq) * 10000 + (total * total)) // (2 * (total * total))) AS DOUBLE) / 10000) AS hhi,
       top_id AS top_constructor_id, (CAST(sign(top_wins) * ((2 * abs(top_wins) * 10000 + (total)) // (2 * (total))) AS DOUBLE) / 10000) AS top_share
FROM agg
