-- Round after which each season's leader could no longer be caught.
WITH rounds AS (
    SELECT series_id, season, round, row_number() OVER (PARTITION BY series_id, season ORDER BY round) AS idx
    FROM (SELECT DISTINCT series_id, season, round FROM race_results)
),
n_rounds AS (SELECT series_id, season, count(*) AS rounds FROM rounds GROUP BY ALL),
m AS (SELECT series_id, season, max(CAST(points AS DECIMAL(18, 2))) AS m FROM race_results GROUP BY ALL),
ds AS (SELECT DISTINCT series_id, season, driver_id FROM race_results WHERE driver_id IS NOT NULL),
pts AS (
    SELECT series_id, season, driver_id, round, sum(CAST(points AS DECIMAL(18, 2))) AS p
    FROM race_results WHERE driver_id IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT ds.series_id, ds.season, ds.driver_id, r.idx, r.round,
           sum(coalesce(p.p, 0)) OVER (PARTITION BY ds.series_id, ds.season, ds.driver_id ORDER BY r.idx) AS cum
    FROM ds JOIN rounds r ON ds.series_id = r.series_id AND ds.season = r.season
    LEFT JOIN pts p ON p.series_id = ds.series_id AND p.season = ds.season AND p.driver_id = ds.driver_id
                   AND p.round = r.round
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, season, idx ORDER BY cum DESC, driver_id) AS rn FROM grid
),
per_round AS (
    SELECT series_id, season, idx, max(round) AS round,
           max(CASE WHEN rn = 1 THEN driver_id END) AS leader_id,
           max(CASE WHEN rn = 1 THEN cum END) AS first, max(CASE WHEN rn = 2 THEN cum END) AS second
    FROM ranked WHERE rn <= 2 GROUP BY ALL
),
clinch AS (
    SELECT series_id, season, arg_min(leader_id, idx) AS leader_driver_id, arg_min(round, idx) AS clinch_round
    FROM per_round JOIN n_rounds USING (series_id, season) JOIN m USING (series_id, season)
    WHERE second IS NULL OR first - second > (rounds - idx) * m
    GROUP BY ALL
)
SELECT n.series_id, n.season, c.leader_driver_id, CAST(c.clinch_round AS INTEGER) AS clinch_round,
       CAST(n.rounds AS BIGINT) AS rounds
FROM n_rounds n LEFT JOIN clinch c USING (series_id, season)
