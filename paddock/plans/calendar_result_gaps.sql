-- Calendar races without results and results without a calendar race.
SELECT race_id, series_id, season, 'no_results' AS gap FROM races x
WHERE NOT EXISTS (SELECT 1 FROM race_results r WHERE r.race_id = x.race_id)
UNION ALL
SELECT race_id, min(series_id), min(season), 'no_calendar' FROM race_results r
WHERE race_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM races x WHERE x.race_id = r.race_id)
GROUP BY race_id
