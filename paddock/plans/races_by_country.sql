-- Calendar races per country, NULL its own group.
SELECT country, CAST(count(*) AS BIGINT) AS race_count FROM races GROUP BY country
