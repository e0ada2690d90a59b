-- Hourly landed pages, errors and rate limits per endpoint; identical rows once.
WITH pages AS (
    SELECT DISTINCT run_id, request_url, attempt, http_status, fetched_at, endpoint FROM api_pages
)
SELECT date_trunc('hour', fetched_at) AS window_start, endpoint, CAST(count(*) AS BIGINT) AS pages,
       CAST(count(*) FILTER (WHERE http_status <> 200) AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE http_status = 429) AS BIGINT) AS rate_limited
FROM pages GROUP BY ALL
