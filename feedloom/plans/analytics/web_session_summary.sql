WITH requests AS (
    SELECT *, lag(timestamp) OVER (PARTITION BY session_id ORDER BY timestamp) AS previous
    FROM {{clean_web}}
    WHERE session_id IS NOT NULL
)
SELECT session_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    arg_min(url, timestamp) AS entry_url, arg_max(url, timestamp) AS exit_url,
    count(*) AS requests, count(DISTINCT url) AS distinct_urls,
    count(*) FILTER (status BETWEEN 400 AND 599) AS errors,
    1 + count(*) FILTER (timestamp > previous + INTERVAL 30 MINUTE) AS visits
FROM requests
GROUP BY session_id
