WITH requests AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS slot,
        bool_or(status BETWEEN 500 AND 599) AS failed
    FROM {{complete_web}}
    GROUP BY session_id, timestamp
)
SELECT window_start, count(*) AS requests, count(*) FILTER (failed) AS failed_requests,
    count(*) FILTER (failed) / count(*) AS error_share
FROM (SELECT unnest([slot, slot - INTERVAL 5 MINUTE]) AS window_start, failed FROM requests)
GROUP BY window_start
