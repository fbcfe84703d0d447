SELECT timestamp, count(*) AS row_count,
    count(DISTINCT (ip, url, upper(coalesce(method, 'GET')))) AS requests,
    count(DISTINCT ip) AS ips,
    first(record_id ORDER BY arrived_at DESC, record_id DESC) AS kept_record_id
FROM {{complete_web}}
WHERE session_id IS NULL
GROUP BY timestamp
HAVING requests > 1
