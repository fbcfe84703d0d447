-- The latest complete request per session and time.
SELECT * REPLACE (upper(coalesce(method, 'GET')) AS method, coalesce(status, 0) AS status)
FROM {{complete_web}}
QUALIFY row_number() OVER (
    PARTITION BY session_id, timestamp ORDER BY arrived_at DESC, record_id DESC) = 1
