SELECT app_name, run_id, min(polled_at) AS first_poll, max(polled_at) AS last_poll,
    min(batch_id) AS first_batch, max(batch_id) AS last_batch,
    CASE sign(min(batch_id) - lag(max(batch_id)) OVER in_order)
        WHEN 1 THEN 'continued' WHEN 0 THEN 'repeated' WHEN -1 THEN 'reset' ELSE 'first'
    END AS start_kind,
    epoch_us(min(polled_at)) // 1000 - epoch_us(lag(max(polled_at)) OVER in_order) // 1000
        AS downtime_ms
FROM progress_polls
GROUP BY app_name, run_id
WINDOW in_order AS (PARTITION BY app_name ORDER BY min(polled_at), min(poll_id))
