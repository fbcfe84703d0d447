-- The earliest poll of each batch.
SELECT * FROM progress_polls
QUALIFY row_number() OVER (PARTITION BY app_name, run_id, batch_id ORDER BY polled_at, poll_id) = 1
