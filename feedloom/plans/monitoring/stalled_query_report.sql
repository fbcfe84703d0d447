WITH stalls AS (
    SELECT app_name, run_id, batch_id, min(polled_at) AS first_poll, max(polled_at) AS last_poll,
        count(*) AS polls
    FROM progress_polls
    GROUP BY app_name, run_id, batch_id
    HAVING last_poll >= first_poll + INTERVAL 5 MINUTE
)
SELECT *, (
    SELECT min(polled_at) FROM progress_polls AS later
    WHERE later.app_name = stalls.app_name AND later.run_id = stalls.run_id
        AND later.batch_id > stalls.batch_id AND later.polled_at > stalls.last_poll
) AS resumed_at
FROM stalls
