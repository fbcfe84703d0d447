WITH RECURSIVE arrivals AS (
    SELECT 'web' AS source, record_id, arrived_at, timestamp,
        epoch_us(timestamp) || coalesce('|' || session_id, '') AS id
    FROM {{complete_web}}
    UNION SELECT 'sales', record_id, arrived_at, timestamp, transaction_id FROM {{complete_sales}}
    UNION SELECT 'social', record_id, arrived_at, timestamp, post_id FROM social_posts
    WHERE timestamp IS NOT NULL AND post_id IS NOT NULL AND user_id IS NOT NULL AND text IS NOT NULL
), clocked AS (
    SELECT *, date_trunc('millisecond', max(timestamp) OVER (
        PARTITION BY source ORDER BY time_bucket(INTERVAL 1 MINUTE, arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING)) AS newest
    FROM arrivals
), copies AS MATERIALIZED (
    SELECT source, id, delay_minutes, newest - to_minutes(delay_minutes) AS watermark,
        timestamp + to_minutes(delay_minutes) AS expiry,
        coalesce(timestamp <= watermark, false) AS is_late,
        row_number() OVER (PARTITION BY source, id, delay_minutes ORDER BY arrived_at, record_id)
            AS turn
    FROM (SELECT *, unnest([1, 5, 10, 30, 60, 360, 1440]) AS delay_minutes FROM clocked)
), fates AS (
    SELECT source, id, delay_minutes, turn, 'original' AS fate, if(is_late, NULL, expiry) AS held_to
    FROM copies WHERE turn = 1
    UNION ALL
    SELECT source, id, delay_minutes, next.turn,
        CASE
            WHEN is_late THEN 'late'
            WHEN held_to IS NULL THEN 'first'
            WHEN held_to <= watermark THEN 'escaped'
            ELSE 'suppressed'
        END AS next_fate,
        if(next_fate IN ('first', 'escaped'), expiry, held_to)
    FROM fates JOIN copies AS next USING (source, id, delay_minutes)
    WHERE next.turn = fates.turn + 1
)
SELECT source, delay_minutes, count(*) AS repeats,
    count(*) FILTER (fate = 'late') AS late_repeats,
    count(*) FILTER (fate = 'suppressed') AS suppressed_repeats,
    count(*) FILTER (fate = 'first') AS first_written_repeats,
    count(*) FILTER (fate = 'escaped') AS escaped_repeats
FROM fates
WHERE turn > 1
GROUP BY ALL
