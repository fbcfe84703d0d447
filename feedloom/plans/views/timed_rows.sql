-- The landed rows of all feeds that have an event time.
SELECT * FROM (
    SELECT 'web' AS source, record_id, timestamp, arrived_at FROM web_logs
    UNION ALL SELECT 'sales', record_id, timestamp, arrived_at FROM sales_transactions
    UNION ALL SELECT 'social', record_id, timestamp, arrived_at FROM social_posts
)
WHERE timestamp IS NOT NULL
