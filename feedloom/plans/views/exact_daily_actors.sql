-- The exact number of actors per source and day, and over all days.
SELECT source, event_date, count(*) AS row_count, count(DISTINCT actor) AS actors
FROM (
    SELECT 'web' AS source, timezone('UTC', timestamp)::DATE AS event_date, ip AS actor
    FROM web_logs
    UNION ALL SELECT 'sales', timezone('UTC', timestamp)::DATE, user_id FROM sales_transactions
    UNION ALL SELECT 'social', timezone('UTC', timestamp)::DATE, user_id FROM social_posts
)
WHERE event_date IS NOT NULL AND actor IS NOT NULL
GROUP BY GROUPING SETS ((source, event_date), (source))
