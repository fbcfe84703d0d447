WITH sales AS (
    SELECT DISTINCT transaction_id, user_id, timestamp FROM {{parsed_sales}}
    WHERE timestamp IS NOT NULL AND transaction_id || user_id || product_id IS NOT NULL
), posts AS (
    SELECT DISTINCT post_id, user_id, timestamp FROM {{parsed_social}}
    WHERE timestamp IS NOT NULL AND post_id || user_id || text IS NOT NULL
), watermarks AS (
    SELECT date_trunc('millisecond', max(timestamp)) - INTERVAL 10 MINUTE FROM sales
    UNION ALL SELECT date_trunc('millisecond', max(timestamp)) - INTERVAL 10 MINUTE FROM posts
)
SELECT transaction_id, sales.user_id, sales.timestamp, count(post_id) AS recent_posts,
    last(post_id ORDER BY posts.timestamp, post_id) AS post_id,
    max(posts.timestamp) AS post_timestamp
FROM sales
LEFT JOIN posts ON posts.user_id = sales.user_id
    AND posts.timestamp BETWEEN sales.timestamp - INTERVAL 24 HOUR AND sales.timestamp
WHERE sales.timestamp < ALL (FROM watermarks)
GROUP BY ALL
