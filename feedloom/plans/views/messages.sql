-- The messages of all topics.
SELECT 'web' AS source, * FROM web_topic
UNION ALL SELECT 'sales', * FROM sales_topic
UNION ALL SELECT 'social', * FROM social_topic
