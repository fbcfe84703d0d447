SELECT DISTINCT * FROM (
    SELECT 'web' AS source, record_id, arrived_at,
        concat_ws(',', if(timestamp IS NULL, 'timestamp', NULL), if(ip IS NULL, 'ip', NULL),
            if(url IS NULL, 'url', NULL)) AS missing_fields,
        EXISTS (FROM {{complete_web}} AS other WHERE other.timestamp = own.timestamp
            AND other.session_id IS NOT DISTINCT FROM own.session_id) AS has_complete_copy
    FROM web_logs AS own
    UNION ALL
    SELECT 'sales', record_id, arrived_at,
        concat_ws(',', if(timestamp IS NULL, 'timestamp', NULL),
            if(transaction_id IS NULL, 'transaction_id', NULL),
            if(user_id IS NULL, 'user_id', NULL), if(product_id IS NULL, 'product_id', NULL)),
        EXISTS (FROM {{complete_sales}} AS other WHERE other.transaction_id = own.transaction_id)
    FROM sales_transactions AS own
    UNION ALL
    SELECT 'social', record_id, arrived_at,
        concat_ws(',', if(timestamp IS NULL, 'timestamp', NULL),
            if(post_id IS NULL, 'post_id', NULL), if(user_id IS NULL, 'user_id', NULL),
            if(text IS NULL, 'text', NULL)),
        EXISTS (FROM {{clean_social}} AS other WHERE other.post_id = own.post_id)
    FROM social_posts AS own
)
WHERE missing_fields <> ''
