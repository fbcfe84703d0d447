WITH fields AS (
    SELECT 'web' AS source,
        unnest(['timestamp', 'ip', 'method', 'url', 'status', 'user_agent', 'session_id']) AS field
    UNION ALL SELECT 'sales', unnest(
        ['timestamp', 'transaction_id', 'user_id', 'product_id', 'price', 'quantity', 'currency'])
    UNION ALL SELECT 'social', unnest(['timestamp', 'post_id', 'user_id', 'text', 'source', 'lang'])
), as_text AS (
    SELECT 'web' AS source, record_id, arrived_at, MAP {
        'timestamp': epoch_us(timestamp)::VARCHAR, 'ip': ip, 'method': method, 'url': url,
        'status': status::VARCHAR, 'user_agent': user_agent, 'session_id': session_id} AS cells
    FROM web_logs
    UNION SELECT 'sales', record_id, arrived_at, MAP {
        'timestamp': epoch_us(timestamp)::VARCHAR, 'transaction_id': transaction_id,
        'user_id': user_id, 'product_id': product_id,
        'price': CASE WHEN price = 0 THEN '0' WHEN isnan(price) THEN 'NaN' ELSE price::VARCHAR END,
        'quantity': quantity::VARCHAR, 'currency': currency}
    FROM sales_transactions
    UNION SELECT 'social', record_id, arrived_at, MAP {
        'timestamp': epoch_us(timestamp)::VARCHAR, 'post_id': post_id, 'user_id': user_id,
        'text': text, 'source': source, 'lang': lang}
    FROM social_posts
)
SELECT source, field, count(record_id) AS row_count,
    count(record_id) - count(cells[field]) AS null_count,
    count(*) FILTER (cells[field] = '') AS empty_count,
    count(DISTINCT cells[field]) AS distinct_count,
    first(record_id ORDER BY arrived_at, record_id) FILTER (cells[field] IS NULL)
        AS first_null_record_id
FROM fields LEFT JOIN as_text USING (source)
GROUP BY ALL
