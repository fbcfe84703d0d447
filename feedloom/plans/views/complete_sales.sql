-- The landed sales that have their required fields, with defaults, whole-row repeats once.
SELECT DISTINCT record_id, timestamp, transaction_id, user_id, product_id,
    coalesce(price, 0) AS price, coalesce(quantity, 1) AS quantity, currency,
    coalesce(price, 0) * coalesce(quantity, 1) AS amount, arrived_at
FROM sales_transactions
WHERE timestamp IS NOT NULL AND transaction_id IS NOT NULL
    AND user_id IS NOT NULL AND product_id IS NOT NULL
