-- The latest complete message of each transaction, with defaults.
SELECT timestamp, transaction_id, user_id, product_id,
    coalesce(price, 0) AS price, coalesce(quantity, 1) AS quantity, currency,
    coalesce(price, 0) * coalesce(quantity, 1) AS amount, broker_ts AS arrived_at
FROM {{parsed_sales}}
WHERE timestamp IS NOT NULL AND transaction_id IS NOT NULL
    AND user_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) = 1
