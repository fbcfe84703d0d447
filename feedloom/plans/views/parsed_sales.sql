-- The readable sales messages.
SELECT broker_ts, partition_id, msg_offset, timestamp,
    doc ->> '$.transaction_id' AS transaction_id, doc ->> '$.user_id' AS user_id,
    doc ->> '$.product_id' AS product_id, price, quantity, doc ->> '$.currency' AS currency
FROM {{judged_messages}}
WHERE source = 'sales' AND reason IS NULL
