SELECT partition_id, msg_offset,
    CASE WHEN reason IN ('null_payload', 'blank_payload') THEN 'dead_letter' ELSE 'parsed' END
        AS route,
    CASE WHEN reason = 'blank_payload' THEN raw_payload END AS raw_payload,
    timestamp, doc ->> '$.transaction_id' AS transaction_id, doc ->> '$.user_id' AS user_id,
    doc ->> '$.product_id' AS product_id, price, quantity, doc ->> '$.currency' AS currency
FROM {{judged_messages}}
WHERE source = 'sales'
