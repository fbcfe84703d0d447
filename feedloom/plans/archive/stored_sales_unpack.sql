WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload_json) THEN payload_json::JSON END AS doc
    FROM stored_events WHERE source = 'sales'
), checked AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT'
        AND (coalesce(doc ->> '$.price', 'NaN') = 'NaN'
            OR json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
        AND (coalesce(doc ->> '$.amount', 'NaN') = 'NaN'
            OR json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
        AND ((doc ->> '$.quantity') IS NULL
            OR json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT')
                AND try_cast(doc ->> '$.quantity' AS INT) IS NOT NULL)
        THEN doc END AS sale
    FROM documents
)
SELECT event_id, timestamp, ingest_ts, sale IS NOT NULL AS readable,
    sale ->> '$.transaction_id' AS transaction_id, sale ->> '$.user_id' AS user_id,
    sale ->> '$.product_id' AS product_id, (sale ->> '$.price')::DOUBLE AS price,
    (sale ->> '$.quantity')::INT AS quantity, sale ->> '$.currency' AS currency,
    (sale ->> '$.amount')::DOUBLE AS amount
FROM checked
