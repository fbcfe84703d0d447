WITH unwrapped AS (
    SELECT partition_id, msg_offset,
        CASE
            WHEN json_type(doc) = 'ARRAY' AND json_array_length(doc) = 1 THEN doc -> '$[0]'
            WHEN json_type(doc) = 'VARCHAR' THEN try_cast(doc ->> '$' AS JSON)
            ELSE doc
        END AS record
    FROM {{judged_messages}}
    WHERE source = 'sales' AND reason IS NOT NULL
), typed AS (
    SELECT *,
        CASE
            WHEN json_type(record, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try(to_timestamp((record ->> '$.timestamp')::BIGINT))
            WHEN regexp_matches(record ->> '$.timestamp', '^\d{4}-\d\d-\d\dT.*(Z|[+-]\d\d:\d\d)$')
                THEN try_cast(record ->> '$.timestamp' AS TIMESTAMPTZ)
        END AS timestamp,
        CASE WHEN json_type(record, '$.price') = 'DOUBLE'
                OR regexp_full_match(record ->> '$.price', 'NaN|-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(record ->> '$.price' AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(record ->> '$.quantity', '-?[0-9]+')
            THEN try_cast(record ->> '$.quantity' AS INT) END AS quantity
    FROM unwrapped
), recovered AS (
    SELECT partition_id, msg_offset, timestamp,
        record ->> '$.transaction_id' AS transaction_id, record ->> '$.user_id' AS user_id,
        record ->> '$.product_id' AS product_id, price, quantity,
        record ->> '$.currency' AS currency
    FROM typed
    WHERE json_type(record) = 'OBJECT'
        AND (timestamp IS NULL) = ((record ->> '$.timestamp') IS NULL)
        AND (price IS NULL) = ((record ->> '$.price') IS NULL)
        AND (quantity IS NULL) = ((record ->> '$.quantity') IS NULL)
)
SELECT partition_id, msg_offset, recovered.msg_offset IS NOT NULL AS recovered,
    timestamp, transaction_id, user_id, product_id, price, quantity, currency
FROM unwrapped LEFT JOIN recovered USING (partition_id, msg_offset)
