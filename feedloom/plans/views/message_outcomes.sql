-- Every message as dead letter, incomplete or usable, with its record key.
SELECT *,
    CASE
        WHEN reason IS NOT NULL THEN 'dead_letter'
        WHEN timestamp IS NULL OR CASE source
            WHEN 'web' THEN (doc ->> '$.ip') || (doc ->> '$.url')
            WHEN 'sales' THEN (doc ->> '$.transaction_id') || (doc ->> '$.user_id')
                || (doc ->> '$.product_id')
            ELSE (doc ->> '$.post_id') || (doc ->> '$.user_id') || (doc ->> '$.text')
        END IS NULL THEN 'incomplete'
        ELSE 'usable'
    END AS outcome,
    CASE source
        WHEN 'web' THEN epoch_us(timestamp) || coalesce('|' || (doc ->> '$.session_id'), '')
        WHEN 'sales' THEN doc ->> '$.transaction_id'
        ELSE doc ->> '$.post_id'
    END AS record_key
FROM {{judged_messages}}
