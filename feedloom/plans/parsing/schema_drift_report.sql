WITH members AS (
    SELECT source, broker_ts, member.key AS field, member.type
    FROM (FROM {{judged_messages}} WHERE json_type(doc) = 'OBJECT'), json_each(doc) AS member
)
SELECT source, field,
    CASE
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS json_kind,
    field = 'timestamp' OR CASE source
        WHEN 'web' THEN field IN ('ip', 'method', 'url', 'status', 'user_agent', 'session_id')
        WHEN 'sales' THEN field IN (
            'transaction_id', 'user_id', 'product_id', 'price', 'quantity', 'currency')
        ELSE field IN ('post_id', 'user_id', 'text', 'source', 'lang')
    END AS in_schema,
    count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM members
GROUP BY ALL
