-- The readable web messages.
SELECT broker_ts, partition_id, msg_offset, timestamp,
    doc ->> '$.ip' AS ip, doc ->> '$.method' AS method, doc ->> '$.url' AS url, status,
    doc ->> '$.user_agent' AS user_agent, doc ->> '$.session_id' AS session_id
FROM {{judged_messages}}
WHERE source = 'web' AND reason IS NULL
