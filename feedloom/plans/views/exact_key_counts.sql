-- The exact number of messages of every routing key, and of all keyed messages of its source.
SELECT source, msg_key, count(*) AS messages,
    (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS keyed_messages
FROM {{messages}}
WHERE msg_key IS NOT NULL
GROUP BY source, msg_key
