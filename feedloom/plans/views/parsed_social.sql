-- The readable social messages.
SELECT broker_ts, partition_id, msg_offset, timestamp,
    doc ->> '$.post_id' AS post_id, doc ->> '$.user_id' AS user_id, doc ->> '$.text' AS text,
    doc ->> '$.source' AS source, doc ->> '$.lang' AS lang
FROM {{judged_messages}} AS message
WHERE message.source = 'social' AND reason IS NULL
