SELECT source, partition_id, count(*) AS messages, max(msg_offset) + 1 AS end_offset, next_offset,
    sum((msg_offset >= next_offset)::INT)::BIGINT AS unread_messages,
    sum((msg_offset >= next_offset)::INT * coalesce(octet_length(msg_value), 0))::BIGINT
        AS unread_bytes,
    min(broker_ts) FILTER (msg_offset >= next_offset) AS oldest_unread
FROM {{messages}} LEFT JOIN {{positions}} USING (source, partition_id)
GROUP BY ALL
