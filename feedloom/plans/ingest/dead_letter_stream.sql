SELECT source, partition_id, msg_offset, raw_payload, reason
FROM {{judged_messages}}
WHERE reason IS NOT NULL
