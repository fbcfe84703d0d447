SELECT partition_id, msg_offset,
    CASE
        WHEN message.outcome <> 'usable' THEN message.outcome
        WHEN row_number() OVER latest_first = 1 THEN 'kept'
        ELSE 'superseded'
    END AS outcome,
    CASE WHEN reason IS NULL THEN record_key END AS transaction_id,
    CASE WHEN message.outcome = 'usable' THEN first_value(partition_id) OVER latest_first END
        AS kept_partition_id,
    CASE WHEN message.outcome = 'usable' THEN first_value(msg_offset) OVER latest_first END
        AS kept_offset
FROM {{message_outcomes}} AS message
WHERE source = 'sales'
WINDOW latest_first AS (
    PARTITION BY message.outcome, record_key
    ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC)
