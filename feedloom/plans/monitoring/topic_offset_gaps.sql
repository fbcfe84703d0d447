SELECT source, partition_id,
    lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - 1 - lag(msg_offset) OVER in_order AS missing,
    lag(broker_ts) OVER in_order AS before_ts, broker_ts AS after_ts
FROM {{messages}}
WINDOW in_order AS (PARTITION BY source, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
