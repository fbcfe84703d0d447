SELECT source, time_bucket(INTERVAL 1 HOUR, broker_ts) AS hour_start, count(*) AS messages,
    count(*) FILTER (reason = 'null_payload') AS null_payload,
    count(*) FILTER (reason = 'blank_payload') AS blank_payload,
    count(*) FILTER (reason = 'malformed_json') AS malformed_json,
    count(*) FILTER (reason = 'schema_mismatch') AS schema_mismatch,
    count(reason) / count(*) AS dead_share
FROM {{judged_messages}}
GROUP BY ALL
