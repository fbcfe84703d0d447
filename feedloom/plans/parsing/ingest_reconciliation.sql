WITH ranked AS (
    SELECT source, broker_ts, outcome, row_number() OVER (
        PARTITION BY source, outcome, record_key
        ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) AS recency
    FROM {{message_outcomes}}
)
SELECT source, timezone('UTC', broker_ts)::DATE AS arrival_date, count(*) AS messages,
    count(*) FILTER (outcome = 'dead_letter') AS dead_letters,
    count(*) FILTER (outcome = 'incomplete') AS incomplete,
    count(*) FILTER (outcome = 'usable' AND recency > 1) AS duplicates,
    count(*) FILTER (outcome = 'usable' AND recency = 1) AS kept
FROM ranked
GROUP BY ALL
