WITH arrivals AS {{messages}},
pauses AS (
    SELECT source, lag(broker_ts) OVER (PARTITION BY source ORDER BY broker_ts) AS silent_from,
        broker_ts AS silent_until
    FROM arrivals
    QUALIFY silent_until > silent_from + INTERVAL 10 MINUTE
)
SELECT *, (
    SELECT count(*) FROM arrivals
    WHERE arrivals.source <> pauses.source AND broker_ts > silent_from AND broker_ts < silent_until
) AS other_messages
FROM pauses
