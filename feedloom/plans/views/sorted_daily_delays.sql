-- All delays from event to arrival in milliseconds, per source and day of arrival.
SELECT source, timezone('UTC', arrived_at)::DATE AS arrival_date,
    list_sort(list(
        (floor(epoch_us(arrived_at) / 1000) - floor(epoch_us(timestamp) / 1000))::BIGINT)) AS delays
FROM {{timed_rows}}
GROUP BY ALL
