WITH batched AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 1 MINUTE, arrived_at) AS batch FROM {{timed_rows}}
), clocked AS (
    SELECT source, timestamp, date_trunc('millisecond', max(timestamp) OVER (
        PARTITION BY source ORDER BY batch
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING)) AS newest
    FROM batched
)
SELECT source, delay_minutes, count(*) AS row_count,
    count(*) FILTER (timestamp <= newest - to_minutes(delay_minutes)) AS late_rows,
    late_rows / row_count AS late_share
FROM (SELECT *, unnest([1, 5, 10, 30, 60, 360, 1440]) AS delay_minutes FROM clocked)
GROUP BY source, delay_minutes
