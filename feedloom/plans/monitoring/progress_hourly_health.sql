SELECT app_name, time_bucket(INTERVAL 1 HOUR, polled_at) AS hour_start, count(*) AS batches,
    coalesce(sum(num_input_rows), 0)::BIGINT AS input_rows,
    avg(duration_ms.add_batch) AS mean_batch_ms,
    list(duration_ms.add_batch ORDER BY duration_ms.add_batch NULLS LAST)[
        (95 * count(duration_ms.add_batch) + 99) // 100] AS p95_batch_ms,
    max(duration_ms.add_batch) AS max_batch_ms,
    count(*) FILTER (duration_ms.trigger_execution > 60000) AS overruns,
    count(*) FILTER (input_rows_per_second > processed_rows_per_second
        AND NOT isnan(input_rows_per_second) AND NOT isnan(processed_rows_per_second))
        AS behind_batches
FROM {{first_reports}}
GROUP BY app_name, hour_start
