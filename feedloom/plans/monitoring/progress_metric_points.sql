SELECT app_name, run_id, batch_id,
    unnest(['InputRowsPerSecond', 'ProcessedRowsPerSecond', 'BatchDurationMs']) AS metric_name,
    unnest([coalesce(input_rows_per_second, 0), coalesce(processed_rows_per_second, 0),
        coalesce(duration_ms.add_batch, 0)]) AS value,
    unnest(['Count/Second', 'Count/Second', 'Milliseconds']) AS unit,
    polled_at
FROM {{first_reports}}
